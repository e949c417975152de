-- Box-plot statistics of the participants' mean dilation.
WITH boxed AS (
    SELECT *, quantile_cont(dilation, 0.25) OVER box AS q1, median(dilation) OVER box AS median,
           quantile_cont(dilation, 0.75) OVER box AS q3,
           dilation BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM pupil_condition_means
    WHERE dilation IS NOT NULL
    WINDOW box AS (PARTITION BY epoch, trial_type)
)
SELECT epoch, trial_type, count(*) AS n, q1, median, q3,
       min(dilation) FILTER (inside) AS whisker_low, max(dilation) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY ALL
