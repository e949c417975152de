-- Local lines through the pooled dilation, on both clocks.
WITH paired AS (
    SELECT 'article' AS clock, trial_type, time_from_article AS x, dilation AS y,
           unnest(range(0, 2501, 50)) AS time_ms
    FROM pupil_corrected_samples WHERE x BETWEEN 0 AND 2500
    UNION ALL
    SELECT 'noun', trial_type, time_from_zero - 3000 AS x, dilation, unnest(range(-500, 1999, 50))
    FROM pupil_corrected_samples WHERE x BETWEEN -500 AND 1998
), weighted AS (
    SELECT *, (1 - (abs(x - time_ms) / 250) ** 3) ** 3 AS w,
           sum(w * x) OVER here / sum(w) OVER here AS centre
    FROM paired
    WHERE abs(x - time_ms) < 250 AND y IS NOT NULL
    WINDOW here AS (PARTITION BY clock, trial_type, time_ms)
)
SELECT clock, trial_type, time_ms, count(*) AS n_samples,
       sum(w * y) / sum(w)
       + sum(w * (x - centre) * y) / sum(w * (x - centre) ** 2) * (time_ms - centre) AS dilation
FROM weighted
GROUP BY clock, trial_type, time_ms, centre
HAVING count(DISTINCT x) > 1
