-- The line of a trial's dilation after the noun on its target looking.
WITH points AS (
    SELECT study_id, trial_number, trial_type, prop AS x, avg(dilation) AS y
    FROM pupil_epoch_samples JOIN trial_proportions USING (study_id, trial_number, trial_type)
    WHERE epoch = 'noun' AND dilation IS NOT NULL AND site = 'tracked' AND aoi = 'target'
    GROUP BY ALL
)
SELECT trial_type, count(*) AS n_trials, avg(x) AS mean_prop, avg(y) AS mean_dilation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN slope IS NOT NULL THEN corr(y, x) END AS correlation
FROM points
GROUP BY trial_type
