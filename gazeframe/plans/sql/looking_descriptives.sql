-- Target looking and usable trials per trial type and site.
SELECT coalesce(site, 'all') AS site, trial_type, count(*) AS n, avg(prop) AS prop_mean,
       stddev_samp(prop) AS prop_sd, min(prop) AS prop_min, max(prop) AS prop_max,
       avg(n_trials) AS trials_mean, min(n_trials) AS trials_min, max(n_trials) AS trials_max
FROM looking_time_analysis
GROUP BY trial_type, ROLLUP (looking_time_analysis.site)
