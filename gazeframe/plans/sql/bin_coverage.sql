-- Trials and participants per bin.
SELECT site, trial_type, bin_start, count(*) AS n_trials, count(DISTINCT study_id) AS n_participants,
       n_trials / n_participants AS trials_per_participant,
       avg(trials_per_participant) OVER (PARTITION BY site, trial_type) AS mean_over_bins
FROM binned_proportions
WHERE aoi = 'target' AND prop IS NOT NULL
GROUP BY site, trial_type, bin_start
