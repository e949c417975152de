-- Each trial's lost share of the response window.
SELECT site, study_id, trial_number, trial_type, count(*) AS n_samples,
       count(*) FILTER (trackloss) AS n_lost, n_lost / n_samples AS loss, loss <= 0.469 AS passes
FROM combined_gaze_samples
WHERE time_from_noun >= 400 AND time_from_noun < 2000
GROUP BY site, study_id, trial_number, trial_type
