-- The tracked trials that have samples.
SELECT study_id, trial_number,
       (row_number() OVER (PARTITION BY study_id, trial_type ORDER BY trial_number))::INT
           AS trial_number_type,
       recording_name, media_name, trial_type, target, target_side,
       min(recording_timestamp) AS trial_start, max(recording_timestamp) AS trial_end,
       count(*) AS n_samples
FROM numbered_samples
GROUP BY study_id, trial_number, recording_name, media_name, trial_type, target, target_side
