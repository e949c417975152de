-- Pupil trials as a share of gaze trials.
SELECT trial_type, count(DISTINCT (study_id, trial_number)) AS gaze_trials,
       coalesce(any_value(kept.trials), 0)::BIGINT AS pupil_trials,
       coalesce(any_value(kept.participants), 0) AS pupil_participants,
       100 * pupil_trials / gaze_trials AS percent_kept
FROM response_window_clean
LEFT JOIN (
    SELECT trial_type, sum(n_trials) AS trials, count(*) AS participants
    FROM pupil_trial_counts GROUP BY trial_type
) kept USING (trial_type)
WHERE site = 'tracked'
GROUP BY trial_type
