-- Participants and trials left at each step.
WITH steps AS (
    SELECT unnest(['tracked', 'coded']) AS site, *
    FROM (VALUES (1, 'listed'), (2, 'kept'), (3, 'recorded'), (4, 'in_window'),
                 (5, 'low_trackloss'), (6, 'enough_trials')) AS names(step_number, step)
), members(step_number, site, study_id, trial_number) AS (
    SELECT 1, 'tracked', study_id, NULL FROM tracked_subjects
    UNION SELECT 1, 'coded', study_id, NULL FROM coded_subjects
    UNION SELECT 2, site, study_id, NULL FROM kept_roster
    UNION SELECT 3, site, study_id, trial_number FROM combined_gaze_samples
    UNION SELECT 4, site, study_id, trial_number FROM trial_trackloss
    UNION SELECT 5, site, study_id, trial_number FROM trial_trackloss WHERE passes
    UNION SELECT 6, site, study_id, trial_number FROM response_window_clean
)
SELECT site, step_number, step, count(DISTINCT study_id) AS n_participants,
       CASE WHEN step_number > 2 THEN count(trial_number) END AS n_trials
FROM steps LEFT JOIN members USING (site, step_number)
GROUP BY site, step_number, step
