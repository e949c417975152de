-- Each eye predicted from the other, and their mean.
WITH lines AS (
    SELECT study_id, trial_number,
           CASE WHEN count(DISTINCT pupil_right) > 1 THEN regr_slope(pupil_left, pupil_right) END
               AS left_slope,
           CASE WHEN count(DISTINCT pupil_left) > 1 THEN regr_slope(pupil_right, pupil_left) END
               AS right_slope,
           regr_intercept(pupil_left, pupil_right) AS left_intercept,
           regr_intercept(pupil_right, pupil_left) AS right_intercept
    FROM pupil_aligned_samples
    WHERE pupil_left IS NOT NULL AND pupil_right IS NOT NULL
    GROUP BY study_id, trial_number
)
SELECT sample_seq, study_id, trial_number, trial_type, time_from_zero, time_from_article,
       coalesce(left_intercept + left_slope * pupil_right, pupil_left) AS left_fit,
       coalesce(right_intercept + right_slope * pupil_left, pupil_right) AS right_fit,
       list_avg([left_fit, right_fit]) AS mean_pupil
FROM pupil_aligned_samples JOIN lines USING (study_id, trial_number)
