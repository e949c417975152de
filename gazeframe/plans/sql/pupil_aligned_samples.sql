-- The gated tracker samples around the article and the noun, for trials with usable pupils.
SELECT sample_seq, study_id, trial_number, trial_type, time_from_zero,
       time_from_zero - article_onset AS time_from_article, article_onset, pupil_left, pupil_right
FROM ingest_tracker
JOIN article_onsets USING (target, study_language, trial_type)
SEMI JOIN response_window_clean USING (site, study_id, trial_number)
WHERE site = 'tracked' AND time_from_article >= -200 AND time_from_zero <= 5000
WINDOW trial AS (PARTITION BY study_id, trial_number)
QUALIFY bool_or(pupil_left + pupil_right IS NOT NULL AND time_from_article < 0) OVER trial
    AND bool_or(pupil_left + pupil_right IS NOT NULL AND time_from_article >= 0) OVER trial
