-- Both sites' samples on the noun's clock.
WITH appended AS (
    SELECT 'tracked' AS site, time_from_zero - 3000 AS time_from_noun, * FROM ingest_tracker
    UNION ALL BY NAME
    SELECT 'coded' AS site, * FROM ingest_hand_coded
), judged AS (
    SELECT *, trackloss OR NOT (target_look OR distractor_look) AS lost FROM appended
)
SELECT site, study_id, trial_number, trial_number_type, trial_type, target, time_from_noun,
       lost AS trackloss,
       CASE WHEN NOT lost THEN target_look END AS target_look,
       CASE WHEN NOT lost THEN distractor_look END AS distractor_look
FROM judged
