-- Each tracked trial's fixations in order.
WITH fixated AS (
    SELECT DISTINCT sample_seq, fixation_index, gaze_event_duration
    FROM tracker_samples WHERE gaze_event_type = 'Fixation' AND fixation_index IS NOT NULL
), fixations AS (
    SELECT study_id, trial_number, fixation_index, trial_type, count(*) AS n_samples,
           min(time_from_zero) AS start_ms, max(time_from_zero) AS end_ms,
           max(gaze_event_duration) AS duration_ms, avg(gaze_x) AS x, avg(gaze_y) AS y,
           CASE WHEN avg(target_look::INT) > 0.5 THEN 'target'
                WHEN avg(distractor_look::INT) > 0.5 THEN 'distractor' ELSE 'neither' END AS aoi
    FROM ingest_tracker JOIN fixated USING (sample_seq) WHERE NOT trackloss GROUP BY ALL
)
SELECT study_id, trial_number, fixation_index, (row_number() OVER in_turn)::INT AS fixation_number,
       * EXCLUDE (study_id, trial_number, fixation_index),
       sqrt((x - lag(x) OVER in_turn) ** 2 + (y - lag(y) OVER in_turn) ** 2) AS distance_px
FROM fixations
WINDOW in_turn AS (PARTITION BY study_id, trial_number ORDER BY start_ms, fixation_index)
