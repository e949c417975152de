-- The scatter of each tracked participant's gaze points within fixations.
WITH fixated AS (
    SELECT DISTINCT sample_seq, fixation_index
    FROM tracker_samples WHERE gaze_event_type = 'Fixation' AND fixation_index IS NOT NULL
), points AS (
    SELECT study_id, row_number() OVER in_turn = 1 AS opens,
           gaze_x - avg(gaze_x) OVER fixation AS dx, gaze_y - avg(gaze_y) OVER fixation AS dy,
           CASE WHEN time_from_zero - lag(time_from_zero) OVER in_turn BETWEEN 1 AND 25
                THEN (gaze_x - lag(gaze_x) OVER in_turn) ** 2 + (gaze_y - lag(gaze_y) OVER in_turn) ** 2
           END AS step
    FROM ingest_tracker JOIN fixated USING (sample_seq)
    WHERE NOT trackloss AND gaze_x >= 0 AND gaze_x < 1920 AND gaze_y >= 0 AND gaze_y < 1200
    WINDOW fixation AS (PARTITION BY study_id, trial_number, fixation_index),
           in_turn AS (PARTITION BY study_id, trial_number, fixation_index ORDER BY time_from_zero, sample_seq)
), pooled AS (
    SELECT study_id, count(*) FILTER (opens) AS n_fixations, count(*) AS n_samples,
           sqrt(avg(step)) AS rms_step_px, nullif(count(*) FILTER (NOT opens), 0) AS free,
           sum(dx * dx) AS xx, sum(dx * dy) AS xy, sum(dy * dy) AS yy
    FROM points GROUP BY study_id
)
SELECT study_id, n_fixations, n_samples, rms_step_px, sqrt((xx + yy) / free) AS sd_px,
       rms_step_px / nullif(sd_px, 0) AS step_ratio,
       -2 * ln(0.32) * pi() * sqrt(greatest(xx * yy - xy * xy, 0)) / free AS ellipse_px2
FROM pooled
