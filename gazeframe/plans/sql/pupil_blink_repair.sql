-- Each eye's pupil size without spikes and with short gaps bridged, and what became of every sample.
WITH eyes AS (
    SELECT sample_seq, study_id, trial_number, trial_type, time_from_zero AS ms,
           unnest(['left', 'right']) AS eye, unnest([pupil_left, pupil_right]) AS size
    FROM ingest_tracker
), speeds AS (
    SELECT *, greatest(abs(size - lag(size) OVER w) / nullif(ms - lag(ms) OVER w, 0),
                       abs(size - lead(size) OVER w) / nullif(lead(ms) OVER w - ms, 0)) AS speed
    FROM eyes WHERE size BETWEEN 1.5 AND 9
    WINDOW w AS (PARTITION BY study_id, trial_number, eye ORDER BY ms, sample_seq)
), centred AS (
    SELECT *, median(speed) OVER (PARTITION BY study_id, trial_number, eye) AS usual FROM speeds
), sound AS (
    SELECT sample_seq, eye, size AS good, ms AS good_ms FROM centred
    QUALIFY (speed - (usual + 16 * median(abs(speed - usual)) OVER (PARTITION BY study_id, trial_number, eye))
             > 1e-9) IS NOT TRUE
), flanked AS (
    SELECT *, last_value(good IGNORE NULLS) OVER earlier AS a, last_value(good_ms IGNORE NULLS) OVER earlier AS a_ms,
           last_value(good IGNORE NULLS) OVER later AS b, last_value(good_ms IGNORE NULLS) OVER later AS b_ms
    FROM eyes LEFT JOIN sound USING (sample_seq, eye)
    WINDOW earlier AS (PARTITION BY study_id, trial_number, eye ORDER BY ms, sample_seq),
           later AS (PARTITION BY study_id, trial_number, eye ORDER BY ms DESC, sample_seq DESC)
), repaired AS (
    SELECT *, a + (b - a) * (ms - a_ms) / (b_ms - a_ms) AS bridged,
           coalesce(good, if(b_ms - a_ms BETWEEN 1 AND 250, bridged, NULL)) AS value,
           CASE WHEN good IS NOT NULL THEN 'observed'
                WHEN value IS NOT NULL THEN if(size IS NULL, 'filled', 'replaced')
                ELSE if(size IS NULL, 'missing', 'rejected') END AS state
    FROM flanked
)
SELECT sample_seq, study_id, trial_number, trial_type, ms AS time_from_zero,
       max(value) FILTER (eye = 'left') AS left_repaired, max(value) FILTER (eye = 'right') AS right_repaired,
       max(state) FILTER (eye = 'left') AS left_state, max(state) FILTER (eye = 'right') AS right_state
FROM repaired GROUP BY ALL
