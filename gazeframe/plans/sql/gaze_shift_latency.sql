-- Where gaze starts in each analysed trial, when it leaves there, and when it reaches the other picture.
WITH states AS (
    SELECT site, study_id, trial_number, trial_type, time_from_noun AS ms,
           CASE WHEN target_look AND NOT distractor_look THEN 'target'
                WHEN distractor_look AND NOT target_look THEN 'distractor' ELSE 'away' END AS state,
           min(ms) OVER (PARTITION BY site, study_id, trial_number) AS first_ms
    FROM combined_gaze_samples
    SEMI JOIN response_window_clean USING (site, study_id, trial_number)
    WHERE time_from_noun BETWEEN 0 AND 1999
), starts AS (
    SELECT site, study_id, trial_number,
           if(count(DISTINCT state) = 1 AND min(ms) < 100, min(state), 'away') AS start_look
    FROM states WHERE ms = first_ms GROUP BY ALL
), shifts AS (
    SELECT site, study_id, trial_number, start_look,
           min(ms) FILTER (state <> start_look) AS leaves,
           min(ms) FILTER (start_look <> 'away' AND state NOT IN (start_look, 'away')) AS arrival_ms
    FROM states JOIN starts USING (site, study_id, trial_number) GROUP BY ALL
)
SELECT site, study_id, trial_number, trial_type, start_look,
       if(arrival_ms IS NULL, NULL, leaves) AS latency_ms, arrival_ms,
       bool_and(NOT (state = start_look AND ms > leaves AND ms < arrival_ms))
           FILTER (arrival_ms IS NOT NULL) AS direct
FROM states JOIN shifts USING (site, study_id, trial_number)
GROUP BY ALL
