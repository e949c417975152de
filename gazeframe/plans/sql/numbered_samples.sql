-- The kept participants' samples with the number of their run, counted over markers too.
WITH flagged AS (
    SELECT *, recording_name IS DISTINCT FROM lag(recording_name) OVER in_log
              OR media_name IS DISTINCT FROM lag(media_name) OVER in_log AS opens
    FROM experimental_rows SEMI JOIN tracked_roster USING (study_id)
    WINDOW in_log AS (PARTITION BY study_id ORDER BY sample_seq)
)
SELECT *, (sum(opens::INT) OVER (PARTITION BY study_id ORDER BY sample_seq))::INT AS trial_number
FROM flagged
QUALIFY studio_event IS NULL
