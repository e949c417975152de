-- A profile of the tracker export's text and number columns.
WITH once AS (
    SELECT DISTINCT * EXCLUDE (recording_start, exported_at) FROM tracker_samples
), texts AS (
    FROM (SELECT recording_name, media_name, studio_event, studio_event_data, gaze_event_type
          FROM once)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), numbers AS (
    FROM (SELECT COLUMNS(* EXCLUDE (recording_name, media_name, studio_event, studio_event_data,
                                    gaze_event_type))::DOUBLE
          FROM once)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, 'character' AS column_type, count(*) - count(cell) AS n_missing,
       count(DISTINCT cell) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
       CASE WHEN n_distinct <= 10 THEN string_agg(DISTINCT cell, ', ' ORDER BY cell) END
           AS level_values
FROM texts GROUP BY column_name
UNION ALL
SELECT column_name, 'numeric', count(*) - count(cell), count(DISTINCT cell), min(cell), max(cell), NULL
FROM (SELECT column_name, CASE WHEN isfinite(cell) THEN cell END AS cell FROM numbers)
GROUP BY column_name
