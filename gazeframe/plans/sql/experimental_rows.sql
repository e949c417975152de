-- Each tracker row of a Single or Mixed video once, with its corrected and parsed names.
WITH named AS (
    SELECT DISTINCT * REPLACE (regexp_replace(media_name, '\.wmv$', '') AS media_name),
           string_split(recording_name, '_')[2] AS study_id,
           string_split(recording_name, '_')[3] AS study_order
    FROM tracker_samples
), corrected AS (
    SELECT * REPLACE (coalesce(fixed_name, media_name) AS media_name)
    FROM named LEFT JOIN media_fixes USING (media_name, study_order)
)
SELECT *,
       string_split(media_name, '_')[1] AS target,
       replace(replace(string_split(media_name, '_')[2], 'Fr', ''), 'Eng', '') AS trial_type,
       string_split(media_name, '_')[3] AS target_side,
       CASE WHEN isfinite(gaze_point_x_adc_spx) THEN gaze_point_x_adc_spx END AS gaze_x,
       CASE WHEN isfinite(gaze_point_y_adc_spx) THEN gaze_point_y_adc_spx END AS gaze_y
FROM corrected
WHERE trial_type IN ('Single', 'Mixed')
