-- Trackloss and looks for every sample of an experimental video.
SELECT sample_seq, distractor,
       gaze_x IS NULL OR gaze_y IS NULL OR (validity_left > 1 AND validity_right > 1) IS TRUE
           AS trackloss,
       (gaze_x > t.x_left AND gaze_x < t.x_right AND gaze_y > t.y_top AND gaze_y < t.y_bottom)
           IS TRUE AS target_look,
       (gaze_x > d.x_left AND gaze_x < d.x_right AND gaze_y > d.y_top AND gaze_y < d.y_bottom)
           IS TRUE AS distractor_look
FROM experimental_rows
LEFT JOIN picture_pairs USING (target)
LEFT JOIN canonical_aois t ON t.object = target AND t.side = target_side
LEFT JOIN canonical_aois d
    ON d.object = distractor AND d.side = CASE target_side WHEN 'L' THEN 'R' WHEN 'R' THEN 'L' END
WHERE studio_event IS NULL
