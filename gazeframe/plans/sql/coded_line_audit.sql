-- The fate of every hand-coded line.
WITH judged AS (
    SELECT line_no, sub_num, o.trial_number,
           CASE WHEN sub_num = 'Sub Num' THEN 'header'
                WHEN prescreen_notes = 'Equipment Malfunction' THEN 'equipment'
                WHEN r.study_id IS NULL THEN 'not_kept'
                WHEN o.trial_number IS NULL THEN 'no_trial' END AS fault
    FROM coded_trials c
    LEFT JOIN coded_roster r ON r.study_id = sub_num
    LEFT JOIN trial_orders o
        ON o.study_order = string_split(order_name, '_')[2] AND o.target = target_image
       AND o.target_side = c.target_side
       AND o.trial_type = CASE WHEN condition_name = 'Switch' THEN 'Mixed' ELSE 'Single' END
)
SELECT line_no, sub_num, CASE WHEN fault IS NULL THEN trial_number END AS trial_number,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_no < max(line_no) OVER (PARTITION BY sub_num, judged.trial_number, fault)
                THEN 'superseded'
            ELSE 'used' END AS fate
FROM judged
