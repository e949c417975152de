-- How many trials were coded twice, and on how many frames the two codings agree.
WITH codings AS (
    SELECT a.*, exported_at FROM coded_line_audit a JOIN coded_trials USING (line_no)
), pairs AS (
    SELECT u.sub_num AS study_id, u.line_no AS used_line, min(s.line_no) AS other_line
    FROM codings u
    LEFT JOIN codings s ON s.fate = 'superseded' AND s.sub_num = u.sub_num
        AND s.trial_number = u.trial_number AND s.exported_at <> u.exported_at
    WHERE u.fate = 'used' GROUP BY ALL
), cells AS (
    SELECT *, coalesce(lag(code) OVER in_turn <> code OR lead(code) OVER in_turn <> code, false) AS moves
    FROM coded_frames WINDOW in_turn AS (PARTITION BY line_no ORDER BY time_from_noun)
), compared AS (
    SELECT used_line, (a.code = b.code)::INT AS agrees, a.moves OR b.moves AS moves
    FROM pairs
    JOIN cells a ON a.line_no = used_line
    JOIN cells b ON b.line_no = other_line AND b.time_from_noun = a.time_from_noun
)
SELECT study_id, count(DISTINCT used_line) AS n_trials, count(DISTINCT other_line) AS n_recoded,
       count(agrees) AS n_frames, count(agrees) FILTER (moves) AS n_movement,
       avg(agrees) AS agreement, avg(agrees) FILTER (moves) AS movement_agreement,
       count(DISTINCT study_id) FILTER (other_line IS NOT NULL) / nullif(count(DISTINCT study_id), 0)
           AS recoded_share
FROM pairs LEFT JOIN compared USING (used_line)
GROUP BY ROLLUP (study_id)
