-- One row per hand-coded line and frame.
SELECT line_no, replace(frame[3:], 'm', '-')::BIGINT AS time_from_noun, code
FROM (SELECT line_no, COLUMNS('^f_m?\d+$') FROM coded_trials)
UNPIVOT INCLUDE NULLS (code FOR frame IN (COLUMNS('^f_')))
