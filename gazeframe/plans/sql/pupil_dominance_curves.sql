-- Local lines through the dilation after the noun, by language dominance.
WITH paired AS (
    SELECT study_lang_dom, trial_type, time_from_zero - 3000 AS x, dilation AS y,
           unnest(range(0, 1951, 50)) AS time_ms
    FROM pupil_corrected_samples JOIN tracked_roster USING (study_id) WHERE x BETWEEN 0 AND 1998
), weighted AS (
    SELECT *, (1 - (abs(x - time_ms) / 250) ** 3) ** 3 AS w,
           sum(w * x) OVER here / sum(w) OVER here AS centre
    FROM paired
    WHERE abs(x - time_ms) < 250 AND y IS NOT NULL
    WINDOW here AS (PARTITION BY study_lang_dom, trial_type, time_ms)
)
SELECT study_lang_dom, trial_type, time_ms, count(*) AS n_samples,
       sum(w * y) / sum(w)
       + sum(w * (x - centre) * y) / sum(w * (x - centre) ** 2) * (time_ms - centre) AS dilation
FROM weighted
GROUP BY study_lang_dom, trial_type, time_ms, centre
HAVING count(DISTINCT x) > 1
