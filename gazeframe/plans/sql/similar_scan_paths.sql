-- Each analysed trial's scan path, compared with every other. Typical paths are chosen one at a time.
WITH RECURSIVE letters AS (
    SELECT site, study_id, trial_number, trial_type, time_from_noun // 100 AS bin,
           CASE WHEN 2 * count(*) FILTER (target_look) > count(*) THEN 'T'
                WHEN 2 * count(*) FILTER (distractor_look) > count(*) THEN 'D' END AS letter
    FROM response_window_clean GROUP BY ALL
), spelt AS (
    SELECT site, study_id, trial_number, trial_type, string_agg(coalesce(letter, '-'), '' ORDER BY bin) AS scan_path
    FROM (SELECT DISTINCT site, study_id, trial_number, trial_type, unnest(range(4, 20)) AS bin FROM letters)
    LEFT JOIN letters USING (site, study_id, trial_number, trial_type, bin)
    GROUP BY ALL
), paths AS (
    SELECT scan_path, count(*) AS n_same, row_number() OVER (ORDER BY count(*) DESC, md5(scan_path) DESC) AS place
    FROM spelt GROUP BY scan_path
), choices AS (
    SELECT 0::BIGINT AS n_seen, []::VARCHAR[] AS chosen
    UNION ALL
    SELECT place, CASE WHEN list_min([levenshtein(known, scan_path) FOR known IN chosen]) <= 2 THEN chosen
                       ELSE list_append(chosen, scan_path) END
    FROM choices JOIN paths ON place = n_seen + 1
), near AS (
    SELECT a.scan_path, a.n_same, b.scan_path AS other, b.n_same AS n_other, b.place,
           levenshtein(a.scan_path, b.scan_path) AS edits, other IN (SELECT unnest(chosen) FROM choices) AS is_typical
    FROM paths a JOIN paths b ON levenshtein(a.scan_path, b.scan_path) <= 2
), families AS (
    SELECT scan_path, n_same, sum(n_other)::BIGINT AS n_similar,
           first(other ORDER BY edits, place) FILTER (is_typical) AS typical_path,
           (min(edits) FILTER (is_typical))::INT AS edits_from_typical
    FROM near GROUP BY ALL
)
SELECT * FROM spelt JOIN families USING (scan_path)
