-- The analysed participants per attribute and level.
WITH described AS (
    SELECT unnest([site, 'all']) AS site, gender, ethnicity, child_dom_lang, study_lang_dom,
           CASE WHEN prof_eng = prof_o THEN 'yes' WHEN prof_eng <> prof_o THEN 'no' END
               AS equal_proficiency,
           CASE WHEN aoa_en IS NULL OR aoa_o IS NULL THEN NULL
                WHEN aoa_en = 0 AND aoa_o = 0 THEN 'yes' ELSE 'no' END AS from_birth
    FROM analysed_roster
)
SELECT site, attribute, level, count(*) AS n
FROM described UNPIVOT INCLUDE NULLS (level FOR attribute IN (COLUMNS(* EXCLUDE (site))))
GROUP BY ALL
