-- The analysed participants' numeric measures.
WITH cells AS (
    SELECT measure, unnest(['tracked', 'coded', 'all']) AS site
    FROM unnest(['age_years', 'vocab_dom', 'vocab_non_dom', 'vocab_total', 'lang_mix', 'edu_years'])
        AS measures(measure)
), measured AS (
    SELECT unnest([site, 'all']) AS site, study_id, measure, x
    FROM analysed_roster UNPIVOT INCLUDE NULLS (
        x FOR measure IN (age_years, vocab_dom, vocab_non_dom, vocab_total, lang_mix, edu_years))
)
SELECT measure, site, count(x) AS n, count(study_id) - n AS n_missing, avg(x) AS mean,
       stddev_samp(x) AS sd, min(x) AS min_value, max(x) AS max_value
FROM cells LEFT JOIN measured USING (measure, site)
GROUP BY measure, site
