-- The participants' background per site, as numbers and printed cells.
WITH numbers AS (
    SELECT site, count(*) AS n, count(*) FILTER (child_dom_lang = 'English') AS n_english,
           count(*) FILTER (aoa_en = 0 AND aoa_o = 0) AS n_from_birth,
           min(nullif(abs(aoa_en - aoa_o), 0))::BIGINT AS gap_min,
           max(nullif(abs(aoa_en - aoa_o), 0))::BIGINT AS gap_max,
           avg(age_years) AS age_mean, min(age_years) AS age_min, max(age_years) AS age_max,
           avg(vocab_dom) AS vocab_dom_mean, stddev_samp(vocab_dom) AS vocab_dom_sd,
           avg(vocab_non_dom) AS vocab_non_dom_mean, stddev_samp(vocab_non_dom) AS vocab_non_dom_sd,
           avg(edu_years) AS edu_mean, stddev_samp(edu_years) AS edu_sd
    FROM analysed_roster
    GROUP BY site
), printed AS (
    SELECT site,
           rtrim(rtrim(printf('%.2f', round_even(COLUMNS('_(mean|sd|min|max)$')::DOUBLE, 2)), '0'), '.')
    FROM numbers
)
SELECT numbers.*,
       p.age_mean || ' (' || p.age_min || ' -- ' || p.age_max || ')' AS age_text,
       p.gap_min || ' -- ' || p.gap_max AS gap_text,
       p.vocab_dom_mean || ' (' || p.vocab_dom_sd || ')' AS vocab_dom_text,
       p.vocab_non_dom_mean || ' (' || p.vocab_non_dom_sd || ')' AS vocab_non_dom_text,
       p.edu_mean || ' (' || p.edu_sd || ')' AS edu_text
FROM numbers JOIN printed p USING (site)
