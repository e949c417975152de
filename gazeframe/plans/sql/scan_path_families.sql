-- Each family's share of every participant's trials, zeros included, compared between the trial types.
WITH shares AS (
    SELECT family, site, study_id, count(*) FILTER (typical_path = family) AS n,
           avg((typical_path = family)::INT) FILTER (trial_type = 'Mixed') AS mixed,
           avg((typical_path = family)::INT) FILTER (trial_type = 'Single') AS single
    FROM similar_scan_paths, (SELECT DISTINCT typical_path AS family FROM similar_scan_paths)
    GROUP BY ALL
)
SELECT family AS typical_path, sum(n)::BIGINT AS n_trials, count(*) FILTER (n > 0) AS n_participants,
       avg(mixed) AS share_mixed, avg(single) AS share_single, avg(mixed - single) AS difference,
       stddev_samp(mixed - single) / sqrt(count(*)) AS se
FROM shares GROUP BY family
