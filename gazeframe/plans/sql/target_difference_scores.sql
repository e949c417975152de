-- Single minus Mixed looking per participant and named picture.
SELECT site, study_id, target,
       count(*) FILTER (trial_type = 'Single') AS n_single,
       count(*) FILTER (trial_type = 'Mixed') AS n_mixed,
       avg(prop) FILTER (trial_type = 'Single') AS prop_single,
       avg(prop) FILTER (trial_type = 'Mixed') AS prop_mixed,
       prop_single - prop_mixed AS difference
FROM trial_proportions
WHERE aoi = 'target'
GROUP BY site, study_id, target
HAVING n_single > 0 AND n_mixed > 0
