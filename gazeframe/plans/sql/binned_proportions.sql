-- Shares of looking per trial, bin and picture, with their transforms.
WITH counts AS (
    SELECT site, study_id, trial_number, floor(time_from_noun / 100)::BIGINT AS time_bin, aoi,
           trial_type, count(*) FILTER (if(aoi = 'target', target_look, distractor_look)) AS y,
           nullif(count(*) FILTER (NOT trackloss), 0) AS n
    FROM (SELECT *, unnest(['target', 'distractor']) AS aoi FROM response_window_clean)
    GROUP BY ALL
), shares AS (
    SELECT *, y / n AS prop, min(nullif(least(prop, 1 - prop), 0)) OVER () / 2 AS e,
           CASE WHEN prop < e THEN e WHEN prop > 1 - e THEN 1 - e WHEN e > 0 THEN prop END AS q
    FROM counts
)
SELECT site, study_id, trial_number, time_bin, aoi, 100 * time_bin AS bin_start, trial_type,
       y AS samples_in_aoi, coalesce(n, 0) AS samples_total, prop,
       ln((y + 0.5) / (n - y + 0.5)) AS elog, 1 / (1 / (y + 0.5) + 1 / (n - y + 0.5)) AS weight,
       ln(q / (1 - q)) AS logit_adjusted, asin(sqrt(prop)) AS arcsine
FROM shares
