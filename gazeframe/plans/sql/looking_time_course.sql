-- Mean target looking in every bin of the analysed trials.
SELECT site, trial_type, bin_start, count(*) AS n, avg(share) AS prop,
       stddev_samp(share) / sqrt(n) AS se
FROM (
    SELECT site, study_id, trial_number, trial_type,
           100 * floor(time_from_noun / 100)::BIGINT AS bin_start, avg(target_look::INT) AS share
    FROM combined_gaze_samples SEMI JOIN response_window_clean USING (site, study_id, trial_number)
    WHERE NOT trackloss
    GROUP BY ALL
)
GROUP BY site, trial_type, bin_start
