-- Participants per site and year of parental education, in four bins.
WITH cohorts AS (
    SELECT site, edu_years, count(*) AS n_participants, min(edu_years) OVER () AS low,
           (max(edu_years) OVER () - low) / 4 AS width,
           1 + len([k FOR k IN [1, 2, 3] IF edu_years > low + k * width]) AS bin
    FROM analysed_roster
    WHERE edu_years IS NOT NULL
    GROUP BY site, edu_years
)
SELECT site, edu_years, n_participants, bin::INT AS bin, low + (bin - 1) * width AS bin_low,
       low + bin * width AS bin_high,
       (sum(n_participants) OVER (PARTITION BY bin))::BIGINT AS bin_participants
FROM cohorts
