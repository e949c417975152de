-- The corrected samples of both analysed epochs, with their windows.
SELECT 'article' AS epoch, *,
       CASE WHEN time_from_article BETWEEN 1 AND 600 THEN ceil(time_from_article / 200) END::INT
           AS window_number
FROM pupil_corrected_samples
WHERE time_from_article BETWEEN 0 AND 2000 AND time_from_zero < 3000
UNION ALL
SELECT 'noun', *,
       if(time_from_zero BETWEEN 3001 AND 4800, ceil((time_from_zero - 3000) / 200), 10)::INT
FROM pupil_corrected_samples
WHERE time_from_zero BETWEEN 3000 AND 4998
