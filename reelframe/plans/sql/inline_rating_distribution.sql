SELECT CASE WHEN vote_average >= 8.0 THEN 'excellent' WHEN vote_average >= 7.0 THEN 'good'
            WHEN vote_average >= 6.0 THEN 'average' WHEN vote_average >= 5.0 THEN 'below_average' ELSE 'poor' END AS category,
       COUNT(*) AS count,
       CAST(SUM(vote_average) AS DOUBLE) / COUNT(vote_average) AS avg_rating
FROM m WHERE release_year >= 2015
GROUP BY 1
