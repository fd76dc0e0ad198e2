-- Hundredths of a mean n / d are (200 |n| + d) // (2 d), signed; ratings carry one decimal.
SELECT m.release_year, k.key_name, k.key_value, COUNT(*) AS count,
       CASE WHEN COUNT(m.vote_average) > 0 THEN CAST(SIGN(SUM(m.vote_average)) * ((200 * ABS(CAST(SUM(m.vote_average) * 10 AS HUGEINT)) + COUNT(m.vote_average) * 10) // (2 * COUNT(m.vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating
FROM m JOIN movie_labels k ON k.movie_id = m.movie_id
WHERE m.release_year BETWEEN 2015 AND 2023
GROUP BY 1, 2, 3
HAVING COUNT(*) >= 10
