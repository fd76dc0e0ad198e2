SELECT r.key_value AS category, COUNT(*) AS count,
       CAST(SUM(m.vote_average) AS DOUBLE) / COUNT(m.vote_average) AS avg_rating
FROM m JOIN movie_labels r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
WHERE m.release_year >= 2015
GROUP BY 1
