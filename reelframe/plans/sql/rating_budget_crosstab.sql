SELECT r.key_value AS rating_category, b.key_value AS budget_category, COUNT(*) AS movie_count,
       CAST(SUM(m.vote_average) AS DOUBLE) / COUNT(m.vote_average) AS avg_rating,
       CAST(SUM(m.budget) AS DOUBLE) / COUNT(m.budget) AS avg_budget
FROM m
JOIN movie_labels r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
JOIN movie_labels b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
WHERE m.budget > 0
GROUP BY 1, 2
