SELECT m.movie_id, m.title, r.key_value AS rating_category, t.key_value AS runtime_category, b.key_value AS budget_category
FROM m
LEFT JOIN movie_labels r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
LEFT JOIN movie_labels t ON t.movie_id = m.movie_id AND t.key_name = 'runtime_category'
LEFT JOIN movie_labels b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
