-- Hundredths of a mean n / d are (200 |n| + d) // (2 d), signed; ratings carry one decimal.
SELECT r.key_value AS rating_category, b.key_value AS budget_category, t.key_value AS runtime_category,
       COUNT(*) AS movie_count,
       CASE WHEN COUNT(m.vote_average) > 0 THEN CAST(SIGN(SUM(m.vote_average)) * ((200 * ABS(CAST(SUM(m.vote_average) * 10 AS HUGEINT)) + COUNT(m.vote_average) * 10)
            // (2 * COUNT(m.vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
       CAST(SIGN(SUM(m.budget)) * ((200 * ABS(CAST(SUM(m.budget) AS HUGEINT)) + COUNT(m.budget)) // (2 * COUNT(m.budget))) AS DOUBLE) / 100 AS avg_budget
FROM m
JOIN movie_labels r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
JOIN movie_labels b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
JOIN movie_labels t ON t.movie_id = m.movie_id AND t.key_name = 'runtime_category'
WHERE m.budget > 0
GROUP BY 1, 2, 3
HAVING COUNT(*) >= 5
