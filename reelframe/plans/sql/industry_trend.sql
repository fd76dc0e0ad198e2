-- Hundredths of n / d are (200 |n| + d) // (2 d), signed; millions divide d by a further 1,000,000.
-- Return on budget: each revenue / budget is carried to 14 decimals (half away from zero), then averaged.
WITH rows AS (
    SELECT m.*, r.key_value AS rating_category, b.key_value AS budget_category, t.key_value AS runtime_category,
           (2 * CAST(m.revenue AS HUGEINT) * 100000000000000 + m.budget) // (2 * CAST(m.budget AS HUGEINT)) AS roi_units
    FROM m
    LEFT JOIN movie_labels r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
    LEFT JOIN movie_labels b ON b.movie_id = m.movie_id AND b.key_name = 'budget_category'
    LEFT JOIN movie_labels t ON t.movie_id = m.movie_id AND t.key_name = 'runtime_category'
    WHERE m.budget > 0 AND m.revenue > 0 AND m.release_year BETWEEN 2000 AND 2023
)
SELECT release_year, COUNT(*) AS total_movies,
       CASE WHEN COUNT(vote_average) > 0 THEN CAST(SIGN(SUM(vote_average)) * ((200 * ABS(CAST(SUM(vote_average) * 10 AS HUGEINT)) + COUNT(vote_average) * 10) // (2 * COUNT(vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
       COUNT(*) FILTER (WHERE rating_category = 'excellent') AS excellent_count,
       COUNT(*) FILTER (WHERE rating_category = 'good') AS good_count,
       COUNT(*) FILTER (WHERE rating_category = 'average') AS average_count,
       CAST(SIGN(SUM(budget)) * ((200 * ABS(CAST(SUM(budget) AS HUGEINT)) + COUNT(budget) * 1000000) // (2 * COUNT(budget) * 1000000)) AS DOUBLE) / 100 AS avg_budget_millions,
       COUNT(*) FILTER (WHERE budget_category = 'blockbuster') AS blockbuster_count,
       COUNT(*) FILTER (WHERE budget_category = 'big_budget') AS big_budget_count,
       COUNT(*) FILTER (WHERE budget_category = 'medium_budget') AS medium_budget_count,
       CASE WHEN COUNT(runtime) > 0 THEN CAST(SIGN(SUM(runtime)) * ((200 * ABS(CAST(SUM(runtime) AS HUGEINT)) + COUNT(runtime)) // (2 * COUNT(runtime))) AS DOUBLE) / 100 END AS avg_runtime,
       COUNT(*) FILTER (WHERE runtime_category = 'very_long') AS very_long_movies,
       COUNT(*) FILTER (WHERE runtime_category = 'long') AS long_movies,
       COUNT(*) FILTER (WHERE runtime_category = 'standard') AS standard_movies,
       CAST(SIGN(SUM(revenue - budget)) * ((200 * ABS(CAST(SUM(revenue - budget) AS HUGEINT)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_profit_millions,
       CAST((200 * SUM(roi_units) + COUNT(roi_units) * 100000000000000) // (2 * COUNT(roi_units) * 100000000000000) AS DOUBLE) / 100 AS avg_roi,
       CASE WHEN COUNT(popularity) > 0 THEN CAST(SIGN(SUM(popularity)) * ((200 * ABS(CAST(SUM(popularity) * 1000 AS HUGEINT)) + COUNT(popularity) * 1000) // (2 * COUNT(popularity) * 1000)) AS DOUBLE) / 100 END AS avg_popularity
FROM rows GROUP BY release_year
