-- Hundredths of n / d are (200 |n| + d) // (2 d), signed; millions divide d by a further 1,000,000.
WITH labelled AS (
    SELECT m.genres, m.vote_average, m.budget, m.revenue, m.runtime, m.popularity, r.key_value AS rating_category
    FROM m LEFT JOIN movie_labels r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
    WHERE m.budget > 0 AND m.revenue > 0 AND m.release_year >= 2000 AND m.genres IS NOT NULL AND m.genres <> ''
), items AS (
    SELECT trim(item, ' ') AS genre, vote_average, budget, revenue, runtime, popularity, rating_category
    FROM labelled, unnest(string_split(genres, ',')) AS t(item)
), grouped AS (
    SELECT genre, COUNT(*) AS total_movies,
           CASE WHEN COUNT(vote_average) > 0 THEN CAST(SIGN(SUM(vote_average)) * ((200 * ABS(CAST(SUM(vote_average) * 10 AS HUGEINT)) + COUNT(vote_average) * 10) // (2 * COUNT(vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
           COUNT(*) FILTER (WHERE rating_category = 'excellent') AS excellent_movies,
           COUNT(*) FILTER (WHERE rating_category = 'good') AS good_movies,
           COUNT(*) FILTER (WHERE rating_category = 'average') AS average_movies,
           CAST(SIGN(SUM(budget)) * ((200 * ABS(CAST(SUM(budget) AS HUGEINT)) + COUNT(budget) * 1000000) // (2 * COUNT(budget) * 1000000)) AS DOUBLE) / 100 AS avg_budget_millions,
           CAST(SIGN(SUM(revenue)) * ((200 * ABS(CAST(SUM(revenue) AS HUGEINT)) + COUNT(revenue) * 1000000) // (2 * COUNT(revenue) * 1000000)) AS DOUBLE) / 100 AS avg_revenue_millions,
           CASE WHEN COUNT(runtime) > 0 THEN CAST(SIGN(SUM(runtime)) * ((200 * ABS(CAST(SUM(runtime) AS HUGEINT)) + COUNT(runtime)) // (2 * COUNT(runtime))) AS DOUBLE) / 100 END AS avg_runtime,
           CASE WHEN COUNT(popularity) > 0 THEN CAST(SIGN(SUM(popularity)) * ((200 * ABS(CAST(SUM(popularity) * 1000 AS HUGEINT)) + COUNT(popularity) * 1000) // (2 * COUNT(popularity) * 1000)) AS DOUBLE) / 100 END AS avg_popularity,
           CAST(SIGN(SUM(revenue - budget)) * ((200 * ABS(CAST(SUM(revenue - budget) AS HUGEINT)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_profit_millions
    FROM items GROUP BY genre HAVING COUNT(*) >= 20
)
SELECT * FROM grouped ORDER BY avg_rating DESC NULLS FIRST, total_movies DESC, genre LIMIT 25
