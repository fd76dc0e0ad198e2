-- Hundredths of a mean n / d are (200 |n| + d) // (2 d), signed; ratings carry one decimal.
WITH labelled AS (
    SELECT m.genres, m.vote_average, m.budget, m.revenue, r.key_value AS rating_category
    FROM m LEFT JOIN movie_labels r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
    WHERE m.budget > 0 AND m.revenue > 0 AND m.release_year >= 2000 AND m.genres IS NOT NULL AND m.genres <> ''
), items AS (
    SELECT trim(item, ' ') AS genre, vote_average, budget, revenue, rating_category
    FROM labelled, unnest(string_split(genres, ',')) AS t(item)
), grouped AS (
    SELECT genre, COUNT(*) AS total_movies,
           CASE WHEN COUNT(vote_average) > 0 THEN CAST(SIGN(SUM(vote_average)) * ((200 * ABS(CAST(SUM(vote_average) * 10 AS HUGEINT)) + COUNT(vote_average) * 10) // (2 * COUNT(vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
           COUNT(*) FILTER (WHERE rating_category = 'excellent') AS excellent_movies,
           COUNT(*) FILTER (WHERE rating_category = 'good') AS good_movies,
           CAST(SIGN(SUM(budget)) * ((200 * ABS(CAST(SUM(budget) AS HUGEINT)) + COUNT(budget)) // (2 * COUNT(budget))) AS DOUBLE) / 100 AS avg_budget,
           CAST(SIGN(SUM(revenue)) * ((200 * ABS(CAST(SUM(revenue) AS HUGEINT)) + COUNT(revenue)) // (2 * COUNT(revenue))) AS DOUBLE) / 100 AS avg_revenue,
           CAST(SUM(revenue - budget) AS BIGINT) AS total_profit
    FROM items GROUP BY genre HAVING COUNT(*) >= 10
)
SELECT * FROM grouped ORDER BY avg_rating DESC NULLS FIRST, total_movies DESC, genre LIMIT 20
