-- Hundredths of n / d are (200 |n| + d) // (2 d), signed; millions divide d by a further 1,000,000.
WITH items AS (
    SELECT trim(item, ' ') AS actor, vote_average, budget, revenue
    FROM m, unnest(string_split(star1 || ',' || star2 || ',' || star3 || ',' || star4, ',')) AS t(item)
    WHERE budget > 0 AND revenue > 0 AND release_year >= 2010
), grouped AS (
    SELECT actor, COUNT(*) AS movie_count,
           CASE WHEN COUNT(vote_average) > 0 THEN CAST(SIGN(SUM(vote_average)) * ((200 * ABS(CAST(SUM(vote_average) * 10 AS HUGEINT)) + COUNT(vote_average) * 10)
                // (2 * COUNT(vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
           CAST(SIGN(SUM(budget)) * ((200 * ABS(CAST(SUM(budget) AS HUGEINT)) + COUNT(budget) * 1000000) // (2 * COUNT(budget) * 1000000)) AS DOUBLE) / 100 AS avg_budget_millions,
           CAST(SIGN(SUM(revenue)) * ((200 * ABS(CAST(SUM(revenue) AS HUGEINT)) + COUNT(revenue) * 1000000) // (2 * COUNT(revenue) * 1000000)) AS DOUBLE) / 100 AS avg_revenue_millions,
           CAST(SIGN(SUM(revenue - budget)) * ((200 * ABS(CAST(SUM(revenue - budget) AS HUGEINT)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_profit_millions
    FROM items WHERE actor <> '' GROUP BY actor HAVING COUNT(*) >= 5
)
SELECT * FROM grouped ORDER BY total_profit_millions DESC NULLS FIRST, actor LIMIT 30
