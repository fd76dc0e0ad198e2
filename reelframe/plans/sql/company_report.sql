-- Hundredths of a mean n / d are (200 |n| + d) // (2 d), signed.
WITH items AS (
    SELECT trim(item, ' ') AS company, vote_average, budget, revenue
    FROM m, unnest(string_split(production_companies, ',')) AS t(item)
    WHERE budget > 0 AND revenue > 0 AND release_year >= 2010
      AND production_companies IS NOT NULL AND production_companies <> ''
)
SELECT company, COUNT(*) AS movie_count,
       CASE WHEN COUNT(vote_average) > 0 THEN CAST(SIGN(SUM(vote_average)) * ((200 * ABS(CAST(SUM(vote_average) * 10 AS HUGEINT)) + COUNT(vote_average) * 10)
            // (2 * COUNT(vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue,
       CAST(SIGN(SUM(budget)) * ((200 * ABS(CAST(SUM(budget) AS HUGEINT)) + COUNT(budget)) // (2 * COUNT(budget))) AS DOUBLE) / 100 AS avg_budget,
       CAST(SUM(revenue - budget) AS BIGINT) AS total_profit,
       CAST(SIGN(SUM(revenue - budget)) * ((200 * ABS(CAST(SUM(revenue - budget) AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))) AS DOUBLE) / 100 AS avg_profit_per_movie
FROM items
GROUP BY company
HAVING COUNT(*) >= 5
ORDER BY total_revenue DESC NULLS FIRST, company
LIMIT 15
