-- Hundredths of n / d are (200 |n| + d) // (2 d), signed; millions divide d by a further 1,000,000.
WITH items AS (
    SELECT trim(item, ' ') AS company, vote_average, budget, revenue, popularity
    FROM m, unnest(string_split(production_companies, ',')) AS t(item)
    WHERE budget > 0 AND revenue > 0 AND release_year >= 2010
      AND production_companies IS NOT NULL AND production_companies <> ''
), grouped AS (
    SELECT company, COUNT(*) AS movie_count,
           CASE WHEN COUNT(vote_average) > 0 THEN CAST(SIGN(SUM(vote_average)) * ((200 * ABS(CAST(SUM(vote_average) * 10 AS HUGEINT)) + COUNT(vote_average) * 10) // (2 * COUNT(vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
           CAST(SIGN(SUM(revenue)) * ((200 * ABS(CAST(SUM(revenue) AS HUGEINT)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_revenue_millions,
           CAST(SIGN(SUM(budget)) * ((200 * ABS(CAST(SUM(budget) AS HUGEINT)) + COUNT(budget) * 1000000) // (2 * COUNT(budget) * 1000000)) AS DOUBLE) / 100 AS avg_budget_millions,
           CAST(SIGN(SUM(revenue - budget)) * ((200 * ABS(CAST(SUM(revenue - budget) AS HUGEINT)) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_profit_millions,
           CAST(SIGN(SUM(revenue - budget)) * ((200 * ABS(CAST(SUM(revenue - budget) AS HUGEINT)) + COUNT(*) * 1000000) // (2 * COUNT(*) * 1000000)) AS DOUBLE) / 100 AS avg_profit_per_movie_millions,
           CASE WHEN COUNT(popularity) > 0 THEN CAST(SIGN(SUM(popularity)) * ((200 * ABS(CAST(SUM(popularity) * 1000 AS HUGEINT)) + COUNT(popularity) * 1000) // (2 * COUNT(popularity) * 1000)) AS DOUBLE) / 100 END AS avg_popularity,
           SUM(revenue) AS raw_revenue
    FROM items GROUP BY company HAVING COUNT(*) >= 10
)
SELECT * EXCLUDE (raw_revenue) FROM grouped ORDER BY raw_revenue DESC NULLS FIRST, company LIMIT 20
