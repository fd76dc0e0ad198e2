-- Hundredths of a mean n / d are (200 |n| + d) // (2 d), signed; ratings carry one decimal, popularity three.
SELECT release_year, COUNT(*) AS total_movies,
       CASE WHEN COUNT(vote_average) > 0 THEN CAST(SIGN(SUM(vote_average)) * ((200 * ABS(CAST(SUM(vote_average) * 10 AS HUGEINT)) + COUNT(vote_average) * 10)
            // (2 * COUNT(vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
       CAST(SIGN(SUM(budget)) * ((200 * ABS(CAST(SUM(budget) AS HUGEINT)) + COUNT(budget)) // (2 * COUNT(budget))) AS DOUBLE) / 100 AS avg_budget,
       CAST(SIGN(SUM(revenue)) * ((200 * ABS(CAST(SUM(revenue) AS HUGEINT)) + COUNT(revenue)) // (2 * COUNT(revenue))) AS DOUBLE) / 100 AS avg_revenue,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue,
       CASE WHEN COUNT(runtime) > 0 THEN CAST(SIGN(SUM(runtime)) * ((200 * ABS(CAST(SUM(runtime) AS HUGEINT)) + COUNT(runtime))
            // (2 * COUNT(runtime))) AS DOUBLE) / 100 END AS avg_runtime,
       COUNT(*) FILTER (WHERE vote_average > 7.0) AS high_rated_movies,
       COUNT(*) FILTER (WHERE vote_average > 8.0) AS excellent_movies,
       CAST(SIGN(SUM(revenue - budget)) * ((200 * ABS(CAST(SUM(revenue - budget) AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))) AS DOUBLE) / 100 AS avg_profit,
       CASE WHEN COUNT(popularity) > 0 THEN CAST(SIGN(SUM(popularity)) * ((200 * ABS(CAST(SUM(popularity) * 1000 AS HUGEINT)) + COUNT(popularity) * 1000)
            // (2 * COUNT(popularity) * 1000)) AS DOUBLE) / 100 END AS avg_popularity
FROM m
WHERE budget > 0 AND revenue > 0 AND release_year BETWEEN 2000 AND 2023
GROUP BY release_year
