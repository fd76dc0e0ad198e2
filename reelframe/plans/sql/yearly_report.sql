-- Means of whole figures are rounded exactly: hundredths of n / d are (200 |n| + d) // (2 d), signed.
SELECT release_year, COUNT(*) AS total_movies,
       CAST(SUM(vote_average) AS DOUBLE) / COUNT(vote_average) AS avg_rating,
       CAST(SUM(budget) AS DOUBLE) / COUNT(budget) AS avg_budget,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(revenue) AS avg_revenue,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue,
       CAST(SUM(runtime) AS DOUBLE) / COUNT(runtime) AS avg_runtime,
       COUNT(*) FILTER (WHERE vote_average > 7.0) AS high_rated_movies,
       CAST(SIGN(SUM(revenue - budget)) * ((200 * ABS(CAST(SUM(revenue - budget) AS HUGEINT)) + COUNT(*))
            // (2 * COUNT(*))) AS DOUBLE) / 100 AS avg_profit
FROM m
WHERE budget > 0 AND revenue > 0 AND release_year BETWEEN 2010 AND 2023
GROUP BY release_year
