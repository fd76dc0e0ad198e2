-- Hundredths of n / d are (200 |n| + d) // (2 d), signed; millions divide d by a further 1,000,000.
SELECT k.key_name, k.key_value, COUNT(*) AS count,
       CASE WHEN COUNT(m.vote_average) > 0 THEN CAST(SIGN(SUM(m.vote_average)) * ((200 * ABS(CAST(SUM(m.vote_average) * 10 AS HUGEINT)) + COUNT(m.vote_average) * 10)
            // (2 * COUNT(m.vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
       CAST(SIGN(SUM(m.budget)) * ((200 * ABS(CAST(SUM(m.budget) AS HUGEINT)) + COUNT(m.budget) * 1000000) // (2 * COUNT(m.budget) * 1000000)) AS DOUBLE) / 100 AS avg_budget_millions,
       CAST(SIGN(SUM(m.revenue)) * ((200 * ABS(CAST(SUM(m.revenue) AS HUGEINT)) + COUNT(m.revenue) * 1000000) // (2 * COUNT(m.revenue) * 1000000)) AS DOUBLE) / 100 AS avg_revenue_millions
FROM m JOIN movie_labels k ON k.movie_id = m.movie_id
WHERE m.budget > 0 AND m.revenue > 0
GROUP BY 1, 2
