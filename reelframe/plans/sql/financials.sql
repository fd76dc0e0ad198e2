SELECT movie_id, title, budget, revenue, revenue - budget AS profit,
       CAST(SIGN(revenue) * ((200 * ABS(CAST(revenue AS HUGEINT)) + budget) // (2 * CAST(budget AS HUGEINT))) AS DOUBLE) / 100 AS roi,
       release_year,
       CASE WHEN revenue > budget * 3 THEN 'blockbuster' WHEN revenue > budget * 2 THEN 'very_successful'
            WHEN revenue > budget THEN 'successful' ELSE 'unsuccessful' END AS success_category
FROM m WHERE budget > 1000000 AND revenue > 0
ORDER BY revenue - budget DESC NULLS FIRST, movie_id ASC NULLS LAST
LIMIT 60
