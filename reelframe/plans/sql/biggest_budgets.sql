SELECT movie_id, title, budget, revenue, revenue - budget AS profit
FROM m WHERE budget > 100000000
ORDER BY budget DESC NULLS FIRST, movie_id ASC NULLS LAST
LIMIT 10
