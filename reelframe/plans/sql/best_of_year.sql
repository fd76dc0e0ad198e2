SELECT movie_id, title, vote_average, budget, revenue
FROM m WHERE release_year = 2020
ORDER BY vote_average DESC NULLS FIRST, movie_id ASC NULLS LAST
LIMIT 15
