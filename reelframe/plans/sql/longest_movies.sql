SELECT movie_id, title, runtime, vote_average, release_year
FROM m WHERE runtime > 180
ORDER BY runtime DESC NULLS FIRST, movie_id ASC NULLS LAST
LIMIT 20
