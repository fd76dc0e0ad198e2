SELECT movie_id, title, vote_average, vote_count, release_year
FROM m WHERE vote_average > 8.0
ORDER BY vote_average DESC NULLS FIRST, vote_count DESC NULLS FIRST, movie_id ASC NULLS LAST
LIMIT 20
