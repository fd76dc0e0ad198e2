SELECT movie_id, title, release_date, vote_average, popularity
FROM m WHERE release_year >= 2020
ORDER BY release_date DESC NULLS FIRST, movie_id ASC NULLS LAST
LIMIT 40
