SELECT movie_id, title, vote_average, overview
FROM m WHERE COALESCE(contains(lower(title), 'action'), false) OR COALESCE(contains(lower(overview), 'action'), false)
ORDER BY vote_average DESC NULLS FIRST, movie_id ASC NULLS LAST
LIMIT 50
