SELECT movie_id, title, vote_average, overview
FROM m
WHERE vote_average > 6.0
  AND (COALESCE(contains(lower(title), 'action'), false) OR COALESCE(contains(lower(overview), 'action'), false)
       OR COALESCE(contains(lower(title), 'adventure'), false) OR COALESCE(contains(lower(overview), 'adventure'), false))
ORDER BY vote_average DESC NULLS FIRST, movie_id ASC NULLS LAST
LIMIT 75
