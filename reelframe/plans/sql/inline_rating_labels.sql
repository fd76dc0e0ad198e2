SELECT title, rating_category FROM (
    SELECT title, vote_average, movie_id,
           CASE WHEN vote_average >= 8.0 THEN 'excellent' WHEN vote_average >= 7.0 THEN 'good'
                WHEN vote_average >= 6.0 THEN 'average' WHEN vote_average >= 5.0 THEN 'below_average' ELSE 'poor' END AS rating_category
    FROM m WHERE release_year = 2020
    ORDER BY vote_average DESC NULLS FIRST, movie_id ASC NULLS LAST
    LIMIT 100)
