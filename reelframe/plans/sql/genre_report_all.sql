-- Hundredths of a mean n / d are (200 |n| + d) // (2 d), signed; ratings carry one decimal.
WITH labelled AS (
    SELECT m.genres, m.vote_average, r.key_value AS rating_category
    FROM m LEFT JOIN movie_labels r ON r.movie_id = m.movie_id AND r.key_name = 'rating_category'
    WHERE m.release_year >= 2010 AND m.genres IS NOT NULL AND m.genres <> ''
), items AS (
    SELECT trim(item, ' ') AS genre, vote_average, rating_category
    FROM labelled, unnest(string_split(genres, ',')) AS t(item)
), grouped AS (
    SELECT genre, COUNT(*) AS total_movies,
           CASE WHEN COUNT(vote_average) > 0 THEN CAST(SIGN(SUM(vote_average)) * ((200 * ABS(CAST(SUM(vote_average) * 10 AS HUGEINT)) + COUNT(vote_average) * 10)
                // (2 * COUNT(vote_average) * 10)) AS DOUBLE) / 100 END AS avg_rating,
           COUNT(*) FILTER (WHERE rating_category = 'excellent') AS excellent_movies
    FROM items GROUP BY genre HAVING COUNT(*) >= 10
)
SELECT * FROM grouped ORDER BY avg_rating DESC NULLS FIRST, genre LIMIT 15
