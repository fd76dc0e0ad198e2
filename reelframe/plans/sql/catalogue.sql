-- The typed catalogue: every delivered record of movie_raw cleaned, then the first record (by source_file,
-- row_no) of each movie key and every record without a key.
WITH present AS (
    SELECT source_file, row_no,
        CASE WHEN movie_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE movie_id END AS movie_id,
        CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title,
        CASE WHEN vote_average IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vote_average END AS vote_average,
        CASE WHEN vote_count IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vote_count END AS vote_count,
        CASE WHEN status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE status END AS status,
        CASE WHEN release_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE release_date END AS release_date,
        CASE WHEN revenue IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE revenue END AS revenue,
        CASE WHEN runtime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE runtime END AS runtime,
        CASE WHEN adult IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE adult END AS adult,
        CASE WHEN genres IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE genres END AS genres,
        CASE WHEN overview_sentiment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE overview_sentiment END AS overview_sentiment,
        CASE WHEN cast_members IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cast_members END AS cast_members,
        CASE WHEN crew_members IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE crew_members END AS crew_members,
        CASE WHEN genres_list IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE genres_list END AS genres_list,
        CASE WHEN keywords IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE keywords END AS keywords,
        CASE WHEN director_of_photography IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE director_of_photography END AS director_of_photography,
        CASE WHEN producers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE producers END AS producers,
        CASE WHEN music_composer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE music_composer END AS music_composer,
        CASE WHEN star1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE star1 END AS star1,
        CASE WHEN star2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE star2 END AS star2,
        CASE WHEN star3 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE star3 END AS star3,
        CASE WHEN star4 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE star4 END AS star4,
        CASE WHEN writer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE writer END AS writer,
        CASE WHEN original_language IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE original_language END AS original_language,
        CASE WHEN original_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE original_title END AS original_title,
        CASE WHEN popularity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE popularity END AS popularity,
        CASE WHEN budget IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE budget END AS budget,
        CASE WHEN tagline IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tagline END AS tagline,
        CASE WHEN production_companies IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE production_companies END AS production_companies,
        CASE WHEN production_countries IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE production_countries END AS production_countries,
        CASE WHEN spoken_languages IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE spoken_languages END AS spoken_languages,
        CASE WHEN homepage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE homepage END AS homepage,
        CASE WHEN imdb_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE imdb_id END AS imdb_id,
        CASE WHEN tmdb_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tmdb_id END AS tmdb_id,
        CASE WHEN video IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE video END AS video,
        CASE WHEN poster_path IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE poster_path END AS poster_path,
        CASE WHEN backdrop_path IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE backdrop_path END AS backdrop_path,
        CASE WHEN release_year IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE release_year END AS release_year,
        CASE WHEN collection_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE collection_name END AS collection_name,
        CASE WHEN collection_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE collection_id END AS collection_id,
        CASE WHEN genres_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE genres_id END AS genres_id,
        CASE WHEN original_language_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE original_language_code END AS original_language_code,
        CASE WHEN overview IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE overview END AS overview,
        CASE WHEN all_combined_keywords IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE all_combined_keywords END AS all_combined_keywords
    FROM movie_raw
), records AS (
    SELECT p.source_file, p.row_no,
        CASE WHEN LOWER(TRIM(p.movie_id)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL ELSE CAST(ROUND(CAST(p.movie_id AS DECIMAL(38,10)), 0) AS INTEGER) END AS movie_id,
        SUBSTRING(p.title, 1, 1000) AS title,
        CASE WHEN LOWER(TRIM(p.vote_average)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL ELSE CAST(ROUND(CAST(p.vote_average AS DECIMAL(38,10)), 1) AS DECIMAL(3,1)) END AS vote_average,
        CASE WHEN LOWER(TRIM(p.vote_count)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL ELSE CAST(ROUND(CAST(p.vote_count AS DECIMAL(38,10)), 0) AS INTEGER) END AS vote_count,
        p.status AS status,
        TRY_CAST(TRY_STRPTIME(SUBSTRING(p.release_date, 1, 10), '%Y-%m-%d') AS DATE) AS release_date,
        CASE WHEN LOWER(TRIM(p.revenue)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL ELSE CAST(ROUND(CAST(p.revenue AS DECIMAL(38,10)), 0) AS BIGINT) END AS revenue,
        CASE WHEN LOWER(TRIM(p.runtime)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL ELSE CAST(ROUND(CAST(p.runtime AS DECIMAL(38,10)), 0) AS INTEGER) END AS runtime,
        COALESCE(LOWER(p.adult) = 'true', false) AS adult,
        p.genres AS genres,
        p.overview_sentiment AS overview_sentiment,
        p.cast_members AS cast_members,
        p.crew_members AS crew_members,
        p.genres_list AS genres_list,
        p.keywords AS keywords,
        p.director_of_photography AS director_of_photography,
        p.producers AS producers,
        p.music_composer AS music_composer,
        p.star1 AS star1,
        p.star2 AS star2,
        p.star3 AS star3,
        p.star4 AS star4,
        p.writer AS writer,
        p.original_language AS original_language,
        SUBSTRING(p.original_title, 1, 1000) AS original_title,
        CASE WHEN LOWER(TRIM(p.popularity)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL ELSE CAST(ROUND(CAST(p.popularity AS DECIMAL(38,10)), 3) AS DECIMAL(10,3)) END AS popularity,
        CASE WHEN LOWER(TRIM(p.budget)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL ELSE CAST(ROUND(CAST(p.budget AS DECIMAL(38,10)), 0) AS BIGINT) END AS budget,
        SUBSTRING(p.tagline, 1, 1000) AS tagline,
        p.production_companies AS production_companies,
        p.production_countries AS production_countries,
        p.spoken_languages AS spoken_languages,
        p.homepage AS homepage,
        p.imdb_id AS imdb_id,
        p.tmdb_id AS tmdb_id,
        COALESCE(LOWER(p.video) = 'true', false) AS video,
        p.poster_path AS poster_path,
        p.backdrop_path AS backdrop_path,
        CASE WHEN LOWER(TRIM(p.release_year)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL ELSE CAST(ROUND(CAST(p.release_year AS DECIMAL(38,10)), 0) AS INTEGER) END AS release_year,
        p.collection_name AS collection_name,
        p.collection_id AS collection_id,
        p.genres_id AS genres_id,
        p.original_language_code AS original_language_code,
        SUBSTRING(p.overview, 1, 1000) AS overview,
        p.all_combined_keywords AS all_combined_keywords
    FROM present p
)
SELECT * EXCLUDE (source_file, row_no) FROM (
    SELECT * FROM records WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY source_file, row_no) = 1
    UNION ALL
    SELECT * FROM records WHERE movie_id IS NULL
)
