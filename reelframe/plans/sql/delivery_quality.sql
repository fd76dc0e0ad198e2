WITH cells AS (
    SELECT source_file, row_no, movie_id AS movie_key,
           CASE WHEN movie_id IS NULL OR movie_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE movie_id END AS key_cell,
           CASE WHEN release_date IS NULL OR release_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE release_date END AS date_cell,
           CASE WHEN release_year IS NULL OR release_year IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE release_year END AS year_cell,
           vote_average, vote_count, revenue, runtime, popularity, budget, release_year,
           title, original_title, tagline, overview
    FROM movie_raw
), typed AS (
    SELECT *,
           CASE WHEN LOWER(TRIM(key_cell)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL
                ELSE CAST(ROUND(CAST(key_cell AS DECIMAL(38,10)), 0) AS INTEGER) END AS key,
           TRY_CAST(TRY_STRPTIME(SUBSTRING(date_cell, 1, 10), '%Y-%m-%d') AS DATE) AS d,
           CASE WHEN LOWER(TRIM(year_cell)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity') THEN NULL
                ELSE CAST(ROUND(CAST(year_cell AS DECIMAL(38,10)), 0) AS INTEGER) END AS y
    FROM cells
), flagged AS (
    SELECT source_file, row_no, movie_key,
           key_cell IS NULL AS null_key,
           COALESCE(key IS NOT NULL AND (source_file, row_no) <> MIN((source_file, row_no)) OVER (PARTITION BY key), false) AS repeated_key,
           date_cell IS NOT NULL AND d IS NULL AS bad_date,
           COALESCE(LOWER(vote_average) IN ('inf', '-inf'), false) OR COALESCE(LOWER(vote_count) IN ('inf', '-inf'), false)
             OR COALESCE(LOWER(revenue) IN ('inf', '-inf'), false) OR COALESCE(LOWER(runtime) IN ('inf', '-inf'), false)
             OR COALESCE(LOWER(popularity) IN ('inf', '-inf'), false) OR COALESCE(LOWER(budget) IN ('inf', '-inf'), false)
             OR COALESCE(LOWER(release_year) IN ('inf', '-inf'), false) AS infinite_number,
           COALESCE(LENGTH(title) > 1000, false) OR COALESCE(LENGTH(original_title) > 1000, false)
             OR COALESCE(LENGTH(tagline) > 1000, false) OR COALESCE(LENGTH(overview) > 1000, false) AS long_text,
           COALESCE(YEAR(d) <> y, false) AS year_mismatch
    FROM typed
)
SELECT source_file, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE null_key) AS null_key, COUNT(*) FILTER (WHERE repeated_key) AS repeated_key,
       COUNT(*) FILTER (WHERE bad_date) AS bad_date, COUNT(*) FILTER (WHERE infinite_number) AS infinite_number,
       COUNT(*) FILTER (WHERE long_text) AS long_text, COUNT(*) FILTER (WHERE year_mismatch) AS year_mismatch
FROM flagged GROUP BY source_file
