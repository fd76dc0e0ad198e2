WITH keyed AS (
    SELECT CAST(ROUND(CAST(movie_id AS DECIMAL(38,10)), 0) AS INTEGER) AS key, *
    FROM movie_raw
    WHERE movie_id IS NOT NULL AND movie_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
          '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), versions AS (
    SELECT key, COUNT(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (source_file, row_no) FROM keyed) GROUP BY key
)
SELECT k.key AS movie_id, COUNT(*) AS deliveries, ANY_VALUE(v.versions) AS versions,
       arg_min(k.source_file, (k.source_file, k.row_no)) AS first_file,
       arg_max(k.source_file, (k.source_file, k.row_no)) AS last_file
FROM keyed k JOIN versions v ON v.key = k.key
GROUP BY k.key HAVING COUNT(*) >= 2
