WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs)
SELECT category, COUNT(*) AS runs,
       round_even(AVG(execution_time), 4) AS mean_time, round_even(STDDEV_SAMP(execution_time), 4) AS std_time,
       round_even(MIN(execution_time), 4) AS min_time, round_even(MAX(execution_time), 4) AS max_time,
       round_even(SUM(execution_time), 4) AS total_time, round_even(AVG(row_count), 4) AS mean_rows,
       CAST(SUM(row_count) AS BIGINT) AS total_rows
FROM runs WHERE execution_time IS NOT NULL AND category IS NOT NULL
GROUP BY category
