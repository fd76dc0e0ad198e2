WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs)
SELECT COUNT(*) AS total_tests, SUM(execution_time) AS total_time, AVG(execution_time) AS average_time,
       quantile_cont(execution_time, 0.5) AS median_time
FROM runs WHERE execution_time IS NOT NULL
