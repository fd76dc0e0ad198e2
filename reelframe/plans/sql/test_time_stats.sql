WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs)
SELECT test_name, MAX(category) AS category, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE execution_time IS NULL) AS failed,
       AVG(execution_time) AS mean_time, quantile_cont(execution_time, 0.5) AS median_time,
       MAX(execution_time) AS max_time, AVG(row_count) AS mean_rows
FROM runs GROUP BY test_name
