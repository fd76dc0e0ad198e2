WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs)
SELECT COUNT(*) AS points, regr_slope(execution_time, row_count) AS slope,
       regr_intercept(execution_time, row_count) AS intercept
FROM runs WHERE execution_time IS NOT NULL AND row_count IS NOT NULL
