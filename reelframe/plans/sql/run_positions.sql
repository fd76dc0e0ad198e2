WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs)
SELECT log_file, line_no, category, test_name,
       CASE WHEN category IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY log_file, category ORDER BY line_no) - 1 AS INTEGER) END AS position
FROM runs
