WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs),
per AS (
    SELECT category, COUNT(*) AS runs, SUM(execution_time) AS total_time
    FROM runs WHERE execution_time IS NOT NULL AND category IS NOT NULL GROUP BY category
)
SELECT category, runs, total_time, runs * 100.0 / SUM(runs) OVER () AS run_share_pct,
       CASE WHEN SUM(total_time) OVER () <> 0 THEN total_time * 100.0 / SUM(total_time) OVER () END AS time_share_pct
FROM per
