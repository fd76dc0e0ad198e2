WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs),
means AS (
    SELECT category, round_even(AVG(execution_time), 4) AS mean
    FROM runs WHERE execution_time IS NOT NULL AND category IS NOT NULL GROUP BY category
)
SELECT arg_min(category, (mean, category)) AS fastest_category, arg_min(category, (-mean, category)) AS slowest_category
FROM means
