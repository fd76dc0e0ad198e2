WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs WHERE execution_time IS NOT NULL),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY execution_time, timestamp, test_name, log_file, line_no) AS up,
              row_number() OVER (ORDER BY execution_time DESC, timestamp, test_name, log_file, line_no) AS down
    FROM runs
)
SELECT 'fastest' AS which, log_file, line_no, category, test_name, execution_time, row_count, timestamp FROM ordered WHERE up = 1
UNION ALL
SELECT 'slowest', log_file, line_no, category, test_name, execution_time, row_count, timestamp FROM ordered WHERE down = 1
