WITH runs AS (SELECT DISTINCT ON (log_file, line_no) * FROM query_runs),
kept AS (SELECT * FROM runs WHERE execution_time IS NOT NULL AND category IS NOT NULL),
q AS (
    SELECT category, quantile_cont(execution_time, 0.25) AS q1, quantile_cont(execution_time, 0.5) AS median,
           quantile_cont(execution_time, 0.75) AS q3
    FROM kept GROUP BY category
)
SELECT q.category, q.q1, q.median, q.q3,
       MIN(k.execution_time) FILTER (WHERE k.execution_time >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       MAX(k.execution_time) FILTER (WHERE k.execution_time <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE k.execution_time < q.q1 - 1.5 * (q.q3 - q.q1) OR k.execution_time > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM kept k JOIN q ON q.category = k.category
GROUP BY q.category, q.q1, q.median, q.q3
