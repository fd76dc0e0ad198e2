WITH c AS (
    SELECT CASE WHEN traditional_time > 0 AND kv_time IS NOT NULL THEN
                CASE WHEN kv_time < traditional_time THEN 'Key-Value' ELSE 'Traditional' END END AS winner
    FROM (SELECT DISTINCT * FROM run_pairs)
), t AS (
    SELECT COUNT(*) AS comparisons, COUNT(*) FILTER (WHERE winner = 'Key-Value') AS kv_wins,
           COUNT(winner) AS decided, COUNT(*) FILTER (WHERE winner = 'Traditional') AS trad
    FROM c
)
SELECT comparisons, kv_wins, comparisons - kv_wins AS traditional_wins,
       CASE WHEN decided > 0 THEN kv_wins * 100.0 / decided END AS kv_share_pct,
       CASE WHEN decided > 0 THEN trad * 100.0 / decided END AS traditional_share_pct,
       CASE WHEN kv_wins > comparisons - kv_wins THEN 'Key-Value' WHEN kv_wins < comparisons - kv_wins THEN 'Traditional'
            ELSE 'tie' END AS verdict
FROM t
