SELECT *,
       CASE WHEN traditional_time > 0 AND kv_time IS NOT NULL THEN
            CASE WHEN kv_time < traditional_time THEN 'Key-Value' ELSE 'Traditional' END END AS winner,
       CASE WHEN traditional_time > 0 AND kv_time IS NOT NULL THEN
            CASE WHEN kv_time < traditional_time THEN (traditional_time - kv_time) / traditional_time * 100
                 WHEN kv_time = traditional_time THEN 0.0
                 ELSE (kv_time - traditional_time) / kv_time * 100 END END AS improvement
FROM (SELECT DISTINCT * FROM run_pairs)
