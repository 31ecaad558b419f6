-- Time per service and stage from distinct spans.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans) WHERE rn = 1)
SELECT service_name, span_name, count(*)::BIGINT AS spans, count_if(status_code = 'ERROR')::BIGINT AS errors,
       avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms, quantile_cont(duration_ms, 0.95) AS p95_ms
FROM d GROUP BY ALL
