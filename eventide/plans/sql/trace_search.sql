-- Every trace with its start, duration, span count, services, root span name and error flag.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans) WHERE rn = 1),
roots AS (
  SELECT trace_id, span_name AS root_name FROM (
    SELECT trace_id, span_name, row_number() OVER (PARTITION BY trace_id ORDER BY start_time, span_id) AS r
    FROM d WHERE parent_span_id IS NULL) WHERE r = 1)
SELECT g.trace_id, start, duration_ms, spans, services, r.root_name, has_error FROM (
  SELECT trace_id, min(start_time) AS start,
         (max(epoch_us(start_time) + duration_ms * 1000) - min(epoch_us(start_time))) / 1000.0 AS duration_ms,
         count(*)::INTEGER AS spans,
         list_sort(list_distinct(list(service_name) FILTER (WHERE service_name IS NOT NULL))) AS services,
         bool_or(status_code = 'ERROR' OR coalesce(http_status >= 500, false)) AS has_error
  FROM d GROUP BY trace_id) g LEFT JOIN roots r ON g.trace_id = r.trace_id
