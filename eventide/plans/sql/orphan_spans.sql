-- Spans whose parent was never exported, and spans that start before their parent.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans) WHERE rn = 1)
SELECT c.trace_id, c.span_id,
       CASE WHEN p.span_id IS NULL THEN 'missing_parent' ELSE 'starts_before_parent' END AS problem,
       CASE WHEN p.span_id IS NULL THEN NULL ELSE (epoch_us(p.start_time) - epoch_us(c.start_time)) / 1000.0 END
         AS skew_ms
FROM d c LEFT JOIN d p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE c.parent_span_id IS NOT NULL AND (p.span_id IS NULL OR c.start_time < p.start_time)
