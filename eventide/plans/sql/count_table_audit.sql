-- Stored per-minute counts against counts recomputed from the archive, where they differ.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY created_at, event_type, occurred_at, payload) AS rn
    FROM raw_events) WHERE rn = 1),
recomputed AS (
  SELECT event_type, (occurred_at - ((occurred_at % 60000) + 60000) % 60000)::BIGINT AS window_start,
         count(*)::BIGINT AS n
  FROM firsts GROUP BY ALL)
SELECT coalesce(s.event_type, r.event_type) AS event_type, coalesce(s.window_start, r.window_start) AS window_start,
       s.event_count AS stored, r.n AS recomputed, (coalesce(r.n, 0) - coalesce(s.event_count, 0))::BIGINT AS diff
FROM enriched_counts s FULL OUTER JOIN recomputed r
  ON s.event_type = r.event_type AND s.window_start = r.window_start
WHERE s.event_count IS DISTINCT FROM r.n
