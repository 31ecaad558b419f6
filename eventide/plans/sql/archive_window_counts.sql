-- Distinct archived ids per type and 1-minute window; each id counted once from its earliest load.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY created_at, event_type, occurred_at, payload) AS rn
    FROM raw_events) WHERE rn = 1)
SELECT event_type, (occurred_at - ((occurred_at % 60000) + 60000) % 60000)::BIGINT AS window_start,
       count(*)::BIGINT AS event_count
FROM firsts GROUP BY ALL
