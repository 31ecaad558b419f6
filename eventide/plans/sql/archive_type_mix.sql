-- Daily archive volume per type: rows, payload bytes and the largest load delay.
SELECT CAST(DATE '1970-01-01' + to_days(CAST(floor(occurred_at / 86400000) AS INTEGER)) AS DATE) AS day, event_type,
       count(*)::BIGINT AS rows, sum(strlen(payload))::BIGINT AS payload_bytes,
       max(epoch_ms(created_at) - occurred_at)::BIGINT AS max_load_delay_ms
FROM raw_events GROUP BY ALL
