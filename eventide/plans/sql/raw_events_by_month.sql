-- Archive rows from March 2026 on, each with its UTC month of event time.
SELECT * FROM (
  SELECT strftime(DATE '1970-01-01' + to_days(CAST(floor(occurred_at / 86400000) AS INTEGER)), '%Y-%m') AS month,
         event_id, event_type, occurred_at, payload, created_at
  FROM raw_events) WHERE month >= '2026-03'
