-- With no lookup parameters the scan returns the whole archive, repeats included.
SELECT event_id, event_type, occurred_at, payload, created_at FROM raw_events
