-- Event ids archived more than once, with how many distinct contents they carry.
SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_type, occurred_at, payload)) AS variants,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM raw_events GROUP BY event_id HAVING count(*) > 1
