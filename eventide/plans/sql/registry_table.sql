-- Effective registry: per name the valid entry (non-empty name and topic) with the largest entry_id.
SELECT name, entry_id, topic, payload_validation, NULLIF(custom_processor, '') AS processor
FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY entry_id DESC) AS rn
  FROM event_types
  WHERE coalesce(name, '') <> '' AND coalesce(topic, '') <> ''
) WHERE rn = 1
