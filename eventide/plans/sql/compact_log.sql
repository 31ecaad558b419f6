-- Latest record per (topic, partition, key); keys whose latest record is a tombstone are dropped.
SELECT topic, "partition", "key", "offset", log_time, "value", headers FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "key" ORDER BY "offset" DESC) AS rn
  FROM event_log WHERE "key" IS NOT NULL)
WHERE rn = 1 AND "value" IS NOT NULL
