-- One row per distinct seq: UTF-8 byte length of the body and the size gate.
SELECT seq, body_bytes, body_bytes BETWEEN 1 AND 10485760 AS passed,
       CASE WHEN body_bytes BETWEEN 1 AND 10485760 THEN NULL ELSE 400 END::INTEGER AS status
FROM (SELECT DISTINCT seq, strlen(body)::BIGINT AS body_bytes FROM requests)
