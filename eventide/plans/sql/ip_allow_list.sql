-- Strict dotted-quad IPv4 addresses inside loopback or private ranges are allowed; others get 403.
WITH d AS (SELECT DISTINCT seq, client_ip FROM access_log),
p AS (
  SELECT seq, client_ip,
         regexp_full_match(coalesce(client_ip, ''), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AS shaped,
         string_split(client_ip, '.') AS parts
  FROM d),
q AS (
  SELECT seq, client_ip, shaped,
         CASE WHEN shaped THEN CAST(parts[1] AS INTEGER) END AS a,
         CASE WHEN shaped THEN CAST(parts[2] AS INTEGER) END AS b,
         CASE WHEN shaped THEN CAST(parts[3] AS INTEGER) END AS c,
         CASE WHEN shaped THEN CAST(parts[4] AS INTEGER) END AS e
  FROM p),
r AS (
  SELECT seq, client_ip,
         coalesce(shaped AND a <= 255 AND b <= 255 AND c <= 255 AND e <= 255
                  AND (a = 127 OR a = 10 OR (a = 172 AND b BETWEEN 16 AND 31) OR (a = 192 AND b = 168)), false)
           AS allowed
  FROM q)
SELECT seq, client_ip, allowed, CASE WHEN allowed THEN NULL ELSE 403 END::INTEGER AS status FROM r
