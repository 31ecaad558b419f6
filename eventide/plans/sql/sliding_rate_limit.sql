-- Requests per client in the trailing second (t - 1 s, t], ties at t counted up to this request by seq.
WITH d AS (SELECT DISTINCT seq, client_ip, epoch_us(ts) AS t FROM access_log)
SELECT a.seq, a.client_ip, count(*)::BIGINT AS n, count(*) <= 100 AS allowed
FROM d a JOIN d b ON a.client_ip IS NOT DISTINCT FROM b.client_ip
  AND b.t > a.t - 1000000 AND (b.t < a.t OR (b.t = a.t AND b.seq <= a.seq))
GROUP BY a.seq, a.client_ip
