-- Each service-hour judged against the 1,667 req/s goal, the volume rule and the p95 and error limits.
WITH d AS (SELECT DISTINCT seq, ts, service, status, latency_ms FROM access_log),
g AS (
  SELECT service, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, count(*)::BIGINT AS requests,
         count_if(NOT (status BETWEEN 200 AND 299)) / count(*) AS error_rate,
         quantile_cont(latency_ms, 0.95) AS p95_ms
  FROM d GROUP BY ALL)
SELECT service, hour, requests, requests / 3600.0 AS rate_per_s, requests / 3600.0 / 1667 * 100 AS target_pct,
       error_rate, p95_ms, requests >= 10000 AND error_rate < 0.01 AS volume_pass,
       coalesce(p95_ms < 300 AND error_rate < 0.005, false) AS latency_pass
FROM g
