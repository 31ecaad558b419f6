-- Per service: volume, rate, error rate and exact latency statistics.
WITH d AS (SELECT DISTINCT seq, ts, service, status, latency_ms FROM access_log)
SELECT service, count(*)::BIGINT AS requests,
       CASE WHEN max(epoch_us(ts)) > min(epoch_us(ts))
            THEN count(*) / ((max(epoch_us(ts)) - min(epoch_us(ts))) / 1e6) END AS rate_per_s,
       count_if(NOT (status BETWEEN 200 AND 299)) / count(*) AS error_rate,
       avg(latency_ms) AS avg_ms, min(latency_ms) AS min_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.9) AS p90_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms,
       max(latency_ms) AS max_ms
FROM d GROUP BY service
