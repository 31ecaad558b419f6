-- 10-second periods per service with their 5xx and network-error shares.
WITH d AS (SELECT DISTINCT seq, ts, service, status FROM access_log),
g AS (
  SELECT service, to_timestamp((epoch_us(ts) // 10000000) * 10) AS period_start, count(*)::BIGINT AS requests,
         CASE WHEN count_if(status BETWEEN 0 AND 599) > 0
              THEN count_if(status BETWEEN 500 AND 599) / count_if(status BETWEEN 0 AND 599) END AS ratio_5xx,
         count_if(status IN (502, 504)) / count(*) AS ratio_network
  FROM d GROUP BY ALL)
SELECT *, coalesce(ratio_5xx > 0.5, false) OR ratio_network > 0.3 AS alert FROM g
