-- Gateway outcomes per UTC hour and entry point.
WITH d AS (SELECT DISTINCT seq, ts, entry_point, status FROM access_log)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, entry_point,
       count(*)::BIGINT AS requests,
       count_if(status IN (200, 202))::BIGINT AS success,
       (count(*) - count_if(status IN (200, 202)))::BIGINT AS failed,
       count_if(status = 429)::BIGINT AS throttled,
       count_if(status = 503)::BIGINT AS unavailable
FROM d GROUP BY ALL
