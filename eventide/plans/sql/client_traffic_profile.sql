-- Per client address: volume, share, errors, bytes, first and last seen, busiest whole second.
WITH d AS (SELECT DISTINCT seq, ts, client_ip, status, bytes_in, bytes_out FROM access_log),
per_sec AS (SELECT client_ip, epoch_us(ts) // 1000000 AS sec, count(*) AS n FROM d GROUP BY ALL),
peak AS (SELECT client_ip, max(n)::BIGINT AS peak_per_s FROM per_sec GROUP BY ALL)
SELECT g.client_ip, requests, requests / (SELECT count(*) FROM d) AS share, errors, throttled,
       bytes_in, bytes_out, first_seen, last_seen, p.peak_per_s
FROM (SELECT client_ip, count(*)::BIGINT AS requests,
             count_if(NOT (status BETWEEN 200 AND 299))::BIGINT AS errors,
             count_if(status = 429)::BIGINT AS throttled,
             sum(bytes_in)::BIGINT AS bytes_in, sum(bytes_out)::BIGINT AS bytes_out,
             min(ts) AS first_seen, max(ts) AS last_seen
      FROM d GROUP BY ALL) g
JOIN peak p ON g.client_ip IS NOT DISTINCT FROM p.client_ip
