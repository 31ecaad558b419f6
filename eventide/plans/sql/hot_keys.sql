-- Client addresses whose request load exceeds ten times the mean load per address.
WITH loads AS (SELECT client_ip, count(DISTINCT seq)::BIGINT AS load FROM requests GROUP BY ALL),
stats AS (SELECT sum(load) AS total, sum(load) / count(*) AS mean_load FROM loads)
SELECT client_ip, load, mean_load, load / total AS share FROM loads, stats WHERE load > mean_load * 10
