-- Peak CPU and memory (MiB) per container from probe lines, ranked by CPU.
WITH t AS (SELECT trim(line, E' \t\r\n') AS x FROM resource_samples),
p AS (
  SELECT regexp_extract(x, '^(\S+) +([0-9]+(\.[0-9]+)?|\.[0-9]+)%? +([0-9]+(\.[0-9]+)?|\.[0-9]+)(B|KiB|MiB|GiB) +/ +(\S+)$',
                        ['name', 'cpu', 'c2', 'mem', 'm2', 'unit', 'lim']) AS m
  FROM t
  WHERE regexp_full_match(x, '(\S+) +([0-9]+(\.[0-9]+)?|\.[0-9]+)%? +([0-9]+(\.[0-9]+)?|\.[0-9]+)(B|KiB|MiB|GiB) +/ +(\S+)')),
v AS (
  SELECT m.name AS name, CAST(m.cpu AS DOUBLE) AS cpu,
         CAST(m.mem AS DOUBLE) * CASE m.unit WHEN 'B' THEN 1 / 1048576.0 WHEN 'KiB' THEN 1 / 1024.0
                                             WHEN 'MiB' THEN 1.0 ELSE 1024.0 END AS mem
  FROM p)
SELECT name, count(*)::BIGINT AS samples, max(cpu) AS peak_cpu_pct, max(mem) AS peak_mem_mib,
       row_number() OVER (ORDER BY max(cpu) DESC, name)::INTEGER AS rank
FROM v GROUP BY name
