-- Counter replicas merged: per counter key the max per region, summed over regions.
WITH s AS (
  SELECT metric, labels['region'] AS region, value,
         array_to_string(list_sort(list_transform(
           list_filter(map_entries(labels), lambda e: e.key NOT IN ('instance', 'region')),
           lambda e: e.key || '=' || e.value)), ',') AS series_labels
  FROM metric_samples WHERE suffix(metric, '_total') AND NOT isnan(value) AND value IS NOT NULL),
per_region AS (SELECT metric, series_labels, region, max(value) AS v FROM s GROUP BY ALL)
SELECT metric, series_labels, sum(v) AS merged, count(*)::INTEGER AS regions FROM per_region GROUP BY ALL
