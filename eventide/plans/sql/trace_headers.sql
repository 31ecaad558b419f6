-- W3C trace context from each log record's first traceparent, tracestate and baggage headers.
WITH h AS (
  SELECT topic, "partition", "offset",
         coalesce(decode(list_filter(headers, lambda x: x.key = 'traceparent')[1].value), '') AS traceparent,
         coalesce(decode(list_filter(headers, lambda x: x.key = 'tracestate')[1].value), '') AS tracestate,
         coalesce(decode(list_filter(headers, lambda x: x.key = 'baggage')[1].value), '') AS baggage
  FROM event_log),
v AS (
  SELECT *, regexp_full_match(traceparent, '00-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-fA-F]{2}')
              AND substr(traceparent, 4, 32) <> repeat('0', 32) AND substr(traceparent, 37, 16) <> repeat('0', 16)
              AS ok
  FROM h)
SELECT topic, "partition", "offset", traceparent,
       CASE WHEN ok THEN substr(traceparent, 4, 32) END AS trace_id,
       CASE WHEN ok THEN substr(traceparent, 37, 16) END AS parent_id,
       CASE WHEN ok THEN (('0x' || substr(traceparent, 54, 2))::INTEGER & 1) = 1 END AS sampled,
       tracestate, baggage
FROM v
