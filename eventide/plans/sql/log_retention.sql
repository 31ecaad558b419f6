-- Records within 7 days of the latest log time.
SELECT topic, "partition", "offset" FROM event_log
WHERE epoch_us(log_time) >= (SELECT max(epoch_us(log_time)) FROM event_log) - 604800000000
