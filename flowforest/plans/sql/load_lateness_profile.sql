WITH t AS (
  SELECT to_timestamp(stime - ((stime % 3600) + 3600) % 3600) AS hour, epoch_us(loaded_at) / 1e6 - ltime AS lateness
  FROM flow_records WHERE stime IS NOT NULL AND ltime IS NOT NULL
)
SELECT hour, count(*) AS flows, count(*) FILTER (WHERE lateness > 3600) AS late_over_hour,
  max(lateness) AS max_lateness, avg(lateness) AS mean_lateness
FROM t GROUP BY hour
