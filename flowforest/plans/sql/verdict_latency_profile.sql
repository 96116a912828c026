WITH pp AS (
  SELECT run_id, flow_id, min(scored_at) AS first_at, max(scored_at) AS last_at
  FROM verdicts GROUP BY run_id, flow_id
), j AS (
  SELECT pp.run_id,
    (epoch_us(pp.first_at) - epoch_us(f.loaded_at)) / 1e6 AS first_s,
    (epoch_us(pp.last_at) - epoch_us(f.loaded_at)) / 1e6 AS last_s
  FROM pp JOIN flow_records f ON pp.flow_id = f.flow_id
)
SELECT run_id, count(*) AS flows, avg(first_s) AS mean_first_seconds, max(first_s) AS max_first_seconds,
  avg(last_s) AS mean_latest_seconds, max(last_s) AS max_latest_seconds,
  count(*) FILTER (WHERE first_s < 0) AS scored_before_load
FROM j GROUP BY run_id
