WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
)
SELECT ev.run_id, f.srcip, to_timestamp(f.stime - ((f.stime % 3600) + 3600) % 3600) AS hour,
  count(*) AS flows,
  count(*) FILTER (WHERE ev.prediction = 1) AS alerts,
  count(*) FILTER (WHERE ev."Label" = 1) AS attacks,
  count(*) FILTER (WHERE ev.prediction = 1 AND ev."Label" = 1) AS true_alerts
FROM ev JOIN flow_records f ON ev.flow_id = f.flow_id
WHERE f.stime IS NOT NULL
GROUP BY ALL
