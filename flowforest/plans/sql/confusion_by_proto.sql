WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
)
SELECT ev.run_id, f.proto,
  count(*) FILTER (WHERE ev."Label" = 1 AND ev.prediction = 1) AS tp,
  count(*) FILTER (WHERE ev."Label" = 0 AND ev.prediction = 0) AS tn,
  count(*) FILTER (WHERE ev."Label" = 0 AND ev.prediction = 1) AS fp,
  count(*) FILTER (WHERE ev."Label" = 1 AND ev.prediction = 0) AS fn
FROM ev JOIN flow_records f ON ev.flow_id = f.flow_id
GROUP BY ev.run_id, f.proto
