WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
)
SELECT prediction, "Label", probability, "rawPrediction", run_id, flow_id FROM latest
