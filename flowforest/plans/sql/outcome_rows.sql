WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
)
SELECT verdict_id, run_id, flow_id, "Label", prediction,
  CASE WHEN "Label" = 1 AND prediction = 1 THEN 'TP' WHEN "Label" = 0 AND prediction = 0 THEN 'TN'
       WHEN "Label" = 0 AND prediction = 1 THEN 'FP' WHEN "Label" = 1 AND prediction = 0 THEN 'FN' END AS outcome
FROM ev
