WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
)
SELECT ev.run_id, CASE WHEN attack_cat IS NULL OR trim(attack_cat) = '' THEN 'unknown' ELSE lower(trim(attack_cat)) END AS category, count(*) AS attacks,
  count(*) FILTER (WHERE ev.prediction = 1) AS detected,
  CAST(count(*) FILTER (WHERE ev.prediction = 1) AS DOUBLE) / count(*) AS recall
FROM ev JOIN flow_records f ON ev.flow_id = f.flow_id
WHERE ev."Label" = 1
GROUP BY ALL
