WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
),
s AS (
  SELECT run_id, "Label", probability[2] AS s FROM ev WHERE probability IS NOT NULL
)
SELECT run_id, CAST(least(floor(s * 10), 9) AS INTEGER) AS bin,
  CAST(least(floor(s * 10), 9) AS INTEGER) / 10.0 AS lower, count(*) AS rows,
  avg(s) AS mean_score, avg(CASE WHEN "Label" = 1 THEN 1.0 ELSE 0.0 END) AS attack_rate
FROM s GROUP BY ALL
