WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
),
per_source AS (
  SELECT ev.run_id, f.srcip, count(*) FILTER (WHERE ev.prediction = 0) AS missed, count(*) AS attacks
  FROM ev JOIN flow_records f ON ev.flow_id = f.flow_id
  WHERE ev."Label" = 1
  GROUP BY ev.run_id, f.srcip
), ranked AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY missed DESC, srcip ASC) AS INTEGER) AS rank, srcip, missed, attacks
  FROM per_source WHERE missed > 0
)
SELECT * FROM ranked WHERE rank <= 20
