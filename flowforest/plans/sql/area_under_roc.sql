WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
),
s AS (
  SELECT run_id, "Label", probability[2] AS s FROM ev WHERE probability IS NOT NULL
),
per AS (
  SELECT run_id, s, count(*) FILTER (WHERE "Label" = 1) AS pos, count(*) FILTER (WHERE "Label" = 0) AS neg
  FROM s GROUP BY run_id, s
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per
)
SELECT run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM cum GROUP BY run_id
