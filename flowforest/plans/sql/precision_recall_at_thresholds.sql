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
t AS (SELECT i / 20 AS threshold FROM range(1, 20) r(i)),
c AS (
  SELECT run_id, threshold,
    count(*) FILTER (WHERE "Label" = 1 AND s >= threshold) AS tp,
    count(*) FILTER (WHERE "Label" = 0 AND s >= threshold) AS fp,
    count(*) FILTER (WHERE "Label" = 1 AND NOT (s >= threshold)) AS fn,
    count(*) FILTER (WHERE "Label" = 0 AND NOT (s >= threshold)) AS tn
  FROM s JOIN t ON true GROUP BY run_id, threshold
)
SELECT run_id, threshold, tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS recall
FROM c
