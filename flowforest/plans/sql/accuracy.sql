WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
),
cm AS (
  SELECT run_id,
    count(*) FILTER (WHERE "Label" = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE "Label" = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE "Label" = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE "Label" = 1 AND prediction = 0) AS fn
  FROM ev GROUP BY run_id
),
m AS (
  SELECT run_id, tp, tn, fp, fn, tn + fp AS n0, tp + fn AS n1, tp + tn + fp + fn AS n,
    CASE WHEN (tn + fn) <> 0 THEN CAST(tn AS DOUBLE) / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN (tn + fp) <> 0 THEN CAST(tn AS DOUBLE) / (tn + fp) ELSE 0.0 END AS r0,
    CASE WHEN (tp + fp) <> 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN (tp + fn) <> 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS r1
  FROM cm
), mf AS (
  SELECT *, CASE WHEN (p0 + r0) <> 0 THEN CAST(2 * p0 * r0 AS DOUBLE) / (p0 + r0) ELSE 0.0 END AS f0, CASE WHEN (p1 + r1) <> 0 THEN CAST(2 * p1 * r1 AS DOUBLE) / (p1 + r1) ELSE 0.0 END AS f1 FROM m
)
SELECT run_id, n, tp + tn AS correct, CASE WHEN (n) <> 0 THEN CAST(tp + tn AS DOUBLE) / (n) ELSE 0.0 END AS accuracy FROM m
