WITH latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) = 1
),
ev AS (
  SELECT * FROM latest WHERE prediction IS NOT NULL AND "Label" IS NOT NULL
),
pairs AS (
  SELECT a.flow_id, a.prediction AS pa, a."Label" AS la, b.prediction AS pb, b."Label" AS lb
  FROM ev a JOIN ev b ON a.flow_id = b.flow_id AND a.run_id = 102 AND b.run_id = 103
)
SELECT CAST(102 AS BIGINT) AS run_a, CAST(103 AS BIGINT) AS run_b, count(*) AS flows,
  count(*) FILTER (WHERE pa = pb) AS agree,
  count(*) FILTER (WHERE pa = la AND NOT (pb = lb)) AS a_right_b_wrong,
  count(*) FILTER (WHERE pb = lb AND NOT (pa = la)) AS b_right_a_wrong
FROM pairs
