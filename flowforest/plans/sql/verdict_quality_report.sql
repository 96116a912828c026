WITH pp AS (
  SELECT run_id, flow_id, count(*) AS documents, count(DISTINCT prediction) AS preds,
    count(*) FILTER (WHERE prediction IS NULL) AS np,
    count(*) FILTER (WHERE "Label" IS NULL) AS nl,
    count(*) FILTER (WHERE probability IS NULL) AS nq,
    count(*) FILTER (WHERE probability IS NOT NULL AND (len(probability) <> 2 OR list_count(probability) <> len(probability)
                     OR abs(list_sum(probability) - 1) > 1e-6)) AS bp
  FROM verdicts GROUP BY run_id, flow_id
)
SELECT run_id, CAST(sum(documents) AS BIGINT) AS documents, count(*) AS pairs,
  CAST(sum(documents) - count(*) AS BIGINT) AS repeated,
  count(*) FILTER (WHERE preds >= 2) AS conflicting,
  CAST(sum(np) AS BIGINT) AS null_prediction, CAST(sum(nl) AS BIGINT) AS null_label,
  CAST(sum(nq) AS BIGINT) AS null_probability,
  CAST(sum(CASE WHEN f.flow_id IS NULL THEN documents ELSE 0 END) AS BIGINT) AS unknown_flow,
  CAST(sum(bp) AS BIGINT) AS bad_probability
FROM pp LEFT JOIN (SELECT flow_id FROM flow_records) f USING (flow_id)
GROUP BY run_id
