WITH t AS (
  SELECT flow_id, label, attack_cat,
    CASE WHEN label IS NULL THEN 'missing_label'
         WHEN label = 1 AND NOT coalesce(regexp_matches(attack_cat, '\S'), false) THEN 'attack_without_category'
         WHEN label = 0 AND coalesce(regexp_matches(attack_cat, '\S'), false) THEN 'normal_with_category'
         WHEN label NOT IN (0, 1) THEN 'bad_label' END AS problem
  FROM flow_records
)
SELECT * FROM t WHERE problem IS NOT NULL
