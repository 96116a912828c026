SELECT CASE WHEN attack_cat IS NULL OR trim(attack_cat) = '' THEN 'unknown' ELSE lower(trim(attack_cat)) END AS category, label, count(*) AS rows,
  count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM flow_records) AS share
FROM flow_records GROUP BY ALL
