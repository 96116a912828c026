SELECT position, trim(name) AS name,
  CASE lower(trim(type)) WHEN 'nominal' THEN 'string' WHEN 'float' THEN 'double' ELSE 'bigint' END AS column_type
FROM feature_manifest
