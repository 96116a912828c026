SELECT flow_id, CAST(label AS DOUBLE) AS label FROM flow_records
