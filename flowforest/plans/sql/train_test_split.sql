SELECT flow_id, ('0x' || substr(md5('12345:' || CAST(flow_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u, CASE WHEN ('0x' || substr(md5('12345:' || CAST(flow_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 >= 0.8 THEN 'test' ELSE 'train' END AS split FROM flow_records
