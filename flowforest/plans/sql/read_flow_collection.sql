SELECT * FROM flow_records
