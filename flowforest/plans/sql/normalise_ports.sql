SELECT flow_id, CASE WHEN (CASE WHEN regexp_full_match(trim(sport), '[0-9]+') THEN CASE WHEN length(ltrim(trim(sport), '0')) <= 5 THEN TRY_CAST(trim(sport) AS INTEGER) END WHEN regexp_full_match(trim(sport), '0[xX][0-9a-fA-F]+') THEN CASE WHEN length(ltrim(substr(trim(sport), 3), '0')) <= 4 THEN CAST(('0x' || coalesce(nullif(ltrim(substr(trim(sport), 3), '0'), ''), '0')) AS INTEGER) END END) <= 65535 THEN (CASE WHEN regexp_full_match(trim(sport), '[0-9]+') THEN CASE WHEN length(ltrim(trim(sport), '0')) <= 5 THEN TRY_CAST(trim(sport) AS INTEGER) END WHEN regexp_full_match(trim(sport), '0[xX][0-9a-fA-F]+') THEN CASE WHEN length(ltrim(substr(trim(sport), 3), '0')) <= 4 THEN CAST(('0x' || coalesce(nullif(ltrim(substr(trim(sport), 3), '0'), ''), '0')) AS INTEGER) END END) END AS sport_num, CASE WHEN (CASE WHEN regexp_full_match(trim(dsport), '[0-9]+') THEN CASE WHEN length(ltrim(trim(dsport), '0')) <= 5 THEN TRY_CAST(trim(dsport) AS INTEGER) END WHEN regexp_full_match(trim(dsport), '0[xX][0-9a-fA-F]+') THEN CASE WHEN length(ltrim(substr(trim(dsport), 3), '0')) <= 4 THEN CAST(('0x' || coalesce(nullif(ltrim(substr(trim(dsport), 3), '0'), ''), '0')) AS INTEGER) END END) <= 65535 THEN (CASE WHEN regexp_full_match(trim(dsport), '[0-9]+') THEN CASE WHEN length(ltrim(trim(dsport), '0')) <= 5 THEN TRY_CAST(trim(dsport) AS INTEGER) END WHEN regexp_full_match(trim(dsport), '0[xX][0-9a-fA-F]+') THEN CASE WHEN length(ltrim(substr(trim(dsport), 3), '0')) <= 4 THEN CAST(('0x' || coalesce(nullif(ltrim(substr(trim(dsport), 3), '0'), ''), '0')) AS INTEGER) END END) END AS dsport_num FROM flow_records
