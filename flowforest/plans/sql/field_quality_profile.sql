WITH t AS (
SELECT 'dur' AS feature, count(*) AS rows, count(*) FILTER (WHERE dur IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(dur AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'sbytes' AS feature, count(*) AS rows, count(*) FILTER (WHERE sbytes IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dbytes' AS feature, count(*) AS rows, count(*) FILTER (WHERE dbytes IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'sttl' AS feature, count(*) AS rows, count(*) FILTER (WHERE sttl IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dttl' AS feature, count(*) AS rows, count(*) FILTER (WHERE dttl IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'sloss' AS feature, count(*) AS rows, count(*) FILTER (WHERE sloss IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dloss' AS feature, count(*) AS rows, count(*) FILTER (WHERE dloss IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'sload' AS feature, count(*) AS rows, count(*) FILTER (WHERE sload IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(sload AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dload' AS feature, count(*) AS rows, count(*) FILTER (WHERE dload IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(dload AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'spkts' AS feature, count(*) AS rows, count(*) FILTER (WHERE spkts IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dpkts' AS feature, count(*) AS rows, count(*) FILTER (WHERE dpkts IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'swin' AS feature, count(*) AS rows, count(*) FILTER (WHERE swin IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dwin' AS feature, count(*) AS rows, count(*) FILTER (WHERE dwin IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'stcpb' AS feature, count(*) AS rows, count(*) FILTER (WHERE stcpb IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dtcpb' AS feature, count(*) AS rows, count(*) FILTER (WHERE dtcpb IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'smeansz' AS feature, count(*) AS rows, count(*) FILTER (WHERE smeansz IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dmeansz' AS feature, count(*) AS rows, count(*) FILTER (WHERE dmeansz IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'trans_depth' AS feature, count(*) AS rows, count(*) FILTER (WHERE trans_depth IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'res_bdy_len' AS feature, count(*) AS rows, count(*) FILTER (WHERE res_bdy_len IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'sjit' AS feature, count(*) AS rows, count(*) FILTER (WHERE sjit IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(sjit AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'djit' AS feature, count(*) AS rows, count(*) FILTER (WHERE djit IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(djit AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'sintpkt' AS feature, count(*) AS rows, count(*) FILTER (WHERE sintpkt IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(sintpkt AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'dintpkt' AS feature, count(*) AS rows, count(*) FILTER (WHERE dintpkt IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(dintpkt AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'tcprtt' AS feature, count(*) AS rows, count(*) FILTER (WHERE tcprtt IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(tcprtt AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'synack' AS feature, count(*) AS rows, count(*) FILTER (WHERE synack IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(synack AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ackdat' AS feature, count(*) AS rows, count(*) FILTER (WHERE ackdat IS NULL) AS nulls,
  count(*) FILTER (WHERE (lower(CAST(ackdat AS VARCHAR)) LIKE '%nan')) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'is_sm_ips_ports' AS feature, count(*) AS rows, count(*) FILTER (WHERE is_sm_ips_ports IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_state_ttl' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_state_ttl IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_flw_http_mthd' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_flw_http_mthd IS NULL) AS nulls,
  count(*) FILTER (WHERE ct_flw_http_mthd IS NOT NULL AND trim(ct_flw_http_mthd) = 'NaN') AS nans, count(*) FILTER (WHERE ct_flw_http_mthd IS NOT NULL AND regexp_full_match(ct_flw_http_mthd, '\s*')) AS blanks, count(*) FILTER (WHERE ct_flw_http_mthd IS NOT NULL AND NOT regexp_full_match(ct_flw_http_mthd, '\s*') AND trim(ct_flw_http_mthd) <> 'NaN' AND NOT regexp_full_match(trim(ct_flw_http_mthd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS unreadable
FROM flow_records
UNION ALL
SELECT 'is_ftp_login' AS feature, count(*) AS rows, count(*) FILTER (WHERE is_ftp_login IS NULL) AS nulls,
  count(*) FILTER (WHERE is_ftp_login IS NOT NULL AND trim(is_ftp_login) = 'NaN') AS nans, count(*) FILTER (WHERE is_ftp_login IS NOT NULL AND regexp_full_match(is_ftp_login, '\s*')) AS blanks, count(*) FILTER (WHERE is_ftp_login IS NOT NULL AND NOT regexp_full_match(is_ftp_login, '\s*') AND trim(is_ftp_login) <> 'NaN' AND NOT regexp_full_match(trim(is_ftp_login), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_ftp_cmd' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_ftp_cmd IS NULL) AS nulls,
  count(*) FILTER (WHERE ct_ftp_cmd IS NOT NULL AND trim(ct_ftp_cmd) = 'NaN') AS nans, count(*) FILTER (WHERE ct_ftp_cmd IS NOT NULL AND regexp_full_match(ct_ftp_cmd, '\s*')) AS blanks, count(*) FILTER (WHERE ct_ftp_cmd IS NOT NULL AND NOT regexp_full_match(ct_ftp_cmd, '\s*') AND trim(ct_ftp_cmd) <> 'NaN' AND NOT regexp_full_match(trim(ct_ftp_cmd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_srv_src' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_srv_src IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_srv_dst' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_srv_dst IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_dst_ltm' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_dst_ltm IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_src_ltm' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_src_ltm IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_src_dport_ltm' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_src_dport_ltm IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_dst_sport_ltm' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_dst_sport_ltm IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
UNION ALL
SELECT 'ct_dst_src_ltm' AS feature, count(*) AS rows, count(*) FILTER (WHERE ct_dst_src_ltm IS NULL) AS nulls,
  count(*) FILTER (WHERE false) AS nans, count(*) FILTER (WHERE false) AS blanks, count(*) FILTER (WHERE false) AS unreadable
FROM flow_records
)
SELECT *, rows - nulls - nans - blanks - unreadable AS usable FROM t
