WITH d AS (SELECT DISTINCT ON (shard, line_no) shard, line_no, line FROM capture_lines),
s AS (
  SELECT shard, line_no, line, CASE WHEN starts_with(x, chr(65279)) THEN substr(x, 2) ELSE x END AS text
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS x FROM d)
),
p AS (SELECT *, string_split(text, ',') AS parts FROM s),
data AS (SELECT parts FROM p WHERE text <> '' AND text <> 'srcip,sport,dstip,dsport,proto,state,dur,sbytes,dbytes,sttl,dttl,sloss,dloss,service,sload,dload,spkts,dpkts,swin,dwin,stcpb,dtcpb,smeansz,dmeansz,trans_depth,res_bdy_len,sjit,djit,stime,ltime,sintpkt,dintpkt,tcprtt,synack,ackdat,is_sm_ips_ports,ct_state_ttl,ct_flw_http_mthd,is_ftp_login,ct_ftp_cmd,ct_srv_src,ct_srv_dst,ct_dst_ltm,ct_src_ltm,ct_src_dport_ltm,ct_dst_sport_ltm,ct_dst_src_ltm,attack_cat,label' AND len(parts) = 49)
SELECT 1 AS position, 'srcip' AS name, (SELECT type FROM feature_manifest WHERE position = 1) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[1]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[1]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[1]) <> '' AND NOT (regexp_full_match(trim(parts[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[1]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[1]) <> '' AND NOT (regexp_full_match(trim(parts[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 2 AS position, 'sport' AS name, (SELECT type FROM feature_manifest WHERE position = 2) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[2]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[2]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[2]) <> '' AND NOT (regexp_full_match(trim(parts[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[2]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[2]) <> '' AND NOT (regexp_full_match(trim(parts[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 3 AS position, 'dstip' AS name, (SELECT type FROM feature_manifest WHERE position = 3) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[3]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[3]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[3]) <> '' AND NOT (regexp_full_match(trim(parts[3]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[3]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[3]) <> '' AND NOT (regexp_full_match(trim(parts[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 4 AS position, 'dsport' AS name, (SELECT type FROM feature_manifest WHERE position = 4) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[4]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[4]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[4]) <> '' AND NOT (regexp_full_match(trim(parts[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[4]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[4]) <> '' AND NOT (regexp_full_match(trim(parts[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 5 AS position, 'proto' AS name, (SELECT type FROM feature_manifest WHERE position = 5) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[5]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[5]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[5]) <> '' AND NOT (regexp_full_match(trim(parts[5]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[5]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[5]) <> '' AND NOT (regexp_full_match(trim(parts[5]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 6 AS position, 'state' AS name, (SELECT type FROM feature_manifest WHERE position = 6) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[6]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[6]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[6]) <> '' AND NOT (regexp_full_match(trim(parts[6]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[6]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[6]) <> '' AND NOT (regexp_full_match(trim(parts[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 7 AS position, 'dur' AS name, (SELECT type FROM feature_manifest WHERE position = 7) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[7]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[7]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[7]) <> '' AND NOT (regexp_full_match(trim(parts[7]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[7]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[7]) <> '' AND NOT (regexp_full_match(trim(parts[7]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 8 AS position, 'sbytes' AS name, (SELECT type FROM feature_manifest WHERE position = 8) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[8]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[8]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[8]) <> '' AND NOT (regexp_full_match(trim(parts[8]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[8]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[8]) <> '' AND NOT (regexp_full_match(trim(parts[8]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 9 AS position, 'dbytes' AS name, (SELECT type FROM feature_manifest WHERE position = 9) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[9]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[9]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[9]) <> '' AND NOT (regexp_full_match(trim(parts[9]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[9]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[9]) <> '' AND NOT (regexp_full_match(trim(parts[9]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 10 AS position, 'sttl' AS name, (SELECT type FROM feature_manifest WHERE position = 10) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[10]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[10]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[10]) <> '' AND NOT (regexp_full_match(trim(parts[10]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[10]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[10]) <> '' AND NOT (regexp_full_match(trim(parts[10]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 11 AS position, 'dttl' AS name, (SELECT type FROM feature_manifest WHERE position = 11) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[11]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[11]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[11]) <> '' AND NOT (regexp_full_match(trim(parts[11]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[11]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[11]) <> '' AND NOT (regexp_full_match(trim(parts[11]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 12 AS position, 'sloss' AS name, (SELECT type FROM feature_manifest WHERE position = 12) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[12]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[12]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[12]) <> '' AND NOT (regexp_full_match(trim(parts[12]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[12]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[12]) <> '' AND NOT (regexp_full_match(trim(parts[12]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 13 AS position, 'dloss' AS name, (SELECT type FROM feature_manifest WHERE position = 13) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[13]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[13]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[13]) <> '' AND NOT (regexp_full_match(trim(parts[13]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[13]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[13]) <> '' AND NOT (regexp_full_match(trim(parts[13]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 14 AS position, 'service' AS name, (SELECT type FROM feature_manifest WHERE position = 14) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[14]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[14]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[14]) <> '' AND NOT (regexp_full_match(trim(parts[14]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[14]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[14]) <> '' AND NOT (regexp_full_match(trim(parts[14]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 15 AS position, 'sload' AS name, (SELECT type FROM feature_manifest WHERE position = 15) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[15]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[15]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[15]) <> '' AND NOT (regexp_full_match(trim(parts[15]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[15]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[15]) <> '' AND NOT (regexp_full_match(trim(parts[15]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 16 AS position, 'dload' AS name, (SELECT type FROM feature_manifest WHERE position = 16) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[16]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[16]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[16]) <> '' AND NOT (regexp_full_match(trim(parts[16]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[16]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[16]) <> '' AND NOT (regexp_full_match(trim(parts[16]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 17 AS position, 'spkts' AS name, (SELECT type FROM feature_manifest WHERE position = 17) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[17]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[17]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[17]) <> '' AND NOT (regexp_full_match(trim(parts[17]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[17]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[17]) <> '' AND NOT (regexp_full_match(trim(parts[17]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 18 AS position, 'dpkts' AS name, (SELECT type FROM feature_manifest WHERE position = 18) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[18]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[18]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[18]) <> '' AND NOT (regexp_full_match(trim(parts[18]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[18]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[18]) <> '' AND NOT (regexp_full_match(trim(parts[18]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 19 AS position, 'swin' AS name, (SELECT type FROM feature_manifest WHERE position = 19) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[19]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[19]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[19]) <> '' AND NOT (regexp_full_match(trim(parts[19]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[19]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[19]) <> '' AND NOT (regexp_full_match(trim(parts[19]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 20 AS position, 'dwin' AS name, (SELECT type FROM feature_manifest WHERE position = 20) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[20]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[20]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[20]) <> '' AND NOT (regexp_full_match(trim(parts[20]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[20]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[20]) <> '' AND NOT (regexp_full_match(trim(parts[20]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 21 AS position, 'stcpb' AS name, (SELECT type FROM feature_manifest WHERE position = 21) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[21]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[21]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[21]) <> '' AND NOT (regexp_full_match(trim(parts[21]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[21]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[21]) <> '' AND NOT (regexp_full_match(trim(parts[21]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 22 AS position, 'dtcpb' AS name, (SELECT type FROM feature_manifest WHERE position = 22) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[22]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[22]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[22]) <> '' AND NOT (regexp_full_match(trim(parts[22]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[22]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[22]) <> '' AND NOT (regexp_full_match(trim(parts[22]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 23 AS position, 'smeansz' AS name, (SELECT type FROM feature_manifest WHERE position = 23) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[23]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[23]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[23]) <> '' AND NOT (regexp_full_match(trim(parts[23]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[23]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[23]) <> '' AND NOT (regexp_full_match(trim(parts[23]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 24 AS position, 'dmeansz' AS name, (SELECT type FROM feature_manifest WHERE position = 24) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[24]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[24]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[24]) <> '' AND NOT (regexp_full_match(trim(parts[24]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[24]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[24]) <> '' AND NOT (regexp_full_match(trim(parts[24]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 25 AS position, 'trans_depth' AS name, (SELECT type FROM feature_manifest WHERE position = 25) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[25]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[25]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[25]) <> '' AND NOT (regexp_full_match(trim(parts[25]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[25]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[25]) <> '' AND NOT (regexp_full_match(trim(parts[25]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 26 AS position, 'res_bdy_len' AS name, (SELECT type FROM feature_manifest WHERE position = 26) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[26]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[26]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[26]) <> '' AND NOT (regexp_full_match(trim(parts[26]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[26]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[26]) <> '' AND NOT (regexp_full_match(trim(parts[26]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 27 AS position, 'sjit' AS name, (SELECT type FROM feature_manifest WHERE position = 27) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[27]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[27]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[27]) <> '' AND NOT (regexp_full_match(trim(parts[27]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[27]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[27]) <> '' AND NOT (regexp_full_match(trim(parts[27]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 28 AS position, 'djit' AS name, (SELECT type FROM feature_manifest WHERE position = 28) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[28]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[28]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[28]) <> '' AND NOT (regexp_full_match(trim(parts[28]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[28]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[28]) <> '' AND NOT (regexp_full_match(trim(parts[28]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 29 AS position, 'stime' AS name, (SELECT type FROM feature_manifest WHERE position = 29) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[29]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[29]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[29]) <> '' AND NOT (regexp_full_match(trim(parts[29]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[29]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[29]) <> '' AND NOT (regexp_full_match(trim(parts[29]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 30 AS position, 'ltime' AS name, (SELECT type FROM feature_manifest WHERE position = 30) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[30]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[30]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[30]) <> '' AND NOT (regexp_full_match(trim(parts[30]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[30]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[30]) <> '' AND NOT (regexp_full_match(trim(parts[30]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 31 AS position, 'sintpkt' AS name, (SELECT type FROM feature_manifest WHERE position = 31) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[31]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[31]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[31]) <> '' AND NOT (regexp_full_match(trim(parts[31]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[31]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[31]) <> '' AND NOT (regexp_full_match(trim(parts[31]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 32 AS position, 'dintpkt' AS name, (SELECT type FROM feature_manifest WHERE position = 32) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[32]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[32]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[32]) <> '' AND NOT (regexp_full_match(trim(parts[32]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[32]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[32]) <> '' AND NOT (regexp_full_match(trim(parts[32]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 33 AS position, 'tcprtt' AS name, (SELECT type FROM feature_manifest WHERE position = 33) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[33]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[33]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[33]) <> '' AND NOT (regexp_full_match(trim(parts[33]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[33]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[33]) <> '' AND NOT (regexp_full_match(trim(parts[33]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 34 AS position, 'synack' AS name, (SELECT type FROM feature_manifest WHERE position = 34) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[34]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[34]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[34]) <> '' AND NOT (regexp_full_match(trim(parts[34]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[34]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[34]) <> '' AND NOT (regexp_full_match(trim(parts[34]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 35 AS position, 'ackdat' AS name, (SELECT type FROM feature_manifest WHERE position = 35) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[35]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[35]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[35]) <> '' AND NOT (regexp_full_match(trim(parts[35]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[35]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[35]) <> '' AND NOT (regexp_full_match(trim(parts[35]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 36 AS position, 'is_sm_ips_ports' AS name, (SELECT type FROM feature_manifest WHERE position = 36) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[36]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[36]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[36]) <> '' AND NOT (regexp_full_match(trim(parts[36]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[36]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[36]) <> '' AND NOT (regexp_full_match(trim(parts[36]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 37 AS position, 'ct_state_ttl' AS name, (SELECT type FROM feature_manifest WHERE position = 37) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[37]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[37]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[37]) <> '' AND NOT (regexp_full_match(trim(parts[37]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[37]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[37]) <> '' AND NOT (regexp_full_match(trim(parts[37]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 38 AS position, 'ct_flw_http_mthd' AS name, (SELECT type FROM feature_manifest WHERE position = 38) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[38]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[38]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[38]) <> '' AND NOT (regexp_full_match(trim(parts[38]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[38]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[38]) <> '' AND NOT (regexp_full_match(trim(parts[38]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 39 AS position, 'is_ftp_login' AS name, (SELECT type FROM feature_manifest WHERE position = 39) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[39]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[39]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[39]) <> '' AND NOT (regexp_full_match(trim(parts[39]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[39]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[39]) <> '' AND NOT (regexp_full_match(trim(parts[39]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 40 AS position, 'ct_ftp_cmd' AS name, (SELECT type FROM feature_manifest WHERE position = 40) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[40]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[40]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[40]) <> '' AND NOT (regexp_full_match(trim(parts[40]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[40]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[40]) <> '' AND NOT (regexp_full_match(trim(parts[40]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 41 AS position, 'ct_srv_src' AS name, (SELECT type FROM feature_manifest WHERE position = 41) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[41]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[41]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[41]) <> '' AND NOT (regexp_full_match(trim(parts[41]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[41]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[41]) <> '' AND NOT (regexp_full_match(trim(parts[41]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 42 AS position, 'ct_srv_dst' AS name, (SELECT type FROM feature_manifest WHERE position = 42) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[42]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[42]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[42]) <> '' AND NOT (regexp_full_match(trim(parts[42]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[42]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[42]) <> '' AND NOT (regexp_full_match(trim(parts[42]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 43 AS position, 'ct_dst_ltm' AS name, (SELECT type FROM feature_manifest WHERE position = 43) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[43]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[43]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[43]) <> '' AND NOT (regexp_full_match(trim(parts[43]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[43]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[43]) <> '' AND NOT (regexp_full_match(trim(parts[43]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 44 AS position, 'ct_src_ltm' AS name, (SELECT type FROM feature_manifest WHERE position = 44) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[44]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[44]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[44]) <> '' AND NOT (regexp_full_match(trim(parts[44]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[44]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[44]) <> '' AND NOT (regexp_full_match(trim(parts[44]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 45 AS position, 'ct_src_dport_ltm' AS name, (SELECT type FROM feature_manifest WHERE position = 45) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[45]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[45]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[45]) <> '' AND NOT (regexp_full_match(trim(parts[45]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[45]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[45]) <> '' AND NOT (regexp_full_match(trim(parts[45]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 46 AS position, 'ct_dst_sport_ltm' AS name, (SELECT type FROM feature_manifest WHERE position = 46) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[46]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[46]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[46]) <> '' AND NOT (regexp_full_match(trim(parts[46]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[46]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[46]) <> '' AND NOT (regexp_full_match(trim(parts[46]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 47 AS position, 'ct_dst_src_ltm' AS name, (SELECT type FROM feature_manifest WHERE position = 47) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[47]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[47]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[47]) <> '' AND NOT (regexp_full_match(trim(parts[47]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[47]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[47]) <> '' AND NOT (regexp_full_match(trim(parts[47]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 48 AS position, 'attack_cat' AS name, (SELECT type FROM feature_manifest WHERE position = 48) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[48]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[48]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[48]) <> '' AND NOT (regexp_full_match(trim(parts[48]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[48]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[48]) <> '' AND NOT (regexp_full_match(trim(parts[48]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
UNION ALL
SELECT 49 AS position, 'label' AS name, (SELECT type FROM feature_manifest WHERE position = 49) AS manifest_type,
  count(*) FILTER (WHERE trim(parts[49]) <> '') AS "values",
  CASE WHEN count(*) FILTER (WHERE trim(parts[49]) <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE trim(parts[49]) <> '' AND NOT (regexp_full_match(trim(parts[49]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[49]) AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE trim(parts[49]) <> '' AND NOT (regexp_full_match(trim(parts[49]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 THEN 'double'
       ELSE 'string' END AS inferred
FROM data
