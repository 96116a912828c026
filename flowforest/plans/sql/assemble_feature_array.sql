WITH cast_rows AS (
  SELECT
    flow_id,
    srcip,
    sport,
    dstip,
    dsport,
    proto,
    state,
    CASE WHEN NOT (lower(CAST(dur AS VARCHAR)) LIKE '%nan') THEN dur END AS dur,
    CAST(sbytes AS DOUBLE) AS sbytes,
    CAST(dbytes AS DOUBLE) AS dbytes,
    CAST(sttl AS DOUBLE) AS sttl,
    CAST(dttl AS DOUBLE) AS dttl,
    CAST(sloss AS DOUBLE) AS sloss,
    CAST(dloss AS DOUBLE) AS dloss,
    service,
    CASE WHEN NOT (lower(CAST(sload AS VARCHAR)) LIKE '%nan') THEN sload END AS sload,
    CASE WHEN NOT (lower(CAST(dload AS VARCHAR)) LIKE '%nan') THEN dload END AS dload,
    CAST(spkts AS DOUBLE) AS spkts,
    CAST(dpkts AS DOUBLE) AS dpkts,
    CAST(swin AS DOUBLE) AS swin,
    CAST(dwin AS DOUBLE) AS dwin,
    CAST(stcpb AS DOUBLE) AS stcpb,
    CAST(dtcpb AS DOUBLE) AS dtcpb,
    CAST(smeansz AS DOUBLE) AS smeansz,
    CAST(dmeansz AS DOUBLE) AS dmeansz,
    CAST(trans_depth AS DOUBLE) AS trans_depth,
    CAST(res_bdy_len AS DOUBLE) AS res_bdy_len,
    CASE WHEN NOT (lower(CAST(sjit AS VARCHAR)) LIKE '%nan') THEN sjit END AS sjit,
    CASE WHEN NOT (lower(CAST(djit AS VARCHAR)) LIKE '%nan') THEN djit END AS djit,
    stime,
    ltime,
    CASE WHEN NOT (lower(CAST(sintpkt AS VARCHAR)) LIKE '%nan') THEN sintpkt END AS sintpkt,
    CASE WHEN NOT (lower(CAST(dintpkt AS VARCHAR)) LIKE '%nan') THEN dintpkt END AS dintpkt,
    CASE WHEN NOT (lower(CAST(tcprtt AS VARCHAR)) LIKE '%nan') THEN tcprtt END AS tcprtt,
    CASE WHEN NOT (lower(CAST(synack AS VARCHAR)) LIKE '%nan') THEN synack END AS synack,
    CASE WHEN NOT (lower(CAST(ackdat AS VARCHAR)) LIKE '%nan') THEN ackdat END AS ackdat,
    CAST(is_sm_ips_ports AS DOUBLE) AS is_sm_ips_ports,
    CAST(ct_state_ttl AS DOUBLE) AS ct_state_ttl,
    CASE WHEN regexp_full_match(trim(ct_flw_http_mthd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ct_flw_http_mthd) AS DOUBLE) END AS ct_flw_http_mthd,
    CASE WHEN regexp_full_match(trim(is_ftp_login), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(is_ftp_login) AS DOUBLE) END AS is_ftp_login,
    CASE WHEN regexp_full_match(trim(ct_ftp_cmd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ct_ftp_cmd) AS DOUBLE) END AS ct_ftp_cmd,
    CAST(ct_srv_src AS DOUBLE) AS ct_srv_src,
    CAST(ct_srv_dst AS DOUBLE) AS ct_srv_dst,
    CAST(ct_dst_ltm AS DOUBLE) AS ct_dst_ltm,
    CAST(ct_src_ltm AS DOUBLE) AS ct_src_ltm,
    CAST(ct_src_dport_ltm AS DOUBLE) AS ct_src_dport_ltm,
    CAST(ct_dst_sport_ltm AS DOUBLE) AS ct_dst_sport_ltm,
    CAST(ct_dst_src_ltm AS DOUBLE) AS ct_dst_src_ltm,
    attack_cat,
    label,
    loaded_at
  FROM flow_records
),
complete AS (
  SELECT * FROM cast_rows
  WHERE dur IS NOT NULL
    AND sbytes IS NOT NULL
    AND dbytes IS NOT NULL
    AND sttl IS NOT NULL
    AND dttl IS NOT NULL
    AND sloss IS NOT NULL
    AND dloss IS NOT NULL
    AND sload IS NOT NULL
    AND dload IS NOT NULL
    AND spkts IS NOT NULL
    AND dpkts IS NOT NULL
    AND swin IS NOT NULL
    AND dwin IS NOT NULL
    AND stcpb IS NOT NULL
    AND dtcpb IS NOT NULL
    AND smeansz IS NOT NULL
    AND dmeansz IS NOT NULL
    AND trans_depth IS NOT NULL
    AND res_bdy_len IS NOT NULL
    AND sjit IS NOT NULL
    AND djit IS NOT NULL
    AND sintpkt IS NOT NULL
    AND dintpkt IS NOT NULL
    AND tcprtt IS NOT NULL
    AND synack IS NOT NULL
    AND ackdat IS NOT NULL
    AND is_sm_ips_ports IS NOT NULL
    AND ct_state_ttl IS NOT NULL
    AND ct_flw_http_mthd IS NOT NULL
    AND is_ftp_login IS NOT NULL
    AND ct_ftp_cmd IS NOT NULL
    AND ct_srv_src IS NOT NULL
    AND ct_srv_dst IS NOT NULL
    AND ct_dst_ltm IS NOT NULL
    AND ct_src_ltm IS NOT NULL
    AND ct_src_dport_ltm IS NOT NULL
    AND ct_dst_sport_ltm IS NOT NULL
    AND ct_dst_src_ltm IS NOT NULL
    AND proto IS NOT NULL
    AND state IS NOT NULL
    AND label IS NOT NULL
),
rounded AS (
  SELECT
    flow_id,
    srcip,
    sport,
    dstip,
    dsport,
    proto,
    state,
    CAST(round(TRY_CAST(dur AS DECIMAL(38,9)), 3) AS DOUBLE) AS dur,
    CAST(round(TRY_CAST(sbytes AS DECIMAL(38,9)), 3) AS DOUBLE) AS sbytes,
    CAST(round(TRY_CAST(dbytes AS DECIMAL(38,9)), 3) AS DOUBLE) AS dbytes,
    CAST(round(TRY_CAST(sttl AS DECIMAL(38,9)), 3) AS DOUBLE) AS sttl,
    CAST(round(TRY_CAST(dttl AS DECIMAL(38,9)), 3) AS DOUBLE) AS dttl,
    CAST(round(TRY_CAST(sloss AS DECIMAL(38,9)), 3) AS DOUBLE) AS sloss,
    CAST(round(TRY_CAST(dloss AS DECIMAL(38,9)), 3) AS DOUBLE) AS dloss,
    service,
    CAST(round(TRY_CAST(sload AS DECIMAL(38,9)), 3) AS DOUBLE) AS sload,
    CAST(round(TRY_CAST(dload AS DECIMAL(38,9)), 3) AS DOUBLE) AS dload,
    CAST(round(TRY_CAST(spkts AS DECIMAL(38,9)), 3) AS DOUBLE) AS spkts,
    CAST(round(TRY_CAST(dpkts AS DECIMAL(38,9)), 3) AS DOUBLE) AS dpkts,
    CAST(round(TRY_CAST(swin AS DECIMAL(38,9)), 3) AS DOUBLE) AS swin,
    CAST(round(TRY_CAST(dwin AS DECIMAL(38,9)), 3) AS DOUBLE) AS dwin,
    CAST(round(TRY_CAST(stcpb AS DECIMAL(38,9)), 3) AS DOUBLE) AS stcpb,
    CAST(round(TRY_CAST(dtcpb AS DECIMAL(38,9)), 3) AS DOUBLE) AS dtcpb,
    CAST(round(TRY_CAST(smeansz AS DECIMAL(38,9)), 3) AS DOUBLE) AS smeansz,
    CAST(round(TRY_CAST(dmeansz AS DECIMAL(38,9)), 3) AS DOUBLE) AS dmeansz,
    CAST(round(TRY_CAST(trans_depth AS DECIMAL(38,9)), 3) AS DOUBLE) AS trans_depth,
    CAST(round(TRY_CAST(res_bdy_len AS DECIMAL(38,9)), 3) AS DOUBLE) AS res_bdy_len,
    CAST(round(TRY_CAST(sjit AS DECIMAL(38,9)), 3) AS DOUBLE) AS sjit,
    CAST(round(TRY_CAST(djit AS DECIMAL(38,9)), 3) AS DOUBLE) AS djit,
    stime,
    ltime,
    CAST(round(TRY_CAST(sintpkt AS DECIMAL(38,9)), 3) AS DOUBLE) AS sintpkt,
    CAST(round(TRY_CAST(dintpkt AS DECIMAL(38,9)), 3) AS DOUBLE) AS dintpkt,
    CAST(round(TRY_CAST(tcprtt AS DECIMAL(38,9)), 3) AS DOUBLE) AS tcprtt,
    CAST(round(TRY_CAST(synack AS DECIMAL(38,9)), 3) AS DOUBLE) AS synack,
    CAST(round(TRY_CAST(ackdat AS DECIMAL(38,9)), 3) AS DOUBLE) AS ackdat,
    CAST(round(TRY_CAST(is_sm_ips_ports AS DECIMAL(38,9)), 3) AS DOUBLE) AS is_sm_ips_ports,
    CAST(round(TRY_CAST(ct_state_ttl AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_state_ttl,
    CAST(round(TRY_CAST(ct_flw_http_mthd AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_flw_http_mthd,
    CAST(round(TRY_CAST(is_ftp_login AS DECIMAL(38,9)), 3) AS DOUBLE) AS is_ftp_login,
    CAST(round(TRY_CAST(ct_ftp_cmd AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_ftp_cmd,
    CAST(round(TRY_CAST(ct_srv_src AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_srv_src,
    CAST(round(TRY_CAST(ct_srv_dst AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_srv_dst,
    CAST(round(TRY_CAST(ct_dst_ltm AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_dst_ltm,
    CAST(round(TRY_CAST(ct_src_ltm AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_src_ltm,
    CAST(round(TRY_CAST(ct_src_dport_ltm AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_src_dport_ltm,
    CAST(round(TRY_CAST(ct_dst_sport_ltm AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_dst_sport_ltm,
    CAST(round(TRY_CAST(ct_dst_src_ltm AS DECIMAL(38,9)), 3) AS DOUBLE) AS ct_dst_src_ltm,
    attack_cat,
    label,
    loaded_at
  FROM complete
),
prepared AS (
  SELECT * FROM rounded
  QUALIFY row_number() OVER (PARTITION BY srcip, sport, dstip, dsport, proto, state, dur, sbytes, dbytes, sttl, dttl, sloss, dloss, service, sload, dload, spkts, dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit, djit, stime, ltime, sintpkt, dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, is_ftp_login, ct_ftp_cmd, ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm, attack_cat, label ORDER BY flow_id) = 1
),
split_rows AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('12345:' || CAST(flow_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 >= 0.8 THEN 'test' ELSE 'train' END AS split FROM prepared
),
fit AS (SELECT * FROM split_rows WHERE split = 'train'),
enc AS (
  SELECT 'proto' AS "column", proto AS value, count(*) AS rows FROM fit GROUP BY proto
  UNION ALL
  SELECT 'state' AS "column", state AS value, count(*) AS rows FROM fit GROUP BY state
),
idx AS (
  SELECT "column", value, rows,
    CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value ASC) - 1 AS DOUBLE) AS idx
  FROM enc
),
arr AS (
  SELECT s.flow_id, [
    coalesce(ip.idx, (SELECT count(*) FROM idx WHERE "column" = 'proto')),
    coalesce(ist.idx, (SELECT count(*) FROM idx WHERE "column" = 'state')),
    s.dur, s.sbytes, s.dbytes, s.sttl, s.dttl, s.sloss, s.dloss, s.sload, s.dload, s.spkts, s.dpkts, s.swin, s.dwin, s.stcpb, s.dtcpb, s.smeansz, s.dmeansz, s.trans_depth, s.res_bdy_len, s.sjit, s.djit, s.sintpkt, s.dintpkt, s.tcprtt, s.synack, s.ackdat, s.is_sm_ips_ports, s.ct_state_ttl, s.ct_flw_http_mthd, s.is_ftp_login, s.ct_ftp_cmd, s.ct_srv_src, s.ct_srv_dst, s.ct_dst_ltm, s.ct_src_ltm, s.ct_src_dport_ltm, s.ct_dst_sport_ltm, s.ct_dst_src_ltm
  ] AS features
  FROM split_rows s
  LEFT JOIN idx ip ON ip."column" = 'proto' AND ip.value = s.proto
  LEFT JOIN idx ist ON ist."column" = 'state' AND ist.value = s.state
)
SELECT flow_id, features FROM arr
