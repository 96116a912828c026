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
)
SELECT flow_id, dur, sbytes, dbytes, sttl, dttl, sloss, dloss, sload, dload, spkts, dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit, djit, sintpkt, dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, is_ftp_login, ct_ftp_cmd, ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm FROM cast_rows
