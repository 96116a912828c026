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
)
SELECT 'dur' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dur) AS mean, stddev_samp(dur) AS stddev, min(dur) AS min, max(dur) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sbytes' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(sbytes) AS mean, stddev_samp(sbytes) AS stddev, min(sbytes) AS min, max(sbytes) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dbytes' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dbytes) AS mean, stddev_samp(dbytes) AS stddev, min(dbytes) AS min, max(dbytes) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sttl' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(sttl) AS mean, stddev_samp(sttl) AS stddev, min(sttl) AS min, max(sttl) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dttl' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dttl) AS mean, stddev_samp(dttl) AS stddev, min(dttl) AS min, max(dttl) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sloss' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(sloss) AS mean, stddev_samp(sloss) AS stddev, min(sloss) AS min, max(sloss) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dloss' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dloss) AS mean, stddev_samp(dloss) AS stddev, min(dloss) AS min, max(dloss) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sload' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(sload) AS mean, stddev_samp(sload) AS stddev, min(sload) AS min, max(sload) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dload' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dload) AS mean, stddev_samp(dload) AS stddev, min(dload) AS min, max(dload) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'spkts' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(spkts) AS mean, stddev_samp(spkts) AS stddev, min(spkts) AS min, max(spkts) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dpkts' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dpkts) AS mean, stddev_samp(dpkts) AS stddev, min(dpkts) AS min, max(dpkts) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'swin' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(swin) AS mean, stddev_samp(swin) AS stddev, min(swin) AS min, max(swin) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dwin' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dwin) AS mean, stddev_samp(dwin) AS stddev, min(dwin) AS min, max(dwin) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'stcpb' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(stcpb) AS mean, stddev_samp(stcpb) AS stddev, min(stcpb) AS min, max(stcpb) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dtcpb' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dtcpb) AS mean, stddev_samp(dtcpb) AS stddev, min(dtcpb) AS min, max(dtcpb) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'smeansz' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(smeansz) AS mean, stddev_samp(smeansz) AS stddev, min(smeansz) AS min, max(smeansz) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dmeansz' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dmeansz) AS mean, stddev_samp(dmeansz) AS stddev, min(dmeansz) AS min, max(dmeansz) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'trans_depth' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(trans_depth) AS mean, stddev_samp(trans_depth) AS stddev, min(trans_depth) AS min, max(trans_depth) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'res_bdy_len' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(res_bdy_len) AS mean, stddev_samp(res_bdy_len) AS stddev, min(res_bdy_len) AS min, max(res_bdy_len) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sjit' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(sjit) AS mean, stddev_samp(sjit) AS stddev, min(sjit) AS min, max(sjit) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'djit' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(djit) AS mean, stddev_samp(djit) AS stddev, min(djit) AS min, max(djit) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sintpkt' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(sintpkt) AS mean, stddev_samp(sintpkt) AS stddev, min(sintpkt) AS min, max(sintpkt) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dintpkt' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(dintpkt) AS mean, stddev_samp(dintpkt) AS stddev, min(dintpkt) AS min, max(dintpkt) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'tcprtt' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(tcprtt) AS mean, stddev_samp(tcprtt) AS stddev, min(tcprtt) AS min, max(tcprtt) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'synack' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(synack) AS mean, stddev_samp(synack) AS stddev, min(synack) AS min, max(synack) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ackdat' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ackdat) AS mean, stddev_samp(ackdat) AS stddev, min(ackdat) AS min, max(ackdat) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'is_sm_ips_ports' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(is_sm_ips_ports) AS mean, stddev_samp(is_sm_ips_ports) AS stddev, min(is_sm_ips_ports) AS min, max(is_sm_ips_ports) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_state_ttl' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_state_ttl) AS mean, stddev_samp(ct_state_ttl) AS stddev, min(ct_state_ttl) AS min, max(ct_state_ttl) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_flw_http_mthd' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_flw_http_mthd) AS mean, stddev_samp(ct_flw_http_mthd) AS stddev, min(ct_flw_http_mthd) AS min, max(ct_flw_http_mthd) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'is_ftp_login' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(is_ftp_login) AS mean, stddev_samp(is_ftp_login) AS stddev, min(is_ftp_login) AS min, max(is_ftp_login) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_ftp_cmd' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_ftp_cmd) AS mean, stddev_samp(ct_ftp_cmd) AS stddev, min(ct_ftp_cmd) AS min, max(ct_ftp_cmd) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_srv_src' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_srv_src) AS mean, stddev_samp(ct_srv_src) AS stddev, min(ct_srv_src) AS min, max(ct_srv_src) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_srv_dst' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_srv_dst) AS mean, stddev_samp(ct_srv_dst) AS stddev, min(ct_srv_dst) AS min, max(ct_srv_dst) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_dst_ltm' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_dst_ltm) AS mean, stddev_samp(ct_dst_ltm) AS stddev, min(ct_dst_ltm) AS min, max(ct_dst_ltm) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_src_ltm' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_src_ltm) AS mean, stddev_samp(ct_src_ltm) AS stddev, min(ct_src_ltm) AS min, max(ct_src_ltm) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_src_dport_ltm' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_src_dport_ltm) AS mean, stddev_samp(ct_src_dport_ltm) AS stddev, min(ct_src_dport_ltm) AS min, max(ct_src_dport_ltm) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_dst_sport_ltm' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_dst_sport_ltm) AS mean, stddev_samp(ct_dst_sport_ltm) AS stddev, min(ct_dst_sport_ltm) AS min, max(ct_dst_sport_ltm) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ct_dst_src_ltm' AS feature, CAST(to_timestamp(stime - ((stime % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS rows, avg(ct_dst_src_ltm) AS mean, stddev_samp(ct_dst_src_ltm) AS stddev, min(ct_dst_src_ltm) AS min, max(ct_dst_src_ltm) AS max FROM prepared WHERE stime IS NOT NULL GROUP BY 2
