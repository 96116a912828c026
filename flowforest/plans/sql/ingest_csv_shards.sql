WITH d AS (SELECT DISTINCT ON (shard, line_no) shard, line_no, line FROM capture_lines),
s AS (
  SELECT shard, line_no, line, CASE WHEN starts_with(x, chr(65279)) THEN substr(x, 2) ELSE x END AS text
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS x FROM d)
),
p AS (SELECT *, string_split(text, ',') AS parts FROM s),
t AS (
  SELECT shard, line_no, text, parts, len(parts) AS nf,
    CASE WHEN parts[1] <> '' THEN parts[1] END AS srcip,
    CASE WHEN parts[2] IS NOT NULL AND trim(parts[2]) <> '' AND trim(parts[2]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[2]) AS BIGINT) WHEN regexp_full_match(trim(parts[2]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[2]) AS BIGINT) END END AS sport,
    CASE WHEN parts[3] <> '' THEN parts[3] END AS dstip,
    CASE WHEN parts[4] IS NOT NULL AND trim(parts[4]) <> '' AND trim(parts[4]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[4]) AS BIGINT) WHEN regexp_full_match(trim(parts[4]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[4]) AS BIGINT) END END AS dsport,
    CASE WHEN parts[5] <> '' THEN parts[5] END AS proto,
    CASE WHEN parts[6] <> '' THEN parts[6] END AS state,
    CASE WHEN parts[7] IS NOT NULL AND trim(parts[7]) <> '' AND trim(parts[7]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[7]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[7]) AS DOUBLE) END END AS dur,
    CASE WHEN parts[8] IS NOT NULL AND trim(parts[8]) <> '' AND trim(parts[8]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[8]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[8]) AS BIGINT) WHEN regexp_full_match(trim(parts[8]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[8]) AS BIGINT) END END AS sbytes,
    CASE WHEN parts[9] IS NOT NULL AND trim(parts[9]) <> '' AND trim(parts[9]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[9]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[9]) AS BIGINT) WHEN regexp_full_match(trim(parts[9]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[9]) AS BIGINT) END END AS dbytes,
    CASE WHEN parts[10] IS NOT NULL AND trim(parts[10]) <> '' AND trim(parts[10]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[10]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[10]) AS BIGINT) WHEN regexp_full_match(trim(parts[10]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[10]) AS BIGINT) END END AS sttl,
    CASE WHEN parts[11] IS NOT NULL AND trim(parts[11]) <> '' AND trim(parts[11]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[11]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[11]) AS BIGINT) WHEN regexp_full_match(trim(parts[11]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[11]) AS BIGINT) END END AS dttl,
    CASE WHEN parts[12] IS NOT NULL AND trim(parts[12]) <> '' AND trim(parts[12]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[12]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[12]) AS BIGINT) WHEN regexp_full_match(trim(parts[12]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[12]) AS BIGINT) END END AS sloss,
    CASE WHEN parts[13] IS NOT NULL AND trim(parts[13]) <> '' AND trim(parts[13]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[13]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[13]) AS BIGINT) WHEN regexp_full_match(trim(parts[13]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[13]) AS BIGINT) END END AS dloss,
    CASE WHEN parts[14] <> '' THEN parts[14] END AS service,
    CASE WHEN parts[15] IS NOT NULL AND trim(parts[15]) <> '' AND trim(parts[15]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[15]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[15]) AS DOUBLE) END END AS sload,
    CASE WHEN parts[16] IS NOT NULL AND trim(parts[16]) <> '' AND trim(parts[16]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[16]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[16]) AS DOUBLE) END END AS dload,
    CASE WHEN parts[17] IS NOT NULL AND trim(parts[17]) <> '' AND trim(parts[17]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[17]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[17]) AS BIGINT) WHEN regexp_full_match(trim(parts[17]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[17]) AS BIGINT) END END AS spkts,
    CASE WHEN parts[18] IS NOT NULL AND trim(parts[18]) <> '' AND trim(parts[18]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[18]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[18]) AS BIGINT) WHEN regexp_full_match(trim(parts[18]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[18]) AS BIGINT) END END AS dpkts,
    CASE WHEN parts[19] IS NOT NULL AND trim(parts[19]) <> '' AND trim(parts[19]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[19]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[19]) AS BIGINT) WHEN regexp_full_match(trim(parts[19]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[19]) AS BIGINT) END END AS swin,
    CASE WHEN parts[20] IS NOT NULL AND trim(parts[20]) <> '' AND trim(parts[20]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[20]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[20]) AS BIGINT) WHEN regexp_full_match(trim(parts[20]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[20]) AS BIGINT) END END AS dwin,
    CASE WHEN parts[21] IS NOT NULL AND trim(parts[21]) <> '' AND trim(parts[21]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[21]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[21]) AS BIGINT) WHEN regexp_full_match(trim(parts[21]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[21]) AS BIGINT) END END AS stcpb,
    CASE WHEN parts[22] IS NOT NULL AND trim(parts[22]) <> '' AND trim(parts[22]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[22]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[22]) AS BIGINT) WHEN regexp_full_match(trim(parts[22]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[22]) AS BIGINT) END END AS dtcpb,
    CASE WHEN parts[23] IS NOT NULL AND trim(parts[23]) <> '' AND trim(parts[23]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[23]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[23]) AS BIGINT) WHEN regexp_full_match(trim(parts[23]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[23]) AS BIGINT) END END AS smeansz,
    CASE WHEN parts[24] IS NOT NULL AND trim(parts[24]) <> '' AND trim(parts[24]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[24]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[24]) AS BIGINT) WHEN regexp_full_match(trim(parts[24]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[24]) AS BIGINT) END END AS dmeansz,
    CASE WHEN parts[25] IS NOT NULL AND trim(parts[25]) <> '' AND trim(parts[25]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[25]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[25]) AS BIGINT) WHEN regexp_full_match(trim(parts[25]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[25]) AS BIGINT) END END AS trans_depth,
    CASE WHEN parts[26] IS NOT NULL AND trim(parts[26]) <> '' AND trim(parts[26]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[26]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[26]) AS BIGINT) WHEN regexp_full_match(trim(parts[26]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[26]) AS BIGINT) END END AS res_bdy_len,
    CASE WHEN parts[27] IS NOT NULL AND trim(parts[27]) <> '' AND trim(parts[27]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[27]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[27]) AS DOUBLE) END END AS sjit,
    CASE WHEN parts[28] IS NOT NULL AND trim(parts[28]) <> '' AND trim(parts[28]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[28]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[28]) AS DOUBLE) END END AS djit,
    CASE WHEN parts[29] IS NOT NULL AND trim(parts[29]) <> '' AND trim(parts[29]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[29]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[29]) AS BIGINT) WHEN regexp_full_match(trim(parts[29]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[29]) AS BIGINT) END END AS stime,
    CASE WHEN parts[30] IS NOT NULL AND trim(parts[30]) <> '' AND trim(parts[30]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[30]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[30]) AS BIGINT) WHEN regexp_full_match(trim(parts[30]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[30]) AS BIGINT) END END AS ltime,
    CASE WHEN parts[31] IS NOT NULL AND trim(parts[31]) <> '' AND trim(parts[31]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[31]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[31]) AS DOUBLE) END END AS sintpkt,
    CASE WHEN parts[32] IS NOT NULL AND trim(parts[32]) <> '' AND trim(parts[32]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[32]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[32]) AS DOUBLE) END END AS dintpkt,
    CASE WHEN parts[33] IS NOT NULL AND trim(parts[33]) <> '' AND trim(parts[33]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[33]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[33]) AS DOUBLE) END END AS tcprtt,
    CASE WHEN parts[34] IS NOT NULL AND trim(parts[34]) <> '' AND trim(parts[34]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[34]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[34]) AS DOUBLE) END END AS synack,
    CASE WHEN parts[35] IS NOT NULL AND trim(parts[35]) <> '' AND trim(parts[35]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[35]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[35]) AS DOUBLE) END END AS ackdat,
    CASE WHEN parts[36] IS NOT NULL AND trim(parts[36]) <> '' AND trim(parts[36]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[36]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[36]) AS BIGINT) WHEN regexp_full_match(trim(parts[36]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[36]) AS BIGINT) END END AS is_sm_ips_ports,
    CASE WHEN parts[37] IS NOT NULL AND trim(parts[37]) <> '' AND trim(parts[37]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[37]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[37]) AS BIGINT) WHEN regexp_full_match(trim(parts[37]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[37]) AS BIGINT) END END AS ct_state_ttl,
    CASE WHEN parts[38] IS NOT NULL AND trim(parts[38]) <> '' AND trim(parts[38]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[38]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[38]) AS BIGINT) WHEN regexp_full_match(trim(parts[38]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[38]) AS BIGINT) END END AS ct_flw_http_mthd,
    CASE WHEN parts[39] IS NOT NULL AND trim(parts[39]) <> '' AND trim(parts[39]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[39]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[39]) AS BIGINT) WHEN regexp_full_match(trim(parts[39]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[39]) AS BIGINT) END END AS is_ftp_login,
    CASE WHEN parts[40] IS NOT NULL AND trim(parts[40]) <> '' AND trim(parts[40]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[40]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[40]) AS BIGINT) WHEN regexp_full_match(trim(parts[40]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[40]) AS BIGINT) END END AS ct_ftp_cmd,
    CASE WHEN parts[41] IS NOT NULL AND trim(parts[41]) <> '' AND trim(parts[41]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[41]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[41]) AS BIGINT) WHEN regexp_full_match(trim(parts[41]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[41]) AS BIGINT) END END AS ct_srv_src,
    CASE WHEN parts[42] IS NOT NULL AND trim(parts[42]) <> '' AND trim(parts[42]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[42]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[42]) AS BIGINT) WHEN regexp_full_match(trim(parts[42]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[42]) AS BIGINT) END END AS ct_srv_dst,
    CASE WHEN parts[43] IS NOT NULL AND trim(parts[43]) <> '' AND trim(parts[43]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[43]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[43]) AS BIGINT) WHEN regexp_full_match(trim(parts[43]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[43]) AS BIGINT) END END AS ct_dst_ltm,
    CASE WHEN parts[44] IS NOT NULL AND trim(parts[44]) <> '' AND trim(parts[44]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[44]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[44]) AS BIGINT) WHEN regexp_full_match(trim(parts[44]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[44]) AS BIGINT) END END AS ct_src_ltm,
    CASE WHEN parts[45] IS NOT NULL AND trim(parts[45]) <> '' AND trim(parts[45]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[45]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[45]) AS BIGINT) WHEN regexp_full_match(trim(parts[45]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[45]) AS BIGINT) END END AS ct_src_dport_ltm,
    CASE WHEN parts[46] IS NOT NULL AND trim(parts[46]) <> '' AND trim(parts[46]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[46]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[46]) AS BIGINT) WHEN regexp_full_match(trim(parts[46]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[46]) AS BIGINT) END END AS ct_dst_sport_ltm,
    CASE WHEN parts[47] IS NOT NULL AND trim(parts[47]) <> '' AND trim(parts[47]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[47]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[47]) AS BIGINT) WHEN regexp_full_match(trim(parts[47]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[47]) AS BIGINT) END END AS ct_dst_src_ltm,
    CASE WHEN parts[48] <> '' THEN parts[48] END AS attack_cat,
    CASE WHEN parts[49] IS NOT NULL AND trim(parts[49]) <> '' AND trim(parts[49]) <> '-' THEN CASE WHEN regexp_full_match(trim(parts[49]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[49]) AS BIGINT) WHEN regexp_full_match(trim(parts[49]), '0[xX][0-9a-fA-F]+') THEN TRY_CAST(trim(parts[49]) AS BIGINT) END END AS label
  FROM p
),
o AS (
  SELECT *, CASE WHEN text = '' THEN 'empty' WHEN text = 'srcip,sport,dstip,dsport,proto,state,dur,sbytes,dbytes,sttl,dttl,sloss,dloss,service,sload,dload,spkts,dpkts,swin,dwin,stcpb,dtcpb,smeansz,dmeansz,trans_depth,res_bdy_len,sjit,djit,stime,ltime,sintpkt,dintpkt,tcprtt,synack,ackdat,is_sm_ips_ports,ct_state_ttl,ct_flw_http_mthd,is_ftp_login,ct_ftp_cmd,ct_srv_src,ct_srv_dst,ct_dst_ltm,ct_src_ltm,ct_src_dport_ltm,ct_dst_sport_ltm,ct_dst_src_ltm,attack_cat,label' THEN 'header' WHEN nf <> 49 THEN 'field_count'
    WHEN ((parts[2] IS NOT NULL AND trim(parts[2]) <> '' AND trim(parts[2]) <> '-') AND sport IS NULL) OR ((parts[4] IS NOT NULL AND trim(parts[4]) <> '' AND trim(parts[4]) <> '-') AND dsport IS NULL) OR ((parts[7] IS NOT NULL AND trim(parts[7]) <> '' AND trim(parts[7]) <> '-') AND dur IS NULL) OR ((parts[8] IS NOT NULL AND trim(parts[8]) <> '' AND trim(parts[8]) <> '-') AND sbytes IS NULL) OR ((parts[9] IS NOT NULL AND trim(parts[9]) <> '' AND trim(parts[9]) <> '-') AND dbytes IS NULL) OR ((parts[10] IS NOT NULL AND trim(parts[10]) <> '' AND trim(parts[10]) <> '-') AND sttl IS NULL) OR ((parts[11] IS NOT NULL AND trim(parts[11]) <> '' AND trim(parts[11]) <> '-') AND dttl IS NULL) OR ((parts[12] IS NOT NULL AND trim(parts[12]) <> '' AND trim(parts[12]) <> '-') AND sloss IS NULL) OR ((parts[13] IS NOT NULL AND trim(parts[13]) <> '' AND trim(parts[13]) <> '-') AND dloss IS NULL) OR ((parts[15] IS NOT NULL AND trim(parts[15]) <> '' AND trim(parts[15]) <> '-') AND sload IS NULL) OR ((parts[16] IS NOT NULL AND trim(parts[16]) <> '' AND trim(parts[16]) <> '-') AND dload IS NULL) OR ((parts[17] IS NOT NULL AND trim(parts[17]) <> '' AND trim(parts[17]) <> '-') AND spkts IS NULL) OR ((parts[18] IS NOT NULL AND trim(parts[18]) <> '' AND trim(parts[18]) <> '-') AND dpkts IS NULL) OR ((parts[19] IS NOT NULL AND trim(parts[19]) <> '' AND trim(parts[19]) <> '-') AND swin IS NULL) OR ((parts[20] IS NOT NULL AND trim(parts[20]) <> '' AND trim(parts[20]) <> '-') AND dwin IS NULL) OR ((parts[21] IS NOT NULL AND trim(parts[21]) <> '' AND trim(parts[21]) <> '-') AND stcpb IS NULL) OR ((parts[22] IS NOT NULL AND trim(parts[22]) <> '' AND trim(parts[22]) <> '-') AND dtcpb IS NULL) OR ((parts[23] IS NOT NULL AND trim(parts[23]) <> '' AND trim(parts[23]) <> '-') AND smeansz IS NULL) OR ((parts[24] IS NOT NULL AND trim(parts[24]) <> '' AND trim(parts[24]) <> '-') AND dmeansz IS NULL) OR ((parts[25] IS NOT NULL AND trim(parts[25]) <> '' AND trim(parts[25]) <> '-') AND trans_depth IS NULL) OR ((parts[26] IS NOT NULL AND trim(parts[26]) <> '' AND trim(parts[26]) <> '-') AND res_bdy_len IS NULL) OR ((parts[27] IS NOT NULL AND trim(parts[27]) <> '' AND trim(parts[27]) <> '-') AND sjit IS NULL) OR ((parts[28] IS NOT NULL AND trim(parts[28]) <> '' AND trim(parts[28]) <> '-') AND djit IS NULL) OR ((parts[29] IS NOT NULL AND trim(parts[29]) <> '' AND trim(parts[29]) <> '-') AND stime IS NULL) OR ((parts[30] IS NOT NULL AND trim(parts[30]) <> '' AND trim(parts[30]) <> '-') AND ltime IS NULL) OR ((parts[31] IS NOT NULL AND trim(parts[31]) <> '' AND trim(parts[31]) <> '-') AND sintpkt IS NULL) OR ((parts[32] IS NOT NULL AND trim(parts[32]) <> '' AND trim(parts[32]) <> '-') AND dintpkt IS NULL) OR ((parts[33] IS NOT NULL AND trim(parts[33]) <> '' AND trim(parts[33]) <> '-') AND tcprtt IS NULL) OR ((parts[34] IS NOT NULL AND trim(parts[34]) <> '' AND trim(parts[34]) <> '-') AND synack IS NULL) OR ((parts[35] IS NOT NULL AND trim(parts[35]) <> '' AND trim(parts[35]) <> '-') AND ackdat IS NULL) OR ((parts[36] IS NOT NULL AND trim(parts[36]) <> '' AND trim(parts[36]) <> '-') AND is_sm_ips_ports IS NULL) OR ((parts[37] IS NOT NULL AND trim(parts[37]) <> '' AND trim(parts[37]) <> '-') AND ct_state_ttl IS NULL) OR ((parts[38] IS NOT NULL AND trim(parts[38]) <> '' AND trim(parts[38]) <> '-') AND ct_flw_http_mthd IS NULL) OR ((parts[39] IS NOT NULL AND trim(parts[39]) <> '' AND trim(parts[39]) <> '-') AND is_ftp_login IS NULL) OR ((parts[40] IS NOT NULL AND trim(parts[40]) <> '' AND trim(parts[40]) <> '-') AND ct_ftp_cmd IS NULL) OR ((parts[41] IS NOT NULL AND trim(parts[41]) <> '' AND trim(parts[41]) <> '-') AND ct_srv_src IS NULL) OR ((parts[42] IS NOT NULL AND trim(parts[42]) <> '' AND trim(parts[42]) <> '-') AND ct_srv_dst IS NULL) OR ((parts[43] IS NOT NULL AND trim(parts[43]) <> '' AND trim(parts[43]) <> '-') AND ct_dst_ltm IS NULL) OR ((parts[44] IS NOT NULL AND trim(parts[44]) <> '' AND trim(parts[44]) <> '-') AND ct_src_ltm IS NULL) OR ((parts[45] IS NOT NULL AND trim(parts[45]) <> '' AND trim(parts[45]) <> '-') AND ct_src_dport_ltm IS NULL) OR ((parts[46] IS NOT NULL AND trim(parts[46]) <> '' AND trim(parts[46]) <> '-') AND ct_dst_sport_ltm IS NULL) OR ((parts[47] IS NOT NULL AND trim(parts[47]) <> '' AND trim(parts[47]) <> '-') AND ct_dst_src_ltm IS NULL) OR ((parts[49] IS NOT NULL AND trim(parts[49]) <> '' AND trim(parts[49]) <> '-') AND label IS NULL) THEN 'bad_number' ELSE 'ok' END AS outcome
  FROM t
)
SELECT shard, line_no, srcip, sport, dstip, dsport, proto, state, dur, sbytes, dbytes, sttl, dttl, sloss, dloss, service, sload, dload, spkts, dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit, djit, stime, ltime, sintpkt, dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, is_ftp_login, ct_ftp_cmd, ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm, attack_cat, label FROM o WHERE outcome = 'ok'
