WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY ltime, flow_id) AS place FROM flow_records WHERE ltime IS NOT NULL
)
SELECT flow_id,
    CAST(count(*) OVER (PARTITION BY service, srcip ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_srv_src,
    CAST(count(*) OVER (PARTITION BY service, dstip ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_srv_dst,
    CAST(count(*) OVER (PARTITION BY dstip ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_dst_ltm,
    CAST(count(*) OVER (PARTITION BY srcip ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_src_ltm,
    CAST(count(*) OVER (PARTITION BY srcip, dsport ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_src_dport_ltm,
    CAST(count(*) OVER (PARTITION BY dstip, sport ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_dst_sport_ltm,
    CAST(count(*) OVER (PARTITION BY srcip, dstip ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_dst_src_ltm
FROM placed
