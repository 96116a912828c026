"""Building small flow tables in tests, with every column of the stored schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

FLOW_SCHEMA = (
    "flow_id bigint, srcip string, sport string, dstip string, dsport string, proto string, "
    "state string, dur double, sbytes bigint, dbytes bigint, sttl int, dttl int, sloss bigint, "
    "dloss bigint, service string, sload double, dload double, spkts bigint, dpkts bigint, "
    "swin int, dwin int, stcpb bigint, dtcpb bigint, smeansz int, dmeansz int, trans_depth int, "
    "res_bdy_len bigint, sjit double, djit double, stime bigint, ltime bigint, sintpkt double, "
    "dintpkt double, tcprtt double, synack double, ackdat double, is_sm_ips_ports int, "
    "ct_state_ttl int, ct_flw_http_mthd string, is_ftp_login string, ct_ftp_cmd string, "
    "ct_srv_src int, ct_srv_dst int, ct_dst_ltm int, ct_src_ltm int, ct_src_dport_ltm int, "
    "ct_dst_sport_ltm int, ct_dst_src_ltm int, attack_cat string, label bigint, loaded_at timestamp"
)

COLUMNS = [part.strip().split(" ")[0] for part in FLOW_SCHEMA.split(",")]

BASE_TIME = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def flow(flow_id: int, **values) -> dict:
    """One made-up flow: neutral defaults, overridden by ``values``."""
    row = {c: None for c in COLUMNS}
    row.update(
        flow_id=flow_id, srcip="10.0.0.1", sport="1000", dstip="10.0.0.2", dsport="80",
        proto="tcp", state="FIN", dur=1.0, sbytes=100, dbytes=200, sttl=31, dttl=29,
        sloss=0, dloss=0, service="-", sload=10.0, dload=20.0, spkts=2, dpkts=2, swin=255,
        dwin=255, stcpb=1, dtcpb=2, smeansz=50, dmeansz=100, trans_depth=0, res_bdy_len=0,
        sjit=0.0, djit=0.0, stime=1772409600, ltime=1772409601, sintpkt=0.0, dintpkt=0.0,
        tcprtt=0.0, synack=0.0, ackdat=0.0, is_sm_ips_ports=0, ct_state_ttl=0,
        ct_flw_http_mthd="0", is_ftp_login="0", ct_ftp_cmd="0", ct_srv_src=1, ct_srv_dst=1,
        ct_dst_ltm=1, ct_src_ltm=1, ct_src_dport_ltm=1, ct_dst_sport_ltm=1, ct_dst_src_ltm=1,
        attack_cat=None, label=0, loaded_at=BASE_TIME + dt.timedelta(seconds=flow_id),
    )
    row.update(values)
    return row


def flows_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A flow table with the stored schema from row dictionaries."""
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], FLOW_SCHEMA)
