"""Column names shared by every flow job."""

from __future__ import annotations

# The 40 model features, in vector order: the capture fields from proto to ct_dst_src_ltm
# in manifest order, without service, stime and ltime.
MODEL_FEATURES: tuple[str, ...] = (
    "proto", "state", "dur", "sbytes", "dbytes", "sttl", "dttl",
    "sloss", "dloss", "sload", "dload", "spkts", "dpkts",
    "swin", "dwin", "stcpb", "dtcpb", "smeansz", "dmeansz",
    "trans_depth", "res_bdy_len", "sjit", "djit",
    "sintpkt", "dintpkt", "tcprtt", "synack", "ackdat",
    "is_sm_ips_ports", "ct_state_ttl", "ct_flw_http_mthd",
    "is_ftp_login", "ct_ftp_cmd", "ct_srv_src", "ct_srv_dst",
    "ct_dst_ltm", "ct_src_ltm", "ct_src_dport_ltm",
    "ct_dst_sport_ltm", "ct_dst_src_ltm",
)

# Nominal model features: text that is indexed rather than cast.
CATEGORICAL_FEATURES: tuple[str, ...] = ("proto", "state")

# The 38 numeric model features, in vector order.
NUMERIC_FEATURES: tuple[str, ...] = tuple(
    c for c in MODEL_FEATURES if c not in CATEGORICAL_FEATURES
)

# Columns a flow document carries besides its capture fields.
FLOW_ID = "flow_id"
LOADED_AT = "loaded_at"
LABEL = "label"

# Columns of a stored prediction document.
VERDICT_COLUMNS: tuple[str, ...] = (
    "verdict_id", "run_id", "flow_id", "scored_at",
    "prediction", "Label", "probability", "rawPrediction",
)

# The split every job uses: seed and held-out share.
SPLIT_SEED = 12345
TEST_FRACTION = 0.2

# Forest defaults of the jobs: tree count, depth, features kept after ranking, decimals.
NUM_TREES = 100
MAX_DEPTH = 5
TOP_K = 20
ROUND_DECIMALS = 3


def capture_fields(columns: list[str] | tuple[str, ...]) -> list[str]:
    """The content columns of a flow table: everything but the document id and load time."""
    return [c for c in columns if c not in (FLOW_ID, LOADED_AT)]
