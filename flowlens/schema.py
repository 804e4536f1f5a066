"""Names, types and defaults shared by every flowlens job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 model features in model order: (name on the wire and in CSV headers, column name).
FEATURES: list[tuple[str, str]] = [
    ("Bwd Pkt Len Min", "bwd_pkt_len_min"),
    ("Subflow Fwd Byts", "subflow_fwd_byts"),
    ("TotLen Fwd Pkts", "totlen_fwd_pkts"),
    ("Fwd Pkt Len Mean", "fwd_pkt_len_mean"),
    ("Bwd Pkt Len Std", "bwd_pkt_len_std"),
    ("Flow IAT Mean", "flow_iat_mean"),
    ("Fwd IAT Min", "fwd_iat_min"),
    ("Flow Duration", "flow_duration"),
    ("Flow IAT Std", "flow_iat_std"),
    ("Active Min", "active_min"),
    ("Active Mean", "active_mean"),
    ("Bwd IAT Mean", "bwd_iat_mean"),
    ("Fwd IAT Mean", "fwd_iat_mean"),
    ("Init Fwd Win Byts", "init_fwd_win_byts"),
    ("Fwd PSH Flags", "fwd_psh_flags"),
    ("SYN Flag Cnt", "syn_flag_cnt"),
    ("Fwd Pkts/s", "fwd_pkts_per_s"),
    ("Init Bwd Win Byts", "init_bwd_win_byts"),
    ("Bwd Pkts/s", "bwd_pkts_per_s"),
    ("PSH Flag Cnt", "psh_flag_cnt"),
    ("Pkt Size Avg", "pkt_size_avg"),
]

FEATURE_WIRE_NAMES: list[str] = [wire for wire, _ in FEATURES]
FEATURE_COLUMNS: list[str] = [column for _, column in FEATURES]

# The four text fields every flow message carries: (wire name, column name),
# in the order a message lists them after the features.
TEXT_FIELDS: list[tuple[str, str]] = [
    ("Label", "label"),
    ("Source", "source"),
    ("Destination", "destination"),
    ("Timestamp", "ts_text"),
]

# Columns a replay CSV header must name before any of its lines is sent.
REQUIRED_REPLAY_COLUMNS: list[str] = FEATURE_WIRE_NAMES + [wire for wire, _ in TEXT_FIELDS]

# How flow timestamps are written on the wire; they are read as UTC.
EVENT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Key of the stored-predictions table: one stored row per flow key.
STORE_KEY: list[str] = ["ts_text", "source", "destination"]

# Identity of one message on the flow topic.
MESSAGE_KEY: list[str] = ["msg_partition", "msg_offset"]

# Defaults taken from the monitoring setup.
TOP_K = 6                    # classes tracked by the accuracy report
HOT_THRESHOLD = 300.0        # flows per second above which a server is overloaded
RATE_WINDOW_SECONDS = 1      # length of a rate window
SERVER_COUNT = 13            # servers a complete window must cover
REPLAY_CAP = 10_000_000      # data lines one replay run sends
INTAKE_PER_PARTITION = 5_000  # records per topic partition per one-second trigger
NUM_TREES = 100
MAX_DEPTH = 5
MAX_BINS = 32
FOREST_SEED = 123
TEST_FRACTION = 0.25
BENIGN_CLASS_ID = 0
BENIGN_LABEL = "Benign"

# Wide snapshot tables keep one rate column per roster slot, a to m.
SLOT_COLUMNS: list[str] = list("abcdefghijklm")

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
