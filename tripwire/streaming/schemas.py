"""Schemas of the streaming operators' inputs, state and outputs."""

from pyspark.sql import types as T

ALERT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("user_id_str", T.StringType()),
        T.StructField("fraud_reason", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("processing_time", T.StringType()),
    ]
)

# Accepted feed rows as the per-user state function sees them.
STATE_INPUT_FIELDS = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_us", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
]
STATE_INPUT_COLUMNS = [f.name for f in STATE_INPUT_FIELDS]

HISTORY_OUTPUT = T.StructType(
    STATE_INPUT_FIELDS
    + [
        T.StructField("last_lat", T.DoubleType()),
        T.StructField("last_lon", T.DoubleType()),
        T.StructField("last_ts_ms", T.LongType()),
        T.StructField("time_diff_ms", T.LongType()),
        T.StructField("recent_txn_count", T.LongType()),
        T.StructField("is_late", T.BooleanType()),
        T.StructField("states_removed", T.LongType()),
    ]
)

# The records of a group of users, see tripwire.streaming.user_history.
GROUP_STREAM_STATE = T.StructType([T.StructField("users", T.BinaryType())])

STREAM_SCORED_COLUMNS = [
    "partition",
    "offset",
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "timestamp_ms",
    "merchant_id",
    "latitude",
    "longitude",
    "is_fraudulent",
    "fraud_reason",
    "recent_txn_count",
]
