"""Schemas, field order and the fixed texts of the transaction contract."""

from pyspark.sql import types as T

# The eight transaction fields, in contract order.
TXN_FIELDS = [
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "timestamp_ms",
    "merchant_id",
    "latitude",
    "longitude",
]

TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Kind of each payload field: text, integer or double.
FIELD_KINDS = {
    "transaction_id": "text",
    "user_id": "integer",
    "amount": "double",
    "currency": "text",
    "timestamp_ms": "integer",
    "merchant_id": "text",
    "latitude": "double",
    "longitude": "double",
}

REQUIRED_FIELDS = ["user_id", "amount", "merchant_id", "latitude", "longitude"]

# Broker envelope, as the Kafka source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

USER_STATE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("last_lat", T.DoubleType()),
        T.StructField("last_lon", T.DoubleType()),
        T.StructField("last_ts_ms", T.LongType()),
        T.StructField("recent_txn_count", T.LongType()),
    ]
)
STATE_COLUMNS = [f.name for f in USER_STATE.fields]

SCORED_COLUMNS = TXN_FIELDS + ["is_fraudulent", "fraud_reason"]

# The job's eleven-column enriched record.
ENRICHED_COLUMNS = [
    "transaction_id",
    "user_id",
    "amount",
    "timestamp_ms",
    "latitude",
    "longitude",
    "is_fraudulent",
    "fraud_reason",
    "processing_time_ms",
    "timestamp",
    "processing_time",
]

ALERT_COLUMNS = ["key", "user_id_str", "fraud_reason", "timestamp", "processing_time"]

# Validation messages of the transaction contract.
AMOUNT_MESSAGE = "Transaction amount must be positive"
LATITUDE_MESSAGE = "Latitude must be between -90 and 90"
LONGITUDE_MESSAGE = "Longitude must be between -180 and 180"
CORRUPT_MESSAGE = "corrupt payload"

# Rule outcomes.
VALID = "VALID"
HIGH_AMOUNT_REASON = "HIGH_AMOUNT_THRESHOLD"
SPEED_REASON_PREFIX = "IMPOSSIBLE_SPEED_("

# Defaults of the rules.
MAX_SPEED_KMH = 1200.0
HIGH_AMOUNT_LIMIT = 2000.0
GUARD_MS = 360  # gaps under 0.0001 h are treated as instantaneous
EARTH_RADIUS_KM = 6371.0088  # mean Earth radius (GRS 80)
STATE_TTL_MS = 21_600_000  # 360 idle minutes
DEFAULT_CURRENCY = "USD"
DEFAULT_TOPIC = "card.txn.v1"
CLEAN_TOPIC = "card.txn.clean"

# Order of rows that share a transaction id.
CONTENT_ORDER = ["timestamp_ms", "transaction_id", "amount", "latitude", "longitude", "merchant_id", "currency"]
# Per-user order of transactions for batch scoring: rows that came without an id are last of their time.
ID_GENERATED = "id_generated"
ORDER_COLUMNS = ["timestamp_ms", ID_GENERATED, *CONTENT_ORDER[1:]]
# Arrival order of envelopes on the feed.
ARRIVAL_COLUMNS = ["timestamp", "partition", "offset"]
