"""Output shaping: the enriched record, keyed alerts and the fraud/valid routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.text import millis_text
from tripwire.functions.time import epoch_day, event_time, processing_time_ms
from tripwire.schemas import ALERT_COLUMNS, ENRICHED_COLUMNS, SCORED_COLUMNS


def enrich(scored: DataFrame, now_ms: int) -> DataFrame:
    """The job's eleven-column record: event time and one processing time for all rows."""
    ms = processing_time_ms(now_ms)
    return scored.select(
        "transaction_id",
        "user_id",
        "amount",
        "timestamp_ms",
        "latitude",
        "longitude",
        "is_fraudulent",
        "fraud_reason",
        ms.alias("processing_time_ms"),
        event_time("timestamp_ms").alias("timestamp"),
        event_time(ms).alias("processing_time"),
    ).select(*ENRICHED_COLUMNS)


def lake_rows(scored: DataFrame) -> DataFrame:
    """Scored rows with event time and event date, the shape of the lake."""
    return scored.select(
        *SCORED_COLUMNS,
        event_time("timestamp_ms").alias("event_time"),
        epoch_day("timestamp_ms").alias("event_date"),
    )


def alert_records(flagged: DataFrame, processing_ms="processing_time_ms") -> DataFrame:
    """All-text alert records keyed ``fraud:<transaction_id>``."""
    return flagged.select(
        F.concat(F.lit("fraud:"), F.col("transaction_id")).alias("key"),
        F.col("user_id").cast("string").alias("user_id_str"),
        "fraud_reason",
        millis_text("timestamp_ms").alias("timestamp"),
        millis_text(processing_ms).alias("processing_time"),
    ).select(*ALERT_COLUMNS)
