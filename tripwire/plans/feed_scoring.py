"""Batch scoring of the landed feed in arrival order, equal to the streaming scorer's result.

The streaming scorer's answer does not depend on micro-batch boundaries, so
the same result can be computed in one batch pass: each accepted message's
previous row is the same user's accepted message that arrived last before it,
ordered by (broker time, partition, offset). This serves reconciliations that
need "what a rerun of the stream would say" without running the stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import history, rules
from tripwire.sources.tables import read_alert_store
from tripwire.streaming.schemas import STREAM_SCORED_COLUMNS

ARRIVAL_ORDER = ["arrival_us", "partition", "offset"]


def arrival_scored(spark: SparkSession, data_dir: str, hot_rows: int = history.DEFAULT_HOT_ROWS) -> DataFrame:
    """Accepted feed rows scored against the user's previously arrived accepted row."""
    from tripwire.plans.feed import accepted_rows

    acc = accepted_rows(spark, data_dir).withColumn("arrival_us", F.unix_micros(F.col("broker_time")))
    hist = history.with_previous(acc, order=ARRIVAL_ORDER, hot_rows=hot_rows)
    return rules.score(hist)


def stream_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming scorer's output computed as one batch job."""
    return arrival_scored(spark, data_dir).select(*STREAM_SCORED_COLUMNS)


def alert_store_stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts whose reason differs from a fresh scoring of the feed (including VALID now)."""
    stored = read_alert_store(spark, data_dir).select("key", F.col("fraud_reason").alias("stored_reason"))
    stored_ids = stored.filter(F.col("key").startswith("fraud:")).select(
        F.substring(F.col("key"), 7, 1 << 30).alias("transaction_id")
    )
    # Only transactions the store knows can be stale: reduce the fresh rows
    # to those ids before grouping them by id.
    fresh = arrival_scored(spark, data_dir).join(stored_ids, "transaction_id", "left_semi")
    last = fresh.groupBy("transaction_id").agg(
        F.max_by(F.struct("fraud_reason", "is_fraudulent"), F.struct(*ARRIVAL_ORDER)).alias("_r")
    ).select(
        F.concat(F.lit("fraud:"), F.col("transaction_id")).alias("key"),
        F.col("_r.fraud_reason").alias("fresh_reason"),
        F.col("_r.is_fraudulent").alias("fresh_is_fraudulent"),
    )
    return (
        stored.join(last, "key")
        .filter(F.col("stored_reason") != F.col("fresh_reason"))
        .select("key", "stored_reason", "fresh_reason", "fresh_is_fraudulent")
    )
