"""Readers for the landed tables. Paths come from the caller."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.schemas import ENVELOPE, STATE_COLUMNS, TRANSACTION, USER_STATE


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer splits than the cluster has cores.

    Decoding JSON is CPU-bound; a feed landed as a few large files would
    otherwise be decoded by a few tasks. A landed feed of many files already
    has enough splits, and then this adds nothing to the plan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_envelopes(spark: SparkSession, data_dir: str, for_decoding: bool = True) -> DataFrame:
    """The broker envelopes landed from the topic, in envelope column order.

    With ``for_decoding`` the scan is spread over the cluster's cores (see
    :func:`spread`); jobs that only move envelopes read them as they lie.
    """
    df = read_table(spark, data_dir, "payment_events")
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])
    return spread(df) if for_decoding else df


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows landed as batch files (not validated)."""
    df = read_table(spark, data_dir, "card_txns")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTION.fields])


def read_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "user_state")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in USER_STATE.fields])


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], USER_STATE).select(*STATE_COLUMNS)


def read_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_store").select(
        "key", "user_id_str", "fraud_reason", "timestamp", "processing_time"
    )


def read_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_outcomes").select(
        "transaction_id", "user_id", "outcome", "is_fraud", "decided_at"
    )
