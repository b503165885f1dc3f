"""State store choice and partitions of the stateful streaming jobs.

Per-user history, remembered transaction ids and open windows grow with the
number of card holders and the message rate. Spark's default state store
keeps every state row on the executor heap and snapshots it whole; RocksDB
keeps state off-heap on local disk and, with changelog checkpointing, writes
only each micro-batch's changes to the checkpoint. A session that already
names a provider keeps its choice, and a restarted query keeps the provider
recorded in its checkpoint.

Every micro-batch loads and commits each partition of the state, and the sinks
write a file for each. ``spark.sql.shuffle.partitions`` is meant for whole tables;
a micro-batch has few rows, so its queries start with fewer partitions.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripwire.sources.envelope_stream import files_per_trigger

PARTITIONS_CONF = "spark.sql.shuffle.partitions"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store with changelog checkpoints unless the session chose a provider."""
    if spark.conf.get(PROVIDER_CONF, None) is not None:
        return
    spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    if spark.conf.get(CHANGELOG_CONF, None) is None:
        spark.conf.set(CHANGELOG_CONF, "true")


@contextmanager
def partitions_for_batches(spark: SparkSession, max_rows_per_trigger: int) -> Iterator[None]:
    """Streaming queries started within this have as many shuffle partitions as a micro-batch has files, or the session's number if that is less.

    A query copies the session's settings when it starts, and keeps the number
    in its checkpoint. The session itself gets its own number back.
    """
    before = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, str(min(int(before), files_per_trigger(spark, max_rows_per_trigger))))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_CONF, before)
