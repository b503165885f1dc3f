"""The stateful streaming scorer and the queries built on it."""

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tripwire.functions.time import event_time
from tripwire.operators import contract, rules
from tripwire.schemas import STATE_TTL_MS, USER_STATE
from tripwire.sinks.keyed import write_keyed_batch
from tripwire.sources.envelope_stream import DEFAULT_MAX_ROWS, envelope_stream, land_envelopes
from tripwire.sources.tables import read_envelopes
from tripwire.streaming.schemas import (
    GROUP_STREAM_STATE,
    HISTORY_OUTPUT,
    STATE_INPUT_COLUMNS,
    STATE_INPUT_FIELDS,
    STREAM_SCORED_COLUMNS,
)
from tripwire.streaming.progress import tracked_batches
from tripwire.streaming.state_store import partitions_for_batches, prefer_rocksdb_state
from tripwire.streaming.user_history import SAVED_STATE, make_state_function
from tripwire.workspace import new_run_dir

# A state expires once nothing has arrived for the ttl plus this allowance for
# late delivery, whatever the times of the swipes. Its row can then be removed.
LATENESS_ALLOWANCE_MS = 48 * 3_600_000
# How far the broker's clock may go back within a partition.
CLOCK_STEP = "10 minutes"
# Groups that users are dealt into, each with one state row, which a micro-batch with
# any of its users writes again. A checkpoint can't be read with another number.
USER_GROUPS = 32


def accepted_stream(envelopes: DataFrame) -> DataFrame:
    """Decode, default and validate a stream of envelopes; keep accepted rows with arrival time."""
    return contract.accepted_feed(envelopes).withColumn("arrival_us", F.unix_micros(F.col("broker_time")))


def accepted_by_partition(envelopes: DataFrame, partitions: list[int]) -> DataFrame:
    """:func:`accepted_stream` with a watermark that follows the slowest of the topic's partitions.

    Each partition is a stream with a watermark of its own, and Spark takes the
    least of them. One that is read days behind the others so loses no row, and
    while one has delivered nothing, no state is removed.
    """
    spark = envelopes.sparkSession
    if spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy") != "min":
        raise ValueError("the slowest partition sets the time only under the watermark policy 'min'")
    streams = (accepted_stream(envelopes.filter(F.col("partition") == p)).withWatermark("broker_time", CLOCK_STEP) for p in partitions)
    return reduce(DataFrame.unionByName, streams)


def saved_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A stored state table as the first rows of a stream, one for each user with a complete last point.

    The stream reads the whole folder in its first micro-batch and never
    again, so the states are put into the state store once. ``offset`` carries
    the saved count.
    """
    saved = spark.readStream.schema(USER_STATE).parquet(folder).dropna(subset=["last_lat", "last_lon", "last_ts_ms"])
    values = {
        "partition": F.lit(SAVED_STATE),
        "offset": F.coalesce("recent_txn_count", F.lit(0)),
        "arrival_us": F.lit(0),
        "timestamp_ms": F.col("last_ts_ms"),
        "latitude": F.col("last_lat"),
        "longitude": F.col("last_lon"),
        "user_id": F.col("user_id"),
    }
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STATE_INPUT_FIELDS]
    return saved.select(*columns, event_time("last_ts_ms").alias("broker_time"))


def score_stream(accepted: DataFrame, policy: str = "flag", ttl_ms=None, saved_states: DataFrame = None, report_removed: bool = False) -> DataFrame:
    """Attach per-user history from the state store, then apply the Column rules.

    Without a ttl there is no timer: the state holds one small record per card
    holder. With a ttl, ``accepted`` has a watermark on ``broker_time``, which drives event-time
    timers that remove idle users' records. Where partitions of a topic are read at different
    speeds, it comes from :func:`accepted_by_partition`. With ``report_removed`` there are also rows
    that stand for no message, but say in ``states_removed`` how many were removed. Spark drops rows behind the watermark;
    :func:`drain` fails if that happened. ``saved_states`` (see
    :func:`saved_state_stream`) gives users the history of an earlier run.
    """
    prefer_rocksdb_state(accepted.sparkSession)
    accepted = accepted.select(*STATE_INPUT_COLUMNS, "broker_time")
    if saved_states is not None:
        accepted = accepted.unionByName(saved_states)
    timeout = GroupStateTimeout.NoTimeout
    retention = None
    if ttl_ms is not None:
        timeout = GroupStateTimeout.EventTimeTimeout
        retention = int(ttl_ms) + LATENESS_ALLOWANCE_MS
    grouped = accepted.withColumn("user_group", F.pmod(F.hash("user_id"), F.lit(USER_GROUPS)))
    history = grouped.groupBy("user_group").applyInPandasWithState(
        make_state_function(policy, ttl_ms, retention),
        outputStructType=HISTORY_OUTPUT,
        stateStructType=GROUP_STREAM_STATE,
        outputMode="append",
        timeoutConf=timeout,
    )
    if not report_removed:
        history = history.filter(F.col("states_removed").isNull()).drop("states_removed")
    return rules.score(history)


def run_to_completion(query) -> None:
    """Wait for an availableNow query to drain, however long it takes; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def drain(spark: SparkSession, writer, path: str = None, late_rows: str = "fail", max_rows_per_trigger: int = DEFAULT_MAX_ROWS):
    """Start a writer and wait until it has read everything there is; returns its (batch_id, input_rows, state_rows_removed).

    Rows that any of its micro-batches dropped behind the watermark are a
    failure, or with ``late_rows="log"`` a warning.
    """
    with tracked_batches(spark) as progress:
        with partitions_for_batches(spark, max_rows_per_trigger):
            query = writer.trigger(availableNow=True).start(path)
        run_to_completion(query)
        batches, dropped = progress.batches(query.id), progress.dropped_rows(query.id)
    if dropped:
        message = f"streaming query {query.name or query.id} dropped {dropped} rows behind its watermark"
        if late_rows == "fail":
            raise RuntimeError(message)
        logging.getLogger(__name__).warning(message)
    return batches


def _landed(spark: SparkSession, data_dir: str, run: str, max_rows_per_trigger: int) -> str:
    folder = os.path.join(run, "landing")
    land_envelopes(spark, read_envelopes(spark, data_dir, for_decoding=False), folder, max_rows_per_trigger)
    return folder


def _drain_scored(
    spark: SparkSession,
    data_dir: str,
    name: str,
    ttl_ms=None,
    max_rows_per_trigger=DEFAULT_MAX_ROWS,
    run_dir=None,
):
    run = run_dir or new_run_dir(spark, name)
    landing = _landed(spark, data_dir, run, max_rows_per_trigger)
    feed = envelope_stream(spark, landing, max_rows_per_trigger)
    accepted = accepted_stream(feed)
    if ttl_ms is not None:  # landed files come in order of arrival over all partitions, so one watermark serves them
        accepted = accepted.withWatermark("broker_time", CLOCK_STEP)
    scored = score_stream(accepted, ttl_ms=ttl_ms, report_removed=ttl_ms is not None)
    out = os.path.join(run, "scored")

    def start_of(rows: DataFrame):
        return rows.writeStream.option("checkpointLocation", os.path.join(run, "checkpoint")).queryName(f"{name}-{os.path.basename(run)}")

    if ttl_ms is None:
        batches = drain(spark, start_of(scored.select(*STREAM_SCORED_COLUMNS)).format("parquet"), out, max_rows_per_trigger=max_rows_per_trigger)
        return spark.read.parquet(out), batches
    scored = scored.select(*STREAM_SCORED_COLUMNS, "states_removed")
    writer = start_of(scored).foreachBatch(lambda batch, batch_id: write_keyed_batch(batch, out, batch_id))
    batches = drain(spark, writer, max_rows_per_trigger=max_rows_per_trigger)
    written = spark.read.schema(scored.withColumn("batch_id", F.lit(0).cast("bigint")).schema).parquet(out)
    removed = written.groupBy("batch_id").agg(F.sum("states_removed")).collect()
    removed = {batch_id: states or 0 for batch_id, states in removed}
    batches = [(batch_id, input_rows, removed.get(batch_id, 0)) for batch_id, input_rows, _ in batches]
    return written.filter("states_removed is null").select(*STREAM_SCORED_COLUMNS), batches


def stream_score(spark: SparkSession, data_dir: str, max_rows_per_trigger: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Score the feed as a stream, each accepted message against its user's last accepted one."""
    return _drain_scored(spark, data_dir, "stream_score", max_rows_per_trigger=max_rows_per_trigger)[0]


def stream_state_expiry(
    spark: SparkSession, data_dir: str, state_ttl_ms: int = STATE_TTL_MS, max_rows_per_trigger=DEFAULT_MAX_ROWS
) -> DataFrame:
    """Streaming scorer whose user state expires after ``state_ttl_ms`` of event time.

    The number of users whose state each micro-batch removed (every batch
    included) is written to ``<run>/state_removed``.
    """
    run = new_run_dir(spark, "stream_state_expiry")
    df, batches = _drain_scored(
        spark, data_dir, "stream_state_expiry", ttl_ms=state_ttl_ms, max_rows_per_trigger=max_rows_per_trigger,
        run_dir=run,
    )
    removed = [(batch_id, removed_rows) for batch_id, _, removed_rows in batches]
    spark.createDataFrame(removed, "batch_id long, state_rows_removed long").write.mode("overwrite").parquet(
        os.path.join(run, "state_removed")
    )
    return df


def stream_late_events(
    spark: SparkSession, data_dir: str, late_policy: str = "skip", max_rows_per_trigger=DEFAULT_MAX_ROWS
) -> DataFrame:
    """Streaming scorer where a message older than the user's state is late (policy ``skip``).

    Each micro-batch writes its scored rows under ``<run>/scored/batch_id=<n>``
    (a replay overwrites its own partition) and the number of late rows
    under ``<run>/late_counts/batch_id=<n>``.
    """
    from tripwire.sinks.lake import write_partitioned

    run = new_run_dir(spark, "stream_late_events")
    landing = _landed(spark, data_dir, run, max_rows_per_trigger)
    scored = score_stream(
        accepted_stream(envelope_stream(spark, landing, max_rows_per_trigger)), late_policy
    ).select(*STREAM_SCORED_COLUMNS, "is_late")
    rows_dir, counts_dir = os.path.join(run, "scored"), os.path.join(run, "late_counts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            tagged = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            write_partitioned(tagged, rows_dir, ("batch_id",))
            late = tagged.groupBy("batch_id").agg(
                F.count(F.when(F.col("is_late"), 1)).alias("late_rows"), F.count(F.lit(1)).alias("rows")
            )
            write_partitioned(late, counts_dir, ("batch_id",))
        finally:
            batch.unpersist()

    writer = (
        scored.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(run, "checkpoint"))
        .trigger(availableNow=True)
    )
    with partitions_for_batches(spark, max_rows_per_trigger):
        query = writer.start()
    run_to_completion(query)
    return spark.read.parquet(rows_dir).select(*STREAM_SCORED_COLUMNS, "is_late")


def stream_rate_limit(spark: SparkSession, data_dir: str, max_rows_per_trigger: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """The streaming scorer under a cap on rows per micro-batch; results do not depend on the cap.

    Input rows per micro-batch are written to ``<run>/batch_rows``.
    """
    run = new_run_dir(spark, "stream_rate_limit")
    df, batches = _drain_scored(
        spark, data_dir, "stream_rate_limit", max_rows_per_trigger=max_rows_per_trigger, run_dir=run
    )
    rows = [(batch_id, input_rows) for batch_id, input_rows, _ in batches]
    spark.createDataFrame(rows, "batch_id long, input_rows long").write.mode("overwrite").parquet(
        os.path.join(run, "batch_rows")
    )
    return df


def read_event_stream(spark: SparkSession, data_dir: str, max_rows_per_trigger: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Everything the envelope stream delivers once drained, unchanged, from a fresh checkpoint."""
    run = new_run_dir(spark, "read_event_stream")
    landing = _landed(spark, data_dir, run, max_rows_per_trigger)
    out = os.path.join(run, "envelopes")
    query = (
        envelope_stream(spark, landing, max_rows_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(run, "checkpoint"))
        .trigger(availableNow=True)
        .start(out)
    )
    run_to_completion(query)
    return spark.read.parquet(out)
