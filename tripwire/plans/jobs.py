"""Writing jobs: the producer, the batch backfill and the lake writer.

They validate before anything is published or scored, send rejected rows to
a quarantine with their violations, and write outputs idempotently: a rerun
over the same input replaces what the previous run wrote.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import MS_PER_DAY, epoch_day
from tripwire.operators import history, rules
from tripwire.operators.contract import validate_landed
from tripwire.operators.outputs import alert_records, enrich, lake_rows
from tripwire.operators.publish import keyed_messages, publish
from tripwire.plans.scoring import score_transactions
from tripwire.schemas import ALERT_COLUMNS, CONTENT_ORDER, DEFAULT_TOPIC, SCORED_COLUMNS, TXN_FIELDS
from tripwire.sinks.keyed import read_keyed, write_keyed_batch
from tripwire.sinks.lake import read_lake, write_lake_batch, write_partitioned, write_table
from tripwire.sources.tables import read_transactions
from tripwire.workspace import new_run_dir, run_clock


def publish_transactions(
    spark: SparkSession, data_dir: str, topic=DEFAULT_TOPIC, now_ms=None, out_dir=None, kafka_options=None
) -> DataFrame:
    """Producer: fill defaults, validate, quarantine rejects, publish accepted rows keyed by user.

    Messages go to Kafka when ``kafka_options`` (bootstrap servers and so on)
    is given, otherwise to an envelope-shaped Parquet folder. Returns the
    published messages (key, value, topic).
    """
    raw = read_transactions(spark, data_dir)
    checked = validate_landed(raw, run_clock(spark, now_ms, raw))
    out = out_dir or new_run_dir(spark, "publish")
    write_table(checked.filter(~F.col("accepted")).select(*TXN_FIELDS, "violations"), os.path.join(out, "quarantine"))
    messages = keyed_messages(checked.filter("accepted"), topic)
    return publish(spark, messages, os.path.join(out, "messages"), kafka_options)


def latest_flag_per_transaction(scored: DataFrame, order=CONTENT_ORDER) -> DataFrame:
    """One row per flagged transaction id: its last flagged row in ``order``."""
    flagged = scored.filter(F.col("is_fraudulent"))
    cols = [c for c in flagged.columns if c != "transaction_id"]
    return (
        flagged.groupBy("transaction_id")
        .agg(F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("_r"))
        .select("transaction_id", "_r.*")
    )


def batch_score_backfill(spark: SparkSession, data_dir: str, now_ms=None, out_dir=None) -> DataFrame:
    """Validate landed transactions, score the valid ones, write the lake and the alert table.

    Rejected rows go to ``<out>/quarantine`` with their violations. The lake
    (``<out>/lake``) is partitioned by event_date and written with dynamic
    partition overwrite; the alert table (``<out>/alerts``) is a keyed table
    holding one alert per flagged transaction id. Rerunning into the same
    folder replaces both. Returns the lake read back.
    """
    raw = read_transactions(spark, data_dir)
    now = run_clock(spark, now_ms, raw)
    out = out_dir or new_run_dir(spark, "backfill")
    checked = validate_landed(raw, now)
    write_table(checked.filter(~F.col("accepted")).select(*TXN_FIELDS, "violations"), os.path.join(out, "quarantine"))
    scored = rules.score(history.with_previous(checked.filter("accepted").drop("accepted", "violations")))
    write_partitioned(lake_rows(scored), os.path.join(out, "lake"))
    # The lake is the scored record of the run; alerts are derived from it
    # rather than from a second scoring pass.
    lake = read_lake(spark, os.path.join(out, "lake")).select(*SCORED_COLUMNS)
    alerts = alert_records(
        latest_flag_per_transaction(lake).withColumn("processing_time_ms", F.lit((now // 1000) * 1000))
    )
    write_keyed_batch(alerts, os.path.join(out, "alerts"), 0)
    return read_lake(spark, os.path.join(out, "lake")).select(
        *SCORED_COLUMNS, "event_time", "event_date"
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    from tripwire.streaming.schemas import ALERT

    return read_keyed(spark, path, "key", ALERT).select(*ALERT_COLUMNS)


def lake_write(spark: SparkSession, data_dir: str, now_ms=None, out_dir=None, replay_day=None) -> DataFrame:
    """Write the enriched rows as one batch per UTC day, replay one batch, read the lake back.

    Batch ids are the epoch day numbers. All batches go out in one
    distributed write; then the batch of ``replay_day`` (default the first
    day) is written again, as a replayed micro-batch would be. Its partitions
    are replaced, so the folder still holds every row once.
    """
    raw = read_transactions(spark, data_dir)
    now = run_clock(spark, now_ms, raw)
    path = os.path.join(out_dir or new_run_dir(spark, "lake_write"), "lake")
    enriched = enrich(score_transactions(spark, data_dir, now), now)
    batches = enriched.withColumns(
        {
            "event_date": epoch_day("timestamp_ms"),
            "batch_id": F.floor(F.col("timestamp_ms") / F.lit(MS_PER_DAY)).cast("bigint"),
        }
    )
    write_partitioned(batches, path, ("event_date", "batch_id"))
    if replay_day is None:
        replay_day = batches.agg(F.min("batch_id")).first()[0]
    if replay_day is not None:
        replay = batches.filter(F.col("batch_id") == F.lit(int(replay_day))).drop("batch_id")
        write_lake_batch(replay, path, int(replay_day))
    return read_lake(spark, path)


def replace_range_in_lake(spark: SparkSession, lake_dir: str, rescored: DataFrame, from_ms: int, to_ms: int) -> None:
    """Replace the rows of [from_ms, to_ms) in a lake partitioned by event_date.

    The affected date partitions are rebuilt from their rows outside the range
    (staged first, since Spark cannot overwrite a folder it is reading) plus
    the re-scored rows, then swapped in with dynamic partition overwrite.
    """
    first_day = F.date_from_unix_date(F.lit(int(from_ms // MS_PER_DAY)))
    last_day = F.date_from_unix_date(F.lit(int((to_ms - 1) // MS_PER_DAY)))
    lake = read_lake(spark, lake_dir)
    in_days = F.col("event_date").between(first_day, last_day)
    in_range = (F.col("timestamp_ms") >= F.lit(int(from_ms))) & (F.col("timestamp_ms") < F.lit(int(to_ms)))
    keep = lake.filter(in_days & ~in_range)
    stage = new_run_dir(spark, "lake_stage")
    write_table(keep, stage)
    rebuilt = spark.read.parquet(stage).unionByName(lake_rows(rescored).select(*keep.columns))
    write_partitioned(rebuilt, lake_dir)
