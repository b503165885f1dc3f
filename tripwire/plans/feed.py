"""Jobs over the landed broker feed (``payment_events``): decoding, validation and feed health."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.time import epoch_day, instant_ms
from tripwire.operators import contract, history
from tripwire.operators.publish import keyed_messages, publish
from tripwire.schemas import CLEAN_TOPIC, TXN_FIELDS
from tripwire.sinks.lake import write_table
from tripwire.sources.payloads import decode_envelopes, parsed_payload, payload_problem
from tripwire.sources.tables import read_envelopes
from tripwire.workspace import materialize, new_run_dir

FEED_COLUMNS = ["topic", "partition", "offset", "broker_time"] + TXN_FIELDS
NEW_FIELDS = ("channel", "device_id")


def validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope decoded and validated, written once as a table for jobs that read it twice or more."""
    return materialize(spark, contract.validate_feed(read_envelopes(spark, data_dir)), "validated_feed")


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed rows from the validated table (the filter reaches the Parquet scan)."""
    return validated_feed(spark, data_dir).filter("accepted").select(*FEED_COLUMNS)


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict decode of every envelope: the eight fields, broker time and position, ``is_corrupt``."""
    return decode_envelopes(read_envelopes(spark, data_dir)).select(*FEED_COLUMNS, "is_corrupt")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows with a replay-stable id, USD and the send time filled in where missing."""
    decoded = decode_envelopes(read_envelopes(spark, data_dir))
    return contract.fill_feed_defaults(decoded).select(*FEED_COLUMNS, "is_corrupt")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient coercion with defaults, listing wrong-type and missing required fields."""
    return contract.conform_feed(read_envelopes(spark, data_dir))


def check_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_amount(conform_schema(spark, data_dir))


def check_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_latitude(conform_schema(spark, data_dir))


def check_longitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_longitude(conform_schema(spark, data_dir))


def quarantine_invalid(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Every envelope as accepted or rejected with all its violations; rejects written to a quarantine."""
    checked = validated_feed(spark, data_dir)
    path = out_dir or new_run_dir(spark, "quarantine")
    write_table(checked.filter(~F.col("accepted")), path)
    return checked


def quarantine_corrupt_payloads(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Envelopes whose payload is not a readable JSON object, with the kind of damage.

    Raw key and value bytes are kept so that the messages can be replayed;
    they are written to a dead-letter folder.
    """
    env = read_envelopes(spark, data_dir).withColumn("_p", parsed_payload(F.col("value")))
    problem = payload_problem(F.col("value"), F.col("_p"))
    dead = contract.materialized_rows(
        env.select("topic", "partition", "offset", "timestamp", "key", "value", problem.alias("problem"))
    ).filter(F.col("problem").isNotNull())
    path = out_dir or new_run_dir(spark, "dead_letters")
    write_table(dead, path)
    return dead


def schema_evolution(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Decode with the newest payload schema (adds ``channel`` and ``device_id``).

    Older payloads without the new fields are still accepted with defaults.
    The accepted rows are appended to a lake in two generations: rows from
    older producers in the old eight-field shape, then newer rows with the two
    new columns. Reading the lake back with schema merging gives null for the
    new columns in the older files. Returns the lake read back.
    """
    rows = materialize(spark, contract.accepted_feed(read_envelopes(spark, data_dir), NEW_FIELDS), "decoded_feed")
    cols = ["topic", "partition", "offset"] + TXN_FIELDS
    path = out_dir or new_run_dir(spark, "evolving_lake")
    older = F.col("channel").isNull() & F.col("device_id").isNull()
    rows.filter(older).select(*cols).write.mode("overwrite").parquet(path)
    rows.filter(~older).select(*cols, *NEW_FIELDS).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*cols, *NEW_FIELDS)


def publish_keyed_json(
    spark: SparkSession, data_dir: str, topic=CLEAN_TOPIC, out_dir=None, kafka_options=None
) -> DataFrame:
    """Republish the accepted, defaulted feed rows as keyed JSON messages on a clean topic."""
    accepted = contract.accepted_feed(read_envelopes(spark, data_dir))
    path = out_dir or new_run_dir(spark, "clean_topic")
    return publish(spark, keyed_messages(accepted, topic), path, kafka_options)


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key is missing or names another user than the payload.

    The key is compared exactly with the decoded user id written as decimal
    text: no trimming, and leading zeros count.
    """
    decoded = decode_envelopes(read_envelopes(spark, data_dir), lenient=True, keep=("key",))
    key_text = F.col("key").cast("string")
    problem = F.when(F.col("key").isNull(), F.lit("null key")).when(
        F.col("user_id").isNotNull() & (key_text != F.col("user_id").cast("string")), F.lit("key differs")
    )
    return contract.materialized_rows(
        decoded.select("partition", "offset", key_text.alias("key_text"), "user_id", problem.alias("problem"))
    ).filter(F.col("problem").isNotNull())


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One envelope per distinct (key, value): the earliest copy and the number of copies."""
    env = read_envelopes(spark, data_dir, for_decoding=False)
    rest = [c for c in env.columns if c not in ("key", "value")]
    first = F.min_by(F.struct(*rest), F.struct("timestamp", "partition", "offset"))
    return (
        env.groupBy("key", "value")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
        .select("key", "value", *[F.col("_f").getField(c).alias(c) for c in rest], "copies")
    )


def offset_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets and doubly landed offsets."""
    env = read_envelopes(spark, data_dir, for_decoding=False)
    return (
        env.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.count(F.lit(1)).alias("_rows"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .select(
            "topic",
            "partition",
            "min_offset",
            "max_offset",
            "distinct_offsets",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
            (F.col("_rows") - F.col("distinct_offsets")).alias("repeated"),
            "first_time",
            "last_time",
        )
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: load, distinct keys, share of all messages and the hot key.

    Counts are first combined per (partition, key), which is at most one row
    per key and partition, so ranking keys stays small however hot a key is.
    """
    env = read_envelopes(spark, data_dir, for_decoding=False).select("partition", F.col("key").cast("string").alias("k"))
    per_key = env.groupBy("partition", "k").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("partition").orderBy(F.col("n").desc(), F.col("k").asc())
    top = (
        per_key.filter(F.col("k").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("partition", F.col("k").alias("top_key"), F.col("n").alias("top_key_messages"))
    )
    stats = per_key.groupBy("partition").agg(
        F.sum("n").alias("messages"),
        F.count("k").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_messages"),
    )
    total = stats.agg(F.sum("messages")).first()[0] or 0
    return stats.join(top, "partition", "left").select(
        "partition",
        "messages",
        "distinct_keys",
        (F.col("messages") / F.lit(float(max(total, 1)))).alias("share"),
        "top_key",
        "top_key_messages",
        "null_key_messages",
    )


def ingest_lag_stats(spark: SparkSession, data_dir: str, late_ms: int = 300_000) -> DataFrame:
    """Delivery delay from swipe to broker per partition and broker day."""
    acc = contract.accepted_feed(read_envelopes(spark, data_dir))
    broker_ms = instant_ms(F.col("broker_time"))
    lag = (broker_ms - F.col("timestamp_ms")).alias("lag_ms")
    return (
        acc.select("partition", epoch_day(broker_ms).alias("day"), lag)
        .groupBy("partition", "day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.avg("lag_ms").alias("avg_lag_ms"),
            F.count(F.when(F.col("lag_ms") > F.lit(int(late_ms)), 1)).alias("late"),
            F.count(F.when(F.col("lag_ms") < 0, 1)).alias("negative"),
        )
    )


ARRIVAL_ORDER = ["_arrival_us", "partition", "offset"]


def accepted_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed rows with ``_arrival_us`` (broker time in microseconds) for ordering."""
    acc = accepted_rows(spark, data_dir)
    return acc.withColumn("_arrival_us", F.unix_micros(F.col("broker_time")))


def late_arrival_report(spark: SparkSession, data_dir: str, hot_rows=history.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per user: messages that arrived after a newer transaction of the same user."""
    acc = accepted_in_arrival_order(spark, data_dir)
    with_max = history.with_prior_max(acc, "timestamp_ms", ARRIVAL_ORDER, hot_rows)
    behind = F.col("_prior_max") - F.col("timestamp_ms")
    late = F.col("_prior_max").isNotNull() & (behind > 0)
    return (
        with_max.groupBy("user_id")
        .agg(
            F.count(F.when(late, 1)).alias("out_of_order"),
            F.max(F.when(late, behind)).alias("max_behind_ms"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("out_of_order") > 0)
    )


def hot_key_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users whose message volume could skew per-user processing."""
    acc = accepted_rows(spark, data_dir)
    per_user = acc.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp_ms").alias("first_ts_ms"),
        F.max("timestamp_ms").alias("last_ts_ms"),
    )
    total = per_user.agg(F.sum("messages")).first()[0] or 0
    share = F.col("messages") / F.lit(float(max(total, 1)))
    return per_user.select(
        "user_id", "messages", share.alias("share"), "partitions", "first_ts_ms", "last_ts_ms"
    ).filter(F.col("share") >= F.lit(float(min_share)))


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying each violation message, plus the number of accepted rows."""
    checked = validated_feed(spark, data_dir)
    per_message = (
        checked.select(F.explode(F.array_distinct("violations")).alias("violation"))
        .groupBy("violation")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    accepted = checked.filter("accepted").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("accepted").alias("violation"), "rows"
    )
    return per_message.unionByName(accepted)


def approx_daily_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct card holders per UTC day of the accepted feed (HyperLogLog++)."""
    acc = contract.accepted_feed(read_envelopes(spark, data_dir))
    return (
        acc.groupBy(epoch_day("timestamp_ms").alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("_u"))
        .select("day", F.greatest(F.col("_u"), F.lit(1)).cast("bigint").alias("approx_users"))
    )
