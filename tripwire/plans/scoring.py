"""Batch scoring of landed transactions and the views derived from it.

Input is the valid rows of ``card_txns`` with defaults filled in. Each user's
rows are ordered by (timestamp_ms, transaction_id, amount, latitude,
longitude, merchant_id) and compared with the row before, flagged or not.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import epoch_day, event_time as event_time_col, processing_time_ms
from tripwire.operators import history, rules
from tripwire.operators.contract import accepted_without_ids, valid_transactions
from tripwire.operators.outputs import alert_records, enrich
from tripwire.schemas import (
    EARTH_RADIUS_KM,
    MAX_SPEED_KMH,
    SCORED_COLUMNS,
    STATE_TTL_MS,
    TXN_FIELDS,
)
from tripwire.sources.tables import read_transactions
from tripwire.workspace import materialize, run_clock

HOT_ROWS = history.DEFAULT_HOT_ROWS


def valid_input(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Valid landed transactions with defaults; ``now_ms`` fills missing times."""
    raw = read_transactions(spark, data_dir)
    return valid_transactions(raw, run_clock(spark, now_ms, raw))


def with_history(spark, data_dir, now_ms=None, hot_rows=HOT_ROWS, seed=None, carry=()) -> DataFrame:
    """Valid rows with their history. The table is read twice: for the run clock and a sample of its rows, and for the rows."""
    raw = read_transactions(spark, data_dir)
    seen = Observation()
    looked_at = history.sampled(raw.observe(seen, F.max("timestamp_ms").alias("latest")), hot_rows)
    sample = materialize(spark, looked_at, "sampled-rows")
    now = run_clock(spark, now_ms, latest_ms=seen.get["latest"])
    rows, sample = (accepted_without_ids(df, now) for df in (raw, sample))
    return history.with_previous(rows, seed, hot_rows=hot_rows, carry=carry, sample=sample)


def scored(spark, data_dir, now_ms=None, hot_rows=HOT_ROWS, **rule_args) -> DataFrame:
    """Scored rows with their history columns and ``speed_kmh``."""
    return rules.score(with_history(spark, data_dir, now_ms, hot_rows), keep_speed=True, **rule_args)


def score_transactions(spark: SparkSession, data_dir: str, now_ms=None, hot_rows=HOT_ROWS) -> DataFrame:
    """Every valid transaction with one flag and one reason (impossible travel, then high amount)."""
    return scored(spark, data_dir, now_ms, hot_rows).select(*SCORED_COLUMNS)


def previous_transaction(spark: SparkSession, data_dir: str, now_ms=None, hot_rows=HOT_ROWS) -> DataFrame:
    """Each valid transaction with the user's previous position, time and the gap."""
    return with_history(spark, data_dir, now_ms, hot_rows).select(
        *TXN_FIELDS, "last_lat", "last_lon", "last_ts_ms", "time_diff_ms"
    )


def travel_distance(spark: SparkSession, data_dir: str, now_ms=None, radius_km=EARTH_RADIUS_KM) -> DataFrame:
    """Great-circle km from the user's previous transaction; null for a first row."""
    return with_history(spark, data_dir, now_ms).select(
        "transaction_id", "user_id", "timestamp_ms", rules.distance_from_previous(radius_km).alias("distance_km")
    )


def travel_speed(spark: SparkSession, data_dir: str, now_ms=None, max_speed_kmh=MAX_SPEED_KMH) -> DataFrame:
    """Apparent speed from the previous transaction, with the near-simultaneous guard."""
    return with_history(spark, data_dir, now_ms).select(
        "transaction_id",
        "user_id",
        "timestamp_ms",
        F.col("time_diff_ms").alias("gap_ms"),
        rules.speed_from_previous(max_speed_kmh).alias("speed_kmh"),
    )


def impossible_travel(spark: SparkSession, data_dir: str, now_ms=None, max_speed_kmh=MAX_SPEED_KMH) -> DataFrame:
    """Rows whose speed from the previous transaction is strictly above the limit."""
    speed = rules.speed_from_previous(max_speed_kmh)
    return with_history(spark, data_dir, now_ms).select(
        "transaction_id",
        "user_id",
        "timestamp_ms",
        speed.alias("speed_kmh"),
        rules.impossible_travel(speed, max_speed_kmh).alias("impossible"),
    )


def high_amount(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Amount strictly above 2000 in any currency; needs no history and no shuffle."""
    return valid_input(spark, data_dir, now_ms).select(
        "transaction_id", "user_id", "amount", "currency", rules.high_amount().alias("high_amount")
    )


def running_txn_count(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Each user's valid transactions numbered 1..n in scoring order."""
    return with_history(spark, data_dir, now_ms).select(
        "transaction_id", "user_id", "timestamp_ms", "recent_txn_count"
    )


def speed_check_pairs(spark: SparkSession, data_dir: str, now_ms=None, max_speed_kmh=MAX_SPEED_KMH) -> DataFrame:
    """Speed verdict for rows that already pair a current point with the previous one."""
    pairs = previous_transaction(spark, data_dir, now_ms)
    return speed_verdict(pairs, max_speed_kmh)


def speed_verdict(pairs: DataFrame, max_speed_kmh=MAX_SPEED_KMH) -> DataFrame:
    """``(is_fraud, speed_kmh)`` for pairs; a null previous point gives (false, 0.0)."""
    speed = rules.speed_from_previous(max_speed_kmh)
    return pairs.select(
        "transaction_id",
        "user_id",
        rules.impossible_travel(speed, max_speed_kmh).alias("is_fraud"),
        speed.alias("speed_kmh"),
    )


def score_with_min_distance(spark: SparkSession, data_dir: str, now_ms=None, min_distance_km=0.0) -> DataFrame:
    """Flagship scoring where sub-360 ms repeats closer than ``min_distance_km`` pass the speed rule."""
    return scored(spark, data_dir, now_ms, min_distance_km=min_distance_km).select(*SCORED_COLUMNS)


def score_with_state_expiry(spark: SparkSession, data_dir: str, now_ms=None, state_ttl_ms=STATE_TTL_MS) -> DataFrame:
    """Flagship scoring that forgets a user's history after ``state_ttl_ms`` idle event time."""
    hist = history.restart_counts_after_expiry(with_history(spark, data_dir, now_ms), state_ttl_ms)
    return rules.score(hist).select(*SCORED_COLUMNS, "recent_txn_count")


def travel_legs(spark: SparkSession, data_dir: str, now_ms=None, max_speed_kmh=MAX_SPEED_KMH) -> DataFrame:
    """Every consecutive pair of a user's transactions as a trip with distance and speed."""
    hist = with_history_ids(spark, data_dir, now_ms).filter(F.col("last_ts_ms").isNotNull())
    speed = rules.speed_from_previous(max_speed_kmh)
    return hist.select(
        "user_id",
        F.col("last_transaction_id").alias("from_id"),
        F.col("transaction_id").alias("to_id"),
        F.col("last_lat").alias("from_lat"),
        F.col("last_lon").alias("from_lon"),
        F.col("latitude").alias("to_lat"),
        F.col("longitude").alias("to_lon"),
        F.col("last_ts_ms").alias("from_ts_ms"),
        F.col("timestamp_ms").alias("to_ts_ms"),
        F.col("time_diff_ms").alias("gap_ms"),
        rules.distance_from_previous().alias("distance_km"),
        speed.alias("speed_kmh"),
        (speed > F.lit(float(max_speed_kmh))).alias("impossible"),
    )


def with_history_ids(spark, data_dir, now_ms=None) -> DataFrame:
    """History that also carries the previous row's id, merchant and amount."""
    return with_history(spark, data_dir, now_ms, carry=["transaction_id", "merchant_id", "amount"])


def repeat_swipe_pairs(spark: SparkSession, data_dir: str, now_ms=None, guard_ms: int = 360) -> DataFrame:
    """Consecutive swipes of one user less than ``guard_ms`` apart: possible double charges."""
    hist = with_history_ids(spark, data_dir, now_ms).filter(F.col("time_diff_ms") < F.lit(int(guard_ms)))
    return hist.select(
        "user_id",
        F.col("last_transaction_id").alias("first_id"),
        F.col("transaction_id").alias("second_id"),
        F.col("time_diff_ms").alias("gap_ms"),
        (F.col("last_merchant_id") == F.col("merchant_id")).alias("same_merchant"),
        (F.col("last_amount") == F.col("amount")).alias("same_amount"),
        ((F.col("last_lat") == F.col("latitude")) & (F.col("last_lon") == F.col("longitude"))).alias("same_place"),
    )


# ---------------------------------------------------------------- shaping


def fraud_only(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Flagged rows of the scored set."""
    return score_transactions(spark, data_dir, now_ms).filter(F.col("is_fraudulent"))


def valid_only(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Unflagged rows of the scored set, the route to the data lake."""
    return score_transactions(spark, data_dir, now_ms).filter(~F.col("is_fraudulent"))


def enriched_transactions(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Scored rows in the job's eleven-column enriched shape."""
    raw = read_transactions(spark, data_dir)
    now = run_clock(spark, now_ms, raw)
    return enrich(score_transactions(spark, data_dir, now), now)


def fraud_alerts(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Flagged enriched rows as keyed, all-text alert records."""
    return alert_records(enriched_transactions(spark, data_dir, now_ms).filter(F.col("is_fraudulent")))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC event time and date of every landed row, valid or not."""
    return read_transactions(spark, data_dir).select(
        "transaction_id",
        "timestamp_ms",
        event_time_col("timestamp_ms").alias("event_time"),
        epoch_day("timestamp_ms").alias("event_date"),
    )


def processing_time(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """The run clock cut to whole seconds on every landed row."""
    raw = read_transactions(spark, data_dir)
    ms = processing_time_ms(run_clock(spark, now_ms, raw))
    return raw.select(
        "transaction_id", ms.alias("processing_time_ms"), event_time_col(ms).alias("processing_time")
    )

