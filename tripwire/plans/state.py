"""Per-user state tables: building, merging, pruning and scoring against them.

A state table holds one row per user: the last scored point and time and the
running count. Runs chain through it: a run is seeded with the state the
previous run left and writes the state for the next one.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import MS_PER_DAY, epoch_day
from tripwire.operators import history, rules
from tripwire.plans.scoring import HOT_ROWS, valid_input, with_history
from tripwire.schemas import SCORED_COLUMNS, STATE_COLUMNS, STATE_TTL_MS, USER_STATE
from tripwire.sinks.lake import write_partitioned, write_table
from tripwire.sources.tables import read_transactions, read_user_state
from tripwire.workspace import new_run_dir, run_clock


def user_state_snapshot(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """The state a scoring run over the valid landed rows leaves behind."""
    return history.state_snapshot(valid_input(spark, data_dir, now_ms)).select(*STATE_COLUMNS)


def user_state_as_of(spark: SparkSession, data_dir: str, as_of_ms=None, now_ms=None) -> DataFrame:
    """Every user's state as it stood at ``as_of_ms`` (default: the run clock)."""
    raw = read_transactions(spark, data_dir)
    now = run_clock(spark, now_ms, raw)
    as_of = now if as_of_ms is None else int(as_of_ms)
    return history.state_as_of(valid_input(spark, data_dir, now), as_of).select(*STATE_COLUMNS)


def merge_state_snapshots(spark: SparkSession, data_dir: str, now_ms=None, out_dir=None) -> DataFrame:
    """Fold the new batch's snapshot into the saved state and write it as the next state table."""
    merged = history.merge_states(
        read_user_state(spark, data_dir), history.state_snapshot(valid_input(spark, data_dir, now_ms))
    )
    path = out_dir or new_run_dir(spark, "merged_state")
    write_table(merged.select(*STATE_COLUMNS), path)
    return spark.read.schema(USER_STATE).parquet(path)


def prune_idle_state(spark: SparkSession, data_dir: str, as_of_ms=None, ttl_ms=STATE_TTL_MS) -> DataFrame:
    """Saved states idle for at most ``ttl_ms`` at ``as_of_ms``.

    ``as_of_ms`` defaults to the latest time in the state table itself, its
    event-time high-water mark.
    """
    state = read_user_state(spark, data_dir)
    if as_of_ms is None:
        as_of_ms = state.agg(F.max("last_ts_ms")).first()[0] or 0
    return history.prune_idle(state, as_of_ms, ttl_ms).select(*STATE_COLUMNS)


def score_against_snapshot(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Score every batch row against its user's saved state only, as a per-batch state lookup does."""
    pairs = history.against_snapshot(valid_input(spark, data_dir, now_ms), read_user_state(spark, data_dir))
    return rules.score(pairs).select(*SCORED_COLUMNS)


def incremental_score_with_state(
    spark: SparkSession, data_dir: str, now_ms=None, state_out=None, hot_rows=HOT_ROWS
) -> DataFrame:
    """Score a new batch seeded with the saved state, and write the state for the next run.

    Returns the scored rows with ``recent_txn_count``. The new state table
    (``state_out``, default a fresh run folder) holds the batch's last point
    and final count for its users and the unchanged rows of everyone else.
    """
    seed = read_user_state(spark, data_dir)
    valid = valid_input(spark, data_dir, now_ms)
    scored = rules.score(with_history(spark, data_dir, now_ms, hot_rows, seed))
    new_state = history.advance_state(seed, history.state_snapshot(valid))
    write_table(new_state.select(*STATE_COLUMNS), state_out or new_run_dir(spark, "user_state"))
    return scored.select(*SCORED_COLUMNS, "recent_txn_count")


def daily_state_rollforward(
    spark: SparkSession, data_dir: str, now_ms=None, out_dir=None, hot_rows=HOT_ROWS
) -> DataFrame:
    """Score the landed rows one UTC day at a time, each day seeded by the state the day before left.

    The first row of a user's day takes its previous point from the user's state
    at the end of the latest earlier day (or the saved state). That point is the
    user's row before it in time, so all days are scored in one distributed
    pass, with crowded cards cut as everywhere. The state after every
    day is written to ``<out>/state_by_day`` partitioned by day, holding the
    users active that day (an idle user's state is its row of the latest
    earlier day, or the seed); the final state goes to ``<out>/state``.
    """
    out = out_dir or new_run_dir(spark, "rollforward")
    seed = read_user_state(spark, data_dir)
    valid = valid_input(spark, data_dir, now_ms)
    scored = rules.score(with_history(spark, data_dir, now_ms, hot_rows, seed))
    write_partitioned(
        history.states_by_day(valid, seed, epoch_day("timestamp_ms")), os.path.join(out, "state_by_day"), ("day",)
    )
    final = history.advance_state(seed, history.state_snapshot(valid))
    write_table(final.select(*STATE_COLUMNS), os.path.join(out, "state"))
    return scored.select(
        epoch_day("timestamp_ms").alias("day"), *SCORED_COLUMNS, "recent_txn_count"
    )


def rescore_date_range(
    spark: SparkSession, data_dir: str, from_ms=None, to_ms=None, now_ms=None, lake_dir=None
) -> DataFrame:
    """Re-score the rows with ``from_ms <= timestamp_ms < to_ms``, history from all earlier rows.

    Rows at or after ``to_ms`` are filtered before scoring (the filter reaches
    the Parquet scan); rows before ``from_ms`` only serve as history. The
    default range is the last seven UTC days up to the run clock. The
    range's rows in the lake are replaced; without ``lake_dir``, a lake of all
    earlier rows is written first, in a fresh run folder.
    """
    raw = read_transactions(spark, data_dir)
    now = run_clock(spark, now_ms, raw)
    if to_ms is None:
        to_ms = (now // MS_PER_DAY + 1) * MS_PER_DAY
    if from_ms is None:
        from_ms = to_ms - 7 * MS_PER_DAY
    valid = valid_input(spark, data_dir, now).filter(F.col("timestamp_ms") < F.lit(int(to_ms)))
    scored = rules.score(history.with_previous(valid))
    from tripwire.plans.jobs import lake_rows, replace_range_in_lake

    in_range = F.col("timestamp_ms") >= F.lit(int(from_ms))
    if lake_dir is None:
        lake_dir = new_run_dir(spark, "rescored_lake")
        write_partitioned(lake_rows(scored.filter(~in_range).select(*SCORED_COLUMNS)), lake_dir)
    result = scored.filter(in_range).select(*SCORED_COLUMNS)
    replace_range_in_lake(spark, lake_dir, result, from_ms, to_ms)
    return result
