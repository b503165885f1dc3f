"""Writing jobs: idempotent lake and alert writes, state chaining and the producer."""

import os

from pyspark.sql import functions as F

from helpers import multiset
from tripwire.plans import jobs, scoring, state
from tripwire.schemas import SCORED_COLUMNS, TXN_FIELDS
from tripwire.workspace import new_run_dir


def test_backfill_rerun_replaces_output(spark, small):
    out = new_run_dir(spark, "test_backfill")
    first = multiset(jobs.batch_score_backfill(spark, small, out_dir=out).collect())
    second = multiset(jobs.batch_score_backfill(spark, small, out_dir=out).collect())
    assert first == second
    scored = multiset(scoring.score_transactions(spark, small).collect())
    assert multiset(r[:10] for r in first) == scored
    alerts = jobs.read_alerts(spark, os.path.join(out, "alerts"))
    flagged_ids = scoring.score_transactions(spark, small).filter("is_fraudulent").select("transaction_id").distinct()
    assert alerts.count() == flagged_ids.count()


def test_lake_write_reads_back_each_row_once(spark, small):
    lake = jobs.lake_write(spark, small)
    enriched = scoring.enriched_transactions(spark, small)
    assert multiset(lake.drop("event_date").collect()) == multiset(enriched.collect())
    wrong_day = lake.filter(
        F.col("event_date") != F.date_from_unix_date(F.floor(F.col("timestamp_ms") / 86_400_000).cast("int"))
    )
    assert wrong_day.count() == 0


def test_rollforward_equals_incremental(spark, small):
    daily = state.daily_state_rollforward(spark, small).drop("day")
    whole = state.incremental_score_with_state(spark, small)
    assert multiset(daily.collect()) == multiset(whole.collect())


def test_incremental_state_for_next_run(spark, small):
    out = new_run_dir(spark, "test_state_out")
    scored = state.incremental_score_with_state(spark, small, state_out=out)
    new_state = spark.read.parquet(out)
    last_counts = scored.groupBy("user_id").agg(F.max("recent_txn_count").alias("n"))
    joined = new_state.join(last_counts, "user_id")
    assert joined.filter(F.col("n") != F.col("recent_txn_count")).count() == 0
    assert new_state.select("user_id").distinct().count() == new_state.count()


def test_publish_transactions_only_accepted(spark, small):
    published = jobs.publish_transactions(spark, small)
    valid = scoring.valid_input(spark, small)
    assert published.count() == valid.count()
    assert published.filter(F.col("topic") != "card.txn.v1").count() == 0
    assert set(SCORED_COLUMNS) >= set(TXN_FIELDS)


def test_rescore_range_equals_flagship_slice(spark, small):
    lo, hi = 1741000000000, 1742000000000
    got = multiset(state.rescore_date_range(spark, small, from_ms=lo, to_ms=hi).collect())
    want = multiset(
        scoring.score_transactions(spark, small)
        .filter((F.col("timestamp_ms") >= lo) & (F.col("timestamp_ms") < hi))
        .collect()
    )
    assert got == want


def test_rescore_replaces_rows_in_lake(spark, small):
    out = new_run_dir(spark, "test_rescore_lake")
    lake_before = multiset(jobs.batch_score_backfill(spark, small, out_dir=out).collect())
    lo, hi = 1741000000000, 1742000000000
    state.rescore_date_range(spark, small, from_ms=lo, to_ms=hi, lake_dir=os.path.join(out, "lake"))
    lake_after = multiset(spark.read.parquet(os.path.join(out, "lake")).select(*SCORED_COLUMNS, "event_time", "event_date").collect())
    assert lake_after == lake_before
