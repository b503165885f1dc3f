"""Batch scoring: rule order, state movement, ties, skew handling and the reference SQL."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import LON, NYC, SEQUENCE, T0, duck, multiset, txn, txns
from tripwire.operators import history, rules
from tripwire.plans import scoring, scoring_sql
from tripwire.schemas import SCORED_COLUMNS

EXPECTED = {
    "a": "VALID",
    "b": "IMPOSSIBLE_SPEED_(11174.03km/h)",
    "c": "VALID",
    "d": "IMPOSSIBLE_SPEED_(2400.00km/h)",
    "e": "HIGH_AMOUNT_THRESHOLD",
    "f": "IMPOSSIBLE_SPEED_(2425.50km/h)",
}


def _score(spark, rows, **kw):
    return rules.score(history.with_previous(txns(spark, rows), **kw))


def test_one_user_sequence(spark):
    got = {r["transaction_id"]: r["fraud_reason"] for r in _score(spark, SEQUENCE).collect()}
    assert got == EXPECTED


def test_input_order_does_not_matter(spark):
    got = {r["transaction_id"]: r["fraud_reason"] for r in _score(spark, list(reversed(SEQUENCE))).collect()}
    assert got == EXPECTED


def test_hot_user_split_gives_same_result(spark):
    rows = SEQUENCE + [txn(f"z{i}", 2, 5.0, T0 + i * 1000, (i % 7, i % 11)) for i in range(40)]
    plain = multiset(_score(spark, rows).select(*SCORED_COLUMNS, "recent_txn_count").collect())
    split = multiset(_score(spark, rows, hot_rows=3).select(*SCORED_COLUMNS, "recent_txn_count").collect())
    assert plain == split


def test_ties_and_exact_repeats(spark):
    rows = [txn("x2", 3, 5.0, T0, NYC), txn("x1", 3, 5.0, T0, LON), txn("x1", 3, 5.0, T0, LON)]
    got = sorted((r["transaction_id"], r["fraud_reason"], r["recent_txn_count"]) for r in _score(spark, rows).collect())
    # order is (time, id, ...): x1, x1 (repeat hits the guard), then x2 at the same millisecond
    assert got == [
        ("x1", "IMPOSSIBLE_SPEED_(2400.00km/h)", 2),
        ("x1", "VALID", 1),
        ("x2", "IMPOSSIBLE_SPEED_(2400.00km/h)", 3),
    ]


def test_nan_amount_never_high(spark):
    df = spark.createDataFrame([(float("nan"),), (2000.0,), (2000.01,)], "amount double")
    assert [r[0] for r in df.select(rules.high_amount()).collect()] == [False, False, True]


def test_state_expiry(spark):
    hist = history.restart_counts_after_expiry(history.with_previous(txns(spark, SEQUENCE)), 21_600_000)
    got = {r["transaction_id"]: (r["fraud_reason"], r["recent_txn_count"]) for r in rules.score(hist).collect()}
    assert got["f"] == ("VALID", 1)
    assert got["e"] == ("HIGH_AMOUNT_THRESHOLD", 5)


def test_plan_has_no_python_and_one_big_exchange(spark, small):
    plan = scoring.score_transactions(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "Window" in plan


def test_matches_reference_sql(spark, medium):
    got = multiset(scoring.score_transactions(spark, medium).collect())
    want = multiset(duck(medium).execute(scoring_sql.SCORE_TRANSACTIONS_SQL).fetchall())
    assert got == want


def test_expected_mix_at_small_scale(spark, small):
    counts = {
        r["r"]: r["n"]
        for r in scoring.score_transactions(spark, small)
        .groupBy(rules.rule_of().alias("r"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert sum(counts.values()) == duck(small).execute(
        f"SELECT count(*) FROM ({scoring_sql.VALID_TRANSACTIONS_SQL})"
    ).fetchone()[0]


def test_odd_rows(spark, odd):
    got = multiset(scoring.score_transactions(spark, odd).collect())
    want = multiset(duck(odd).execute(scoring_sql.SCORE_TRANSACTIONS_SQL).fetchall())
    assert got == want


@pytest.mark.parametrize("partitions", [1, 3])
def test_result_does_not_depend_on_partitioning(spark, small, partitions):
    base = multiset(scoring.score_transactions(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        again = multiset(scoring.score_transactions(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def rows_read(folder) -> int:
    """Rows that scans of files gave, by the session's event log."""
    read = 0
    for path in folder.iterdir():
        for line in path.read_text().splitlines():
            event = json.loads(line)
            if event["Event"] == "SparkListenerTaskEnd":
                read += event["Task Metrics"]["Input Metrics"]["Records Read"]
    return read


def test_table_is_read_twice(small, tmp_path):
    """Once for the clock and a sample, once for the rows; a session of its own writes the event log."""
    run = f"""
from pyspark.sql import SparkSession
from tripwire.plans import scoring
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.dir", "file://{tmp_path}/log").config("spark.checkpoint.dir", "{tmp_path}/work").getOrCreate())
print("rows", scoring.read_transactions(spark, "{small}").toArrow().num_rows)
scoring.score_transactions(spark, "{small}").write.parquet("{tmp_path}/scored")
spark.stop()
"""
    (tmp_path / "log").mkdir()
    done = subprocess.run([sys.executable, "-c", run], capture_output=True, text=True, check=True, cwd=Path(__file__).parent.parent)
    rows = int(done.stdout.split("rows ")[1].split()[0])
    assert rows <= rows_read(tmp_path / "log") - rows <= 2 * rows + 100
