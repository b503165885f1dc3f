"""Reviews against settled decisions, and the history that joins feed and files."""

import json
import os
from datetime import datetime, timezone

import pytest

from helpers import LON, NYC, T0, counted, multiset, txn, txns
from tripwire.plans import review, scoring
from tripwire.schemas import ENVELOPE, TXN_FIELDS


def _write(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _message(row, offset):
    """An envelope around a transaction, made up for the test."""
    at = datetime.fromtimestamp(T0 / 1000 + offset, timezone.utc).replace(tzinfo=None)
    value = json.dumps(dict(zip(TXN_FIELDS, row))).encode()
    return (str(row[1]).encode(), value, "card.txn.v1", 0, offset, at, 0)


def _folder(spark, path, feed, files):
    _write(spark.createDataFrame([_message(r, i) for i, r in enumerate(feed)], ENVELOPE), path, "payment_events")
    _write(txns(spark, files), path, "card_txns")
    return str(path)


HOME = txn("a", 1, 50, T0, NYC)
ABROAD = txn("b", 1, 60, T0 + 1_800_000, LON)
BAD = txn("bad", 1, -5, T0, NYC)


@pytest.fixture
def rows_of(spark, tmp_path):
    def run(name, feed, files):
        data = _folder(spark, tmp_path / name, feed, files)
        out = str(tmp_path / name / "out")
        found = {r.transaction_id: r for r in review.score_full_card_history(spark, data, out_dir=out).collect()}
        return found, out

    return run


def test_travel_between_feed_and_files_is_seen(spark, rows_of):
    found, out = rows_of("split", [HOME, BAD], [ABROAD, BAD])
    assert set(found) == {"a", "b"}
    assert found["b"].fraud_reason.startswith("IMPOSSIBLE_SPEED_(")
    assert (found["a"].in_feed, found["a"].in_files) == (True, False)
    assert (found["b"].in_feed, found["b"].in_files) == (False, True)
    for source in ("feed", "files"):
        rejected = spark.read.parquet(os.path.join(out, "quarantine", source)).collect()
        assert [(r.transaction_id, r.violations) for r in rejected] == [
            ("bad", ["Transaction amount must be positive"])
        ]


def test_copies_are_one_transaction(rows_of):
    once, _ = rows_of("once", [HOME], [ABROAD])
    again, _ = rows_of("again", [HOME, HOME, ABROAD], [ABROAD, ABROAD, HOME])
    assert {k: r[:10] for k, r in again.items()} == {k: r[:10] for k, r in once.items()}
    assert all(r.in_feed and r.in_files for r in again.values())


def test_landed_files_are_checked_once(spark, tmp_path, monkeypatch):
    data = _folder(spark, tmp_path / "data", [HOME], [ABROAD, BAD])
    once, seen = counted(spark, txns(spark, [ABROAD, BAD]))
    validate_landed = review.validate_landed
    monkeypatch.setattr(review, "validate_landed", lambda _, now_ms: validate_landed(once, now_ms))
    assert review.score_full_card_history(spark, data, out_dir=str(tmp_path / "out")).count() == 2
    assert seen.value == 4  # rows with and without an id are read apart


def test_present_limits_flag_what_scoring_flags(spark, small):
    found = review.threshold_backtest(spark, small).collect()
    assert len(found) == 20
    now = next(r for r in found if (r.speed_limit, r.amount_limit) == (1200.0, 2000.0))
    assert now.flagged == scoring.fraud_only(spark, small).count()
    for r in found:
        for other in found:
            if other.speed_limit >= r.speed_limit and other.amount_limit >= r.amount_limit:
                assert other.flagged <= r.flagged and other.caught <= r.caught


def test_backtest_of_no_rows(spark):
    columns = "transaction_id string, user_id long, recent_txn_count long, last_lat double, last_lon double"
    rows = spark.createDataFrame([], columns + ", time_diff_ms long, speed_kmh double, amount double")
    labels = spark.createDataFrame([], "transaction_id string, user_id long, is_fraud boolean")
    assert multiset(review.backtest_limits(rows, labels, [900], [10]).collect()) == [
        (900.0, 10.0, 0, 0, 0, 0, 0, 0, None, None)
    ]
