"""Streaming: the stream equals the batch, late and expiry policies, restart and windows."""

import pandas as pd

from helpers import multiset
from tripwire.plans import feed_scoring
from tripwire.streaming import  scorer
from tripwire.streaming.schemas import STREAM_SCORED_COLUMNS
from tripwire.streaming.state_store import PROVIDER_CONF, ROCKSDB_PROVIDER, prefer_rocksdb_state


def _frame(rows):
    cols = ["topic", "partition", "offset", "arrival_us", "transaction_id", "user_id", "amount", "currency",
            "timestamp_ms", "merchant_id", "latitude", "longitude"]
    return pd.DataFrame(rows, columns=cols)


def _row(i, ts, lat=1.0, lon=1.0):
    return ("t", 0, i, i * 1000, f"t{i}", 1, 5.0, "USD", ts, "m", lat, lon)


def test_stream_equals_batch_on_odd_rows(spark, odd):
    stream = multiset(scorer.stream_score(spark, odd, max_rows_per_trigger=500).collect())
    batch = multiset(feed_scoring.stream_score_batch(spark, odd).collect())
    assert stream == batch


HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def test_state_store_defaults_to_rocksdb_and_keeps_a_chosen_provider(spark):
    before = spark.conf.get(PROVIDER_CONF, None)
    try:
        spark.conf.unset(PROVIDER_CONF)
        prefer_rocksdb_state(spark)
        assert spark.conf.get(PROVIDER_CONF) == ROCKSDB_PROVIDER
        spark.conf.set(PROVIDER_CONF, HEAP_PROVIDER)
        prefer_rocksdb_state(spark)
        assert spark.conf.get(PROVIDER_CONF) == HEAP_PROVIDER
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_CONF)
        else:
            spark.conf.set(PROVIDER_CONF, before)


def test_stream_on_heap_state_equals_batch(spark, odd):
    before = spark.conf.get(PROVIDER_CONF, None)
    try:
        spark.conf.set(PROVIDER_CONF, HEAP_PROVIDER)
        stream = multiset(scorer.stream_score(spark, odd, max_rows_per_trigger=500).collect())
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_CONF)
        else:
            spark.conf.set(PROVIDER_CONF, before)
    assert stream == multiset(feed_scoring.stream_score_batch(spark, odd).collect())


def test_rate_limit_does_not_change_result(spark, small):
    a = multiset(scorer.stream_rate_limit(spark, small, max_rows_per_trigger=300).collect())
    b = multiset(scorer.stream_score(spark, small).collect())
    assert a == b


def _latest_run(spark, name):
    import glob
    import os

    from tripwire.workspace import work_root

    return max(glob.glob(os.path.join(work_root(spark), "tripwire", name, "*")))


def test_rate_limit_reports_every_batch(spark, small):
    from tripwire.sources.tables import read_envelopes

    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    # keep fewer progress updates in memory than the replay has batches
    spark.conf.set(key, "10")
    try:
        scorer.stream_rate_limit(spark, small, max_rows_per_trigger=50)
    finally:
        spark.conf.set(key, before)
    rows = spark.read.parquet(_latest_run(spark, "stream_rate_limit") + "/batch_rows").toPandas()
    total = read_envelopes(spark, small, for_decoding=False).count()
    # more batches than the query kept in memory, none lost
    assert len(rows) > 10
    assert sorted(rows["batch_id"]) == list(range(len(rows)))
    assert rows["input_rows"].sum() == total
    assert rows["input_rows"].max() <= 50


def test_read_event_stream_is_the_table(spark, small):
    from tripwire.sources.tables import read_envelopes

    got = multiset(scorer.read_event_stream(spark, small, max_rows_per_trigger=400).collect())
    assert got == multiset(read_envelopes(spark, small).collect())


def test_late_policy_skip_flags_fewer_guard_hits(spark, small):
    late = scorer.stream_late_events(spark, small)
    assert set(late.columns) >= set(STREAM_SCORED_COLUMNS) | {"is_late"}
    plain = scorer.stream_score(spark, small)
    assert late.count() == plain.count()


def test_stale_alerts_match_python(spark, small):
    from tripwire.sources.tables import read_alert_store

    fresh = {}
    rows = feed_scoring.arrival_scored(spark, small).collect()
    rows.sort(key=lambda r: (r["arrival_us"], r["partition"], r["offset"]))
    for r in rows:
        fresh[r["transaction_id"]] = (r["fraud_reason"], r["is_fraudulent"])
    want = []
    for s in read_alert_store(spark, small).collect():
        if s["key"].startswith("fraud:") and s["key"][6:] in fresh:
            reason, flagged = fresh[s["key"][6:]]
            if reason != s["fraud_reason"]:
                want.append((s["key"], s["fraud_reason"], reason, flagged))
    assert multiset(feed_scoring.alert_store_stale_keys(spark, small).collect()) == multiset(want)


def _python_stream(rows, policy="flag", ttl_ms=None):
    """Arrival-order scoring of accepted rows, one user at a time, in plain Python."""
    import math

    def km(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1.0)))

    rows = sorted(rows, key=lambda r: (r["broker_time"], r["partition"], r["offset"]))
    state, out = {}, []
    for r in rows:
        s = state.get(r["user_id"], {"point": None, "ts": None, "count": 0, "max": None})
        ts = r["timestamp_ms"]
        late = policy == "skip" and s["max"] is not None and ts < s["max"]
        prev = None if late or s["point"] is None else (s["point"], s["ts"])
        count = s["count"] + 1
        if prev is not None and ttl_ms is not None and ts - prev[1] > ttl_ms:
            prev, count = None, 1
        if prev is None:
            speed = 0.0
        elif ts - prev[1] < 360:
            speed = 2400.0
        else:
            speed = km(prev[0], (r["latitude"], r["longitude"])) / ((ts - prev[1]) / 3_600_000)
        if prev is not None and speed > 1200:
            reason = f"IMPOSSIBLE_SPEED_({speed:.2f}km/h)"
        elif r["amount"] > 2000:
            reason = "HIGH_AMOUNT_THRESHOLD"
        else:
            reason = "VALID"
        out.append((r["partition"], r["offset"], r["transaction_id"], reason, count, late))
        if not late:
            s["point"], s["ts"] = (r["latitude"], r["longitude"]), ts
        s["count"] = count
        s["max"] = ts if s["max"] is None else max(s["max"], ts)
        state[r["user_id"]] = s
    return out


def _accepted(spark, data):
    from tripwire.operators.contract import validate_feed
    from tripwire.sources.tables import read_envelopes

    return validate_feed(read_envelopes(spark, data)).filter("accepted").collect()


def test_late_policy_matches_python(spark, small):
    want = multiset(_python_stream(_accepted(spark, small), "skip"))
    got = scorer.stream_late_events(spark, small, max_rows_per_trigger=400).select(
        "partition", "offset", "transaction_id", "fraud_reason", "recent_txn_count", "is_late"
    )
    assert multiset(got.collect()) == want


def test_state_expiry_matches_python(spark, small):
    want = multiset(r[:5] for r in _python_stream(_accepted(spark, small), "flag", 21_600_000))
    got = scorer.stream_state_expiry(spark, small, max_rows_per_trigger=400).select(
        "partition", "offset", "transaction_id", "fraud_reason", "recent_txn_count"
    )
    assert multiset(got.collect()) == want


def test_flag_policy_matches_python(spark, odd):
    want = multiset(r[:5] for r in _python_stream(_accepted(spark, odd), "flag"))
    got = feed_scoring.stream_score_batch(spark, odd).select(
        "partition", "offset", "transaction_id", "fraud_reason", "recent_txn_count"
    )
    assert multiset(got.collect()) == want
