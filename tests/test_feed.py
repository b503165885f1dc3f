"""The feed: decoding and validation against a plain-Python decoder, round trips and feed health."""

import json
import math
import re
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from helpers import counted, multiset
from tripwire.operators.contract import validate_feed
from tripwire.plans import feed
from tripwire.schemas import AMOUNT_MESSAGE, ENVELOPE, FIELD_KINDS, LATITUDE_MESSAGE, LONGITUDE_MESSAGE, REQUIRED_FIELDS, TXN_FIELDS
from tripwire.sources.payloads import METHOD_LIMIT_CONF, decode_envelopes
from tripwire.sources.tables import read_envelopes

INT64 = (-(2**63), 2**63 - 1)
DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _parse(value):
    """The payload as a dict, or None when it is not a readable JSON object."""
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _strict(v, kind):
    if kind == "text":
        return v if isinstance(v, str) else None
    if isinstance(v, bool):
        return None
    if kind == "integer":
        return v if isinstance(v, int) and INT64[0] <= v <= INT64[1] else None
    return float(v) if isinstance(v, (int, float)) else None


def _lenient(v, kind):
    if kind == "text" or isinstance(v, bool):
        return _strict(v, kind)
    if isinstance(v, str):
        if not DECIMAL_TEXT.match(v):
            return None
        if kind == "double":
            return float(v)
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None
        return int(d) if d == d.to_integral_value() and INT64[0] <= d <= INT64[1] else None
    if kind == "integer" and isinstance(v, float):
        return int(v) if math.isfinite(v) and v.is_integer() and INT64[0] <= v <= INT64[1] else None
    return _strict(v, kind)


def _expected_validation(env_row):
    obj = _parse(env_row["value"])
    if obj is None:
        return None, ["corrupt payload"]
    values, messages = {}, []
    for name in TXN_FIELDS:
        raw = obj.get(name)
        value = _lenient(raw, FIELD_KINDS[name]) if raw is not None else None
        if raw is not None and value is None:
            messages.append(f"{name}: wrong type")
        elif value is None and name in REQUIRED_FIELDS:
            messages.append(f"{name}: required")
        if name == "amount" and value is not None and (math.isnan(value) or value <= 0):
            messages.append(AMOUNT_MESSAGE)
        if name == "latitude" and value is not None and (math.isnan(value) or not -90 <= value <= 90):
            messages.append(LATITUDE_MESSAGE)
        if name == "longitude" and value is not None and (math.isnan(value) or not -180 <= value <= 180):
            messages.append(LONGITUDE_MESSAGE)
        values[name] = value
    return values, messages


@pytest.fixture(params=["small", "odd"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_strict_decode_matches_python(spark, feed_dir):
    env = read_envelopes(spark, feed_dir)
    got = {(r["partition"], r["offset"], r["is_corrupt"], *[r[n] for n in TXN_FIELDS]) for r in decode_envelopes(env).collect()}
    want = set()
    for r in env.collect():
        obj = _parse(r["value"])
        fields = [None] * 8 if obj is None else [_strict(obj.get(n), FIELD_KINDS[n]) for n in TXN_FIELDS]
        want.add((r["partition"], r["offset"], obj is None, *fields))
    assert multiset(got) == multiset(want)


def test_validation_matches_python(spark, feed_dir):
    env = read_envelopes(spark, feed_dir)
    got = multiset(
        (r["partition"], r["offset"], tuple(r["violations"]), r["amount"], r["user_id"], r["timestamp_ms"] is not None)
        for r in validate_feed(env).collect()
    )
    want = []
    for r in env.collect():
        values, messages = _expected_validation(r)
        values = values or {}
        want.append((r["partition"], r["offset"], tuple(messages), values.get("amount"), values.get("user_id"), values is not None and bool(values)))
    assert got == multiset(want)


def test_violation_counts_law(spark, small):
    counts = {r["violation"]: r["rows"] for r in feed.violation_counts(spark, small).collect()}
    checked = validate_feed(read_envelopes(spark, small))
    rejected = checked.filter(~F.col("accepted")).count()
    assert counts["accepted"] + rejected == read_envelopes(spark, small).count()


def test_publish_round_trip(spark, small):
    published = feed.publish_keyed_json(spark, small)
    envelopes = published.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"),
    )
    decoded = decode_envelopes(envelopes).select(*TXN_FIELDS)
    accepted = validate_feed(read_envelopes(spark, small)).filter("accepted").select(*TXN_FIELDS)
    assert multiset(decoded.collect()) == multiset(accepted.collect())
    keyed = decode_envelopes(envelopes, keep=("key",)).filter(F.col("key").cast("string") != F.col("user_id").cast("string"))
    assert keyed.count() == 0


def test_key_mismatch_matches_python(spark, feed_dir):
    env = read_envelopes(spark, feed_dir)
    got = multiset(feed.key_payload_mismatch(spark, feed_dir).collect())
    want = []
    for r in env.collect():
        obj = _parse(r["value"])
        user = None if obj is None else _lenient(obj.get("user_id"), "integer") if obj.get("user_id") is not None else None
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", errors="replace")
        if r["key"] is None:
            want.append((r["partition"], r["offset"], None, user, "null key"))
        elif user is not None and key != str(user):
            want.append((r["partition"], r["offset"], key, user, "key differs"))
    assert got == multiset(want)


def test_late_arrivals_match_python(spark, feed_dir):
    acc = validate_feed(read_envelopes(spark, feed_dir)).filter("accepted").collect()
    acc.sort(key=lambda r: (r["broker_time"], r["partition"], r["offset"]))
    seen, stats = {}, {}
    for r in acc:
        u, ts = r["user_id"], r["timestamp_ms"]
        s = stats.setdefault(u, [0, None, 0])
        s[2] += 1
        if u in seen and seen[u] > ts:
            s[0] += 1
            s[1] = max(s[1] or 0, seen[u] - ts)
        seen[u] = max(seen.get(u, ts), ts)
    want = multiset((u, s[0], s[1], s[2]) for u, s in stats.items() if s[0] > 0)
    assert multiset(feed.late_arrival_report(spark, feed_dir).collect()) == want


def test_approx_daily_users_within_bound(spark, medium):
    exact = {
        r["day"]: r["n"]
        for r in validate_feed(read_envelopes(spark, medium))
        .filter("accepted")
        .groupBy(F.date_from_unix_date(F.floor(F.col("timestamp_ms") / 86_400_000).cast("int")).alias("day"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    approx = {r["day"]: r["approx_users"] for r in feed.approx_daily_users(spark, medium).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n and approx[day] >= 1


def test_corrupt_payloads_have_kinds(spark, odd):
    rows = feed.quarantine_corrupt_payloads(spark, odd).collect()
    assert {r["problem"] for r in rows} <= {"null value", "empty value", "not utf-8", "not json", "not an object"}
    for r in rows:
        assert _parse(r["value"]) is None


def test_schema_evolution_keeps_every_accepted_row(spark, small):
    evolved = feed.schema_evolution(spark, small)
    accepted = validate_feed(read_envelopes(spark, small)).filter("accepted")
    assert evolved.count() == accepted.count()
    shared = ["partition", "offset"] + TXN_FIELDS
    assert multiset(evolved.select(*shared).collect()) == multiset(accepted.select(*shared).collect())


def _messages(spark):
    """An older and a newer producer's message, made up for the test."""
    old = {"user_id": 1, "amount": 5.0, "merchant_id": "m", "latitude": 1.0, "longitude": 2.0}
    values = [json.dumps(v).encode() for v in (old, old | {"channel": "web"})]
    return spark.createDataFrame([(b"1", v, "t", 0, i, datetime(2025, 3, 1), 0) for i, v in enumerate(values)], ENVELOPE)


def test_schema_evolution_decodes_each_message_once(spark, tmp_path, monkeypatch):
    messages, seen = counted(spark, _messages(spark))
    monkeypatch.setattr(feed, "read_envelopes", lambda *_: messages)
    rows = feed.schema_evolution(spark, "", out_dir=str(tmp_path / "lake")).collect()
    assert sorted((r.offset, r.channel) for r in rows) == [(0, None), (1, "web")]
    assert seen.value == 2


def test_decoding_is_compiled_unless_the_session_chose_a_limit(spark):
    for chosen, then in ((None, "8000"), ("20000", "20000")):
        session = spark.newSession()
        if chosen:
            session.conf.set(METHOD_LIMIT_CONF, chosen)
        decode_envelopes(_messages(session), lenient=True)
        assert session.conf.get(METHOD_LIMIT_CONF) == then
