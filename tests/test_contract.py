"""Contract enforcement on landed rows and on broker payloads."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import txns
from tripwire.operators import history
from tripwire.operators.contract import valid_transactions, validate_feed, validate_landed
from tripwire.schemas import AMOUNT_MESSAGE, ENVELOPE, LATITUDE_MESSAGE, LONGITUDE_MESSAGE
from tripwire.sources.payloads import decode_envelopes

NOW = 1_700_000_000_000


def _landed(spark, rows):
    out = validate_landed(txns(spark, rows), NOW).orderBy("user_id").collect()
    return {r["user_id"]: r for r in out}


def test_valid_transaction_gets_defaults(spark):
    r = _landed(spark, [(None, 1001, 55.75, None, None, "m", 34.0522, -118.2437)])[1001]
    assert r["accepted"] and r["violations"] == []
    assert r["currency"] == "USD"
    assert r["timestamp_ms"] == NOW
    assert isinstance(r["transaction_id"], str) and r["transaction_id"]


def test_range_messages(spark):
    rows = [
        ("a", 1002, -0.01, "USD", 1, "m", 0.0, 0.0),
        ("b", 1003, 10.0, "USD", 1, "m", 90.0001, 10.0),
        ("c", 1004, 20.0, "USD", 1, "m", 10.0, -180.0001),
        ("d", 1005, float("nan"), "USD", 1, "m", float("nan"), 180.0),
        ("e", 1006, 0.01, "USD", 1, "m", -90.0, -180.0),
    ]
    got = _landed(spark, rows)
    assert got[1002]["violations"] == [AMOUNT_MESSAGE]
    assert got[1003]["violations"] == [LATITUDE_MESSAGE]
    assert got[1004]["violations"] == [LONGITUDE_MESSAGE]
    assert got[1005]["violations"] == [AMOUNT_MESSAGE, LATITUDE_MESSAGE]
    assert got[1006]["accepted"]


def test_required_fields_listed_in_field_order(spark):
    rows = [("x", 7, None, None, 5, None, None, 200.0)]
    r = _landed(spark, rows)[7]
    assert r["violations"] == ["amount: required", "merchant_id: required", "latitude: required", LONGITUDE_MESSAGE]


def test_generated_ids_are_unique_and_stable(spark):
    rows = [(None, 9, 5.0, "USD", 10, "m", 1.0, 1.0)] * 3
    first = sorted(r["transaction_id"] for r in validate_landed(txns(spark, rows), NOW).collect())
    again = sorted(r["transaction_id"] for r in validate_landed(txns(spark, rows), NOW).collect())
    assert len(set(first)) == 3 and first == again
    other = validate_landed(txns(spark, [(None, 9, 6.0, "USD", 10, "m", 1.0, 1.0)]), NOW).first()["transaction_id"]
    assert other not in first


def test_rows_without_an_id_are_last_of_their_time(spark):
    """Among themselves they follow their content, whatever ids they get; also when there are more than nine."""
    rows = [(None, 9, float(a), "USD", 10, "m", float(a), 1.0) for a in range(12, 0, -1)] + [("zz", 9, 99.0, "USD", 10, "m", 50.0, 1.0), ("a", 9, 98.0, "EUR", 10, "m", 50.0, 1.0)]
    scored = history.with_previous(valid_transactions(txns(spark, rows), NOW)).orderBy("recent_txn_count").collect()
    assert [r["amount"] for r in scored] == [98.0, 99.0, *map(float, range(1, 13))]


def _envelopes(spark, values):
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (b"1", v, "card.txn.v1", 0, i, base + dt.timedelta(seconds=i), 1) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


# Made-up payloads for the test, including deliberately damaged ones.
GOOD = b'{"transaction_id": "t1", "user_id": 1, "amount": 12.5, "currency": " EUR ", "timestamp_ms": 1740787307074, "merchant_id": "Caf\\u00e9", "latitude": 1.5, "longitude": 2.5, "channel": "web"}'
LOOSE = b'{"user_id": "1", "amount": "12.50", "timestamp_ms": 1740787307074.0, "merchant_id": "m", "latitude": 1, "longitude": 2}'
NAN = b'{"user_id": 1, "amount": NaN, "merchant_id": "m", "latitude": 1, "longitude": 2}'


def test_strict_decode(spark):
    rows = decode_envelopes(_envelopes(spark, [GOOD, LOOSE, NAN])).orderBy("offset").collect()
    good, loose, nan = rows
    assert (good["transaction_id"], good["user_id"], good["amount"], good["currency"]) == ("t1", 1, 12.5, " EUR ")
    assert good["merchant_id"] == "Café" and not good["is_corrupt"]
    assert loose["user_id"] is None and loose["amount"] is None and loose["timestamp_ms"] is None
    assert loose["latitude"] == 1.0
    assert nan["amount"] != nan["amount"]


def test_corrupt_payloads(spark):
    damaged = [b"{bad", b"[1]", b"null", b"", None, b"\xff\xfe{}", b'{"user_id": 1', b'  {"user_id": 2}  ']
    rows = decode_envelopes(_envelopes(spark, damaged)).orderBy("offset").collect()
    assert [r["is_corrupt"] for r in rows] == [True] * 7 + [False]
    assert rows[-1]["user_id"] == 2


def test_lenient_conform_and_violations(spark):
    rows = validate_feed(_envelopes(spark, [GOOD, LOOSE, NAN, b"{bad"])).orderBy("offset").collect()
    good, loose, nan, bad = rows
    assert good["accepted"] and good["currency"] == " EUR "
    assert loose["accepted"], loose["violations"]
    assert loose["user_id"] == 1 and loose["amount"] == 12.5 and loose["timestamp_ms"] == 1740787307074
    assert loose["transaction_id"] == "card.txn.v1-0-1" and loose["currency"] == "USD"
    assert nan["violations"] == [AMOUNT_MESSAGE]
    assert bad["violations"] == ["corrupt payload"]


def test_wrong_type_reported(spark):
    # made-up payload with wrong JSON kinds
    payload = b'{"transaction_id": 5, "user_id": 1.5, "amount": true, "merchant_id": "m", "latitude": "north", "longitude": 2}'
    r = validate_feed(_envelopes(spark, [payload])).first()
    assert r["violations"] == [
        "transaction_id: wrong type",
        "user_id: wrong type",
        "amount: wrong type",
        "latitude: wrong type",
    ]


def test_accepted_plus_rejected_is_everything(spark, small):
    from tripwire.sources.tables import read_envelopes

    env = read_envelopes(spark, small)
    checked = validate_feed(env)
    total = env.count()
    assert checked.filter("accepted").count() + checked.filter(~F.col("accepted")).count() == total
