"""Inputs that are rare but legal: backlogs read at different paces, swipes dated ahead, crowded cards, damaged payloads.

All rows are made up for the test.
"""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripwire.functions import text, time
from tripwire.operators import history, publish
from tripwire.schemas import ORDER_COLUMNS, USER_STATE
from tripwire.sources import envelope_stream as source
from tripwire.sources.payloads import decode_envelopes, parsed_payload, payload_problem
from tripwire.sources.tables import read_envelopes
from tripwire.streaming import  scorer
from tripwire.workspace import work_root

START = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)


def envelope(partition, offset, at, **fields):
    payload = {
        "transaction_id": f"t{partition}-{offset}", "user_id": 7 + partition, "amount": 5.0, "currency": "USD", "timestamp_ms": int(at.timestamp() * 1000),
        "merchant_id": "shop", "latitude": 1.0, "longitude": 2.0,
    }
    return (b"7", json.dumps(payload | fields).encode(), "card", partition, offset, at, 1)


def table_of(spark, folder, rows):
    spark.createDataFrame(rows, source.ENVELOPE).write.parquet(f"{folder}/payment_events.parquet")
    return str(folder)


def test_ttl_keeps_a_partition_that_is_hours_behind(spark, tmp_path):
    """Micro-batches deliver the slow partition after the fast one, which is five days ahead."""
    for i, late_hours in enumerate((120, 0)):
        rows = [envelope(i, n, START + dt.timedelta(hours=late_hours, seconds=n)) for n in range(20)]
        spark.createDataFrame(rows, source.ENVELOPE).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    stream = spark.readStream.schema(source.ENVELOPE).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "landing"))
    scored = scorer.score_stream(scorer.accepted_by_partition(stream, [0, 1]), ttl_ms=6 * 3_600_000)
    scorer.drain(spark, scored.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 40


@pytest.mark.parametrize("cap", [1, 50_000])
def test_messages_days_apart(spark, tmp_path, cap):
    """Whatever the micro-batches, a state is forgotten after the same silence, and a copy is dropped however late it comes."""
    hours = [0, 1, 80, 81, 200, 201]
    rows = [envelope(0, n, START + dt.timedelta(hours=h), timestamp_ms=int((START + dt.timedelta(seconds=n)).timestamp() * 1000)) for n, h in enumerate(hours)]
    rows[3] = envelope(0, 3, START + dt.timedelta(hours=81), transaction_id="t0-0", timestamp_ms=int(START.timestamp() * 1000))
    folder = table_of(spark, tmp_path, [*rows, *(envelope(1, n, START + dt.timedelta(hours=40 * n)) for n in range(8))])
    scored = scorer.stream_state_expiry(spark, folder, max_rows_per_trigger=cap).where("partition = 0")
    assert [r[0] for r in scored.orderBy("offset").select("recent_txn_count").collect()] == [1, 2, 1, 2, 1, 2]


def test_idle_state_is_removed_and_reported(spark, tmp_path):
    """One card pays once and never again, while another goes on."""
    rows = [envelope(0, n, START + dt.timedelta(hours=30 * n), user_id=1 if n else 2) for n in range(10)]
    before = set(Path(work_root(spark)).glob("tripwire/stream_state_expiry/*"))
    scorer.stream_state_expiry(spark, table_of(spark, tmp_path, rows), max_rows_per_trigger=2)
    (run,) = set(Path(work_root(spark)).glob("tripwire/stream_state_expiry/*")) - before
    removed = spark.read.parquet(str(run / "state_removed")).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in removed] == list(range(len(removed))) and sum(r["state_rows_removed"] for r in removed) == 1


@pytest.mark.parametrize("cap", [1, 2, 50])
def test_files_of_a_trigger_stay_within_the_cap(spark, cap):
    assert source.files_per_trigger(spark, cap) * source.file_rows(spark, cap) <= cap


def crowded(spark):
    """One card with 20,000 rows, most at one time, over 200 days in microseconds; and a quiet one."""
    day = 86_400_000_000
    rows = spark.range(20_200).select(
        F.when(F.col("id") < 20_000, 1).otherwise(2).cast("long").alias("user_id"), F.when(F.col("id") % 20 > 0, 5 * day).otherwise(F.col("id") % 200 * day).alias("timestamp_ms"),
        F.format_string("t%05d", "id").alias("transaction_id"), (F.col("id") % 7 + 1.0).alias("amount"), F.lit("USD").alias("currency"), F.lit("m").alias("merchant_id"),
        (F.col("id") % 90).cast("double").alias("latitude"), (F.col("id") % 180).cast("double").alias("longitude"),
    )
    return rows


def test_crowded_card_is_cut_evenly_and_spread(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        chunked = history.assign_chunks(crowded(spark), hot_rows=1000)
        sizes = {(r["user_id"], r["_chunk"]): r["count"] for r in chunked.groupBy("user_id", "_chunk").count().collect()}
        assert len(sizes) == 21 and max(sizes.values()) < 2000 and sizes[2, 0] == 200
        scored = history.with_previous(crowded(spark), order=ORDER_COLUMNS, hot_rows=1000).where("user_id = 1")
        assert scored.select(F.spark_partition_id().alias("p")).distinct().count() > 3
        columns = ["transaction_id", "last_ts_ms", "last_lat", "recent_txn_count"]
        cut, whole = (history.with_previous(crowded(spark), order=ORDER_COLUMNS, hot_rows=n).select(*columns) for n in (1000, 10**6))
        assert sorted(map(tuple, cut.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_payloads_are_one_json_object(spark):
    kinds = {
        '{"amount":1.5}': None, ' {"amount":1.5}\n': None, "{}": None, '{"user_id":1} xyz': "not json", '{"user_id":1} {"user_id":2}': "not json", '{"user_id":1},{"user_id":2}': "not json",
        '{"user_id":1}]': "not json", '{"user_id":1},{}] }': "not json", '{"user_id":1},{}],{}] }': "not json", '{"user_id":1}],{}] }': "not json", "1,0] x": "not json", '{"tags":["a]",[1]]}': None, "{'user_id':1}": "not json", "{bad": "not json", '{"user_id":': "not json", "1,2": "not json", "1]": "not json",
        "[1]": "not an object", "[{}]": "not an object", "null": "not an object", '"x"': "not an object", "1": "not an object", "": "empty value",
    }
    rows = spark.createDataFrame([(k.encode(),) for k in kinds], "value binary").withColumn("p", parsed_payload(F.col("value")))
    found = rows.select(F.col("value").cast("string"), payload_problem(F.col("value"), F.col("p")).alias("kind")).collect()
    assert {r["value"]: r["kind"] for r in found} == kinds


def test_number_text_ends_with_its_number(spark):
    rows = spark.createDataFrame([envelope(0, i, START, amount=x) for i, x in enumerate(("12.50", "12.50\n"))], source.ENVELOPE)
    assert [r["amount"] for r in decode_envelopes(rows, lenient=True).orderBy("offset").collect()] == [12.5, None]


def test_infinite_amount_survives_publishing(spark):
    rows = spark.createDataFrame([envelope(0, 0, START)], source.ENVELOPE)
    txns = decode_envelopes(rows).withColumn("amount", F.lit(float("inf"))).withColumn("merchant_id", F.lit('"amount":"Infinity"'))
    sent = rows.drop("value", "topic", "key").crossJoin(publish.keyed_messages(txns, "clean"))
    again = decode_envelopes(sent).first()
    assert again["amount"] == float("inf") and again["merchant_id"] == '"amount":"Infinity"'


def test_full_case_folding(spark):
    names = ["ﬁne  Shop", "FINE SHOP", "Straße", "ΣΑΣ", "İstanbul", "Ǆ", "ŉ"]
    found = [r[0] for r in spark.createDataFrame([(n,) for n in names], "m string").select(text.merchant_key("m")).collect()]
    assert found == [" ".join(n.split()).casefold() for n in names]


def test_times_out_of_range_are_null(spark):
    row = spark.createDataFrame([(9 * 10**18, -(9 * 10**18))], "a long, b long").select(time.event_time("a"), time.event_time("b"), time.epoch_day("a")).first()
    assert tuple(row) == (None, None, None)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("seeded", [False, True])
def test_rows_are_shuffled_once(spark, threshold, seeded):
    """Beside the rows themselves, only counts per user and saved states may be shuffled."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        saved = spark.createDataFrame([(1, 1.0, 2.0, 3, 4), (3, None, None, None, 0)], USER_STATE) if seeded else None
        scored = history.with_previous(crowded(spark), saved)
        assert scored.count() == 20_200
        scored.collect()
        final = scored._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        plan = [line for line in final.splitlines() if "Exchange hashpartitioning" in line]
        assert sum("_chunk" in line for line in plan) <= 1 + seeded and len(plan) <= 2 + seeded, final
        assert "Python" not in final and "InPandas" not in final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_saved_state_of_a_crowded_card(spark):
    """The first slice goes on from the saved point, and all slices from the saved count."""
    saved = spark.createDataFrame([(1, 1.0, 2.0, -5, 100), (2, 3.0, 4.0, -6, 7), (3, 5.0, 6.0, 0, 1)], USER_STATE)
    columns = ["user_id", "transaction_id", "last_ts_ms", "last_lat", "recent_txn_count"]
    cut, whole = (sorted(map(tuple, history.with_previous(crowded(spark), saved, hot_rows=n).select(*columns).collect()), key=str) for n in (1000, 10**6))
    assert cut == whole and {r[4] for r in cut if r[2] in (-5, -6)} == {101, 8} and max(r[4] for r in cut) == 20_100


def test_landed_files_fill_their_triggers(spark, tmp_path):
    rows = [envelope(n % 3, n, START + dt.timedelta(seconds=n)) for n in range(4_000)]
    feed = read_envelopes(spark, table_of(spark, tmp_path, rows))
    files = source.land_envelopes(spark, feed, str(tmp_path / "landing"), 400)
    assert files <= 1.3 * 4_000 / source.file_rows(spark, 400)


def _state_of_1000_cards(spark, tmp_path, make_stream):
    """State operator figures after one message from each of 1,000 cards."""
    rows = [envelope(0, n, START + dt.timedelta(milliseconds=n), user_id=n + 1) for n in range(1_000)]
    source.land_envelopes(spark, read_envelopes(spark, table_of(spark, tmp_path, rows)), str(tmp_path / "landing"))
    accepted = scorer.accepted_stream(source.envelope_stream(spark, str(tmp_path / "landing")))
    writer = make_stream(accepted).writeStream.format("noop").option("checkpointLocation", str(tmp_path / "checkpoint"))
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return next(p for p in query.recentProgress if p.numInputRows).stateOperators[0]


def test_cards_share_state_rows(spark, tmp_path):
    """A call of the state function costs far more than a row does, so there is none for each card."""
    assert 0 < _state_of_1000_cards(spark, tmp_path, scorer.score_stream).numRowsTotal <= scorer.USER_GROUPS


def test_idle_states_of_one_group_are_counted(spark, tmp_path):
    """Twice as many cards as groups pay once; one more goes on."""
    n = 2 * scorer.USER_GROUPS
    rows = [envelope(0, i, START + dt.timedelta(seconds=i), user_id=i + 2) for i in range(n)]
    rows += [envelope(0, n + i, START + dt.timedelta(hours=30 * (i + 1)), user_id=1) for i in range(6)]
    before = set(Path(work_root(spark)).glob("tripwire/stream_state_expiry/*"))
    scored = scorer.stream_state_expiry(spark, table_of(spark, tmp_path, rows), max_rows_per_trigger=n // 2)
    (run,) = set(Path(work_root(spark)).glob("tripwire/stream_state_expiry/*")) - before
    assert scored.count() == n + 6
    assert spark.read.parquet(str(run / "state_removed")).agg({"state_rows_removed": "sum"}).first()[0] == n


def test_expiring_states_read_each_message_once(spark, tmp_path):
    rows = [envelope(n % 3, n, START + dt.timedelta(seconds=n)) for n in range(12)]
    _, batches = scorer._drain_scored(spark, table_of(spark, tmp_path, rows), "expiring", ttl_ms=1_000, max_rows_per_trigger=6)
    assert sum(input_rows for _, input_rows, _ in batches) == 12
