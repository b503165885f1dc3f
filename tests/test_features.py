"""Features without hindsight, against a comparison of every transaction with every decision."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import NYC, T0, multiset, txn, txns
from tripwire.functions.text import merchant_key
from tripwire.operators.contract import landed_violations
from tripwire.plans.features import FEATURE_COLUMNS, features_before, point_in_time_features
from tripwire.sources.tables import read_case_outcomes, read_transactions

CASES = "transaction_id string, user_id long, outcome string, is_fraud boolean, decided_at timestamp"


def _expected(txn_rows, cases):
    valid = txn_rows.filter(F.size(landed_violations()) == 0)
    rows = valid.select("transaction_id", "user_id", "timestamp_ms", merchant_key("merchant_id")).collect()
    first_paid, decisions = {}, {}
    for txn_id, user, ts, merchant in rows:
        if ts is not None:
            at = first_paid.setdefault((txn_id, user), {})
            at[merchant] = min(ts, at.get(merchant, ts))
    for txn_id, user, outcome, fraud, micros in cases.withColumn("decided_at", F.unix_micros("decided_at")).collect():
        decisions.setdefault(txn_id, []).append((-micros, not fraud, outcome, user))
    out = []
    for txn_id, user, ts, merchant in rows:
        counts = [0, 0, 0, 0]
        for reviewed, made in decisions.items() if ts is not None else ():
            known = sorted(d for d in made if -d[0] < ts * 1000)
            if known:
                _, genuine, _, card = known[0]
                if card == user:
                    counts[0] += 1
                    counts[1] += not genuine
                if first_paid.get((reviewed, card), {}).get(merchant, ts) < ts:
                    counts[2] += 1
                    counts[3] += not genuine
        out.append((txn_id, user, ts, *(counts if ts is not None else [None] * 4)))
    return multiset(out)


def test_changed_decisions_ties_and_repeated_rows(spark):
    pick = random.Random(3)
    rows = [txn(f"t{i % 40}", i % 4, 5, T0 + 1000 * pick.randrange(9000), NYC, merchant=pick.choice(["m", " M ", "n", "o"])) for i in range(300)]
    rows += rows[:20] + [txn("t1", 1, 5, None, NYC), txn(None, 1, 5, T0 + 5_000_000, NYC), txn("t2", 2, -5, T0, NYC)]
    start = dt.datetime.fromtimestamp(T0 / 1000, dt.timezone.utc)
    cases = {
        (f"t{pick.randrange(40)}", pick.randrange(4), pick.choice("ab"), pick.random() < 0.5, start + dt.timedelta(seconds=pick.randrange(0, 9000, 300)))
        for _ in range(200)
    }
    landed, decided = txns(spark, rows), spark.createDataFrame(sorted(cases), CASES)
    found = features_before(landed, decided)
    assert found.columns == FEATURE_COLUMNS
    assert multiset(found.collect()) == _expected(landed, decided)
    assert max(r["merchant_frauds"] or 0 for r in found.collect()) > 3


def test_landed_tables(spark, odd):
    found = multiset(point_in_time_features(spark, odd).collect())
    assert found == _expected(read_transactions(spark, odd), read_case_outcomes(spark, odd))
    assert any(r[3] for r in found) and any(r[5] for r in found)
