"""Helpers for building small inputs and comparing results as multisets."""

import math

from tripwire.schemas import TRANSACTION

NYC = (40.7128, -74.0060)
LON = (51.5074, 0.1278)
SYD = (-33.8688, 151.2093)
T0 = 1704067200000


def txn(tid, user, amount, ts, point, currency="USD", merchant="m-1"):
    return (tid, user, float(amount), currency, ts, merchant, float(point[0]), float(point[1]))


def txns(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION)


def counted(spark, df):
    """``df``, and an accumulator that counts how many of its rows were computed."""
    from pyspark.sql import functions as F

    seen = spark.sparkContext.accumulator(0)

    def count(_):
        seen.add(1)
        return True

    return df.filter(F.udf(count, "boolean").asNondeterministic()(F.lit(1))), seen


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir):
    import duckdb

    con = duckdb.connect()
    for t in ["card_txns", "payment_events", "user_state", "alert_store", "case_outcomes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


SEQUENCE = [
    txn("a", 1, 50.00, T0, NYC),
    txn("b", 1, 3000.00, T0 + 1_800_000, LON),
    txn("c", 1, 2000.00, T0 + 3_600_000, LON),
    txn("d", 1, 10.00, T0 + 3_600_359, LON),
    txn("e", 1, 2000.01, T0 + 3_600_719, LON),
    txn("f", 1, 10.00, T0 + 28_800_719, SYD),
]
