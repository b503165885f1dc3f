"""Enforcement of the transaction contract over whole tables and streams.

Defaults fill the three optional fields, checks produce the contract's
messages, and quarantine splits rows into accepted and rejected ones with every
violation listed in field order. All of it is column expressions: one pass,
no shuffle.
"""

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.time import instant_ms
from tripwire.schemas import (
    AMOUNT_MESSAGE,
    CONTENT_ORDER,
    CORRUPT_MESSAGE,
    DEFAULT_CURRENCY,
    ID_GENERATED,
    LATITUDE_MESSAGE,
    LONGITUDE_MESSAGE,
    REQUIRED_FIELDS,
    TXN_FIELDS,
)
from tripwire.sources.payloads import decode_envelopes


def now_millis() -> int:
    return int(time.time() * 1000)


# ---------------------------------------------------------------- checks


def amount_error(amount="amount") -> Column:
    """Message when the amount is present and not positive (NaN included)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a.isNotNull() & ((a <= 0) | F.isnan(a)), F.lit(AMOUNT_MESSAGE))


def latitude_error(lat="latitude") -> Column:
    """Message when the latitude is present and outside [-90, 90] or NaN."""
    c = F.col(lat) if isinstance(lat, str) else lat
    return F.when(c.isNotNull() & (F.isnan(c) | (c < -90) | (c > 90)), F.lit(LATITUDE_MESSAGE))


def longitude_error(lon="longitude") -> Column:
    """Message when the longitude is present and outside [-180, 180] or NaN."""
    c = F.col(lon) if isinstance(lon, str) else lon
    return F.when(c.isNotNull() & (F.isnan(c) | (c < -180) | (c > 180)), F.lit(LONGITUDE_MESSAGE))


_RANGE_CHECKS = {"amount": amount_error, "latitude": latitude_error, "longitude": longitude_error}


def check_amount(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "amount", amount_error().alias("amount_error"))


def check_latitude(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "latitude", latitude_error().alias("latitude_error"))


def check_longitude(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "longitude", longitude_error().alias("longitude_error"))


# ---------------------------------------------------------------- feed


def fill_feed_defaults(decoded: DataFrame) -> DataFrame:
    """Defaults for decoded feed rows; corrupt rows pass unchanged.

    A missing id becomes ``topic-partition-offset`` so that a replay gives the
    same id; a missing currency becomes USD; a missing time becomes the broker
    time in whole epoch milliseconds.
    """
    ok = ~F.col("is_corrupt")
    replay_id = F.concat_ws(
        "-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")
    )
    return decoded.withColumns(
        {
            "transaction_id": F.when(ok & F.col("transaction_id").isNull(), replay_id).otherwise(
                F.col("transaction_id")
            ),
            "currency": F.when(ok & F.col("currency").isNull(), F.lit(DEFAULT_CURRENCY)).otherwise(
                F.col("currency")
            ),
            "timestamp_ms": F.when(
                ok & F.col("timestamp_ms").isNull(), instant_ms(F.col("broker_time"))
            ).otherwise(F.col("timestamp_ms")),
        }
    )


def _type_violations() -> list:
    """Per field: '<field>: wrong type' or '<field>: required' (the latter for required fields)."""
    out = []
    for name in TXN_FIELDS:
        wrong = F.col("_wrong_" + name)
        msg = F.when(wrong, F.lit(f"{name}: wrong type"))
        if name in REQUIRED_FIELDS:
            msg = msg.when(F.col(name).isNull(), F.lit(f"{name}: required"))
        out.append((name, msg))
    return out


def conform_feed(envelopes: DataFrame, extra_text_fields=()) -> DataFrame:
    """Lenient decode, defaults and type/required violations (no range checks)."""
    decoded = fill_feed_defaults(decode_envelopes(envelopes, lenient=True, extra_text_fields=extra_text_fields))
    messages = [m for _, m in _type_violations()]
    violations = F.when(
        F.col("is_corrupt"), F.array(F.lit(CORRUPT_MESSAGE))
    ).otherwise(F.array_compact(F.array(*messages)))
    keep = ["topic", "partition", "offset", "broker_time"] + TXN_FIELDS + list(extra_text_fields)
    return decoded.select(*keep, violations.alias("violations"))


def validate_feed(envelopes: DataFrame, extra_text_fields=(), carry=()) -> DataFrame:
    """Every envelope with its violations, in field order, and ``accepted``. Envelope columns in ``carry`` stay."""
    decoded = fill_feed_defaults(
        decode_envelopes(envelopes, lenient=True, extra_text_fields=extra_text_fields, keep=carry)
    )
    messages = []
    for name, msg in _type_violations():
        messages.append(msg)
        if name in _RANGE_CHECKS:
            messages.append(_RANGE_CHECKS[name](name))
    violations = F.when(
        F.col("is_corrupt"), F.array(F.lit(CORRUPT_MESSAGE))
    ).otherwise(F.array_compact(F.array(*messages)))
    keep = ["topic", "partition", "offset", "broker_time"] + TXN_FIELDS + list(extra_text_fields) + list(carry)
    return (
        decoded.select(*keep, violations.alias("violations"))
        .withColumn("accepted", F.size("violations") == 0)
        .select(*keep, "accepted", "violations")
    )


def materialized_rows(df: DataFrame) -> DataFrame:
    """The same rows, behind a plan boundary that filters cannot be pushed through.

    Catalyst pushes a filter below the projections it reads from by inlining
    their expressions. For a filter on the validation result that would inline
    the JSON parse and its coercions many times over. Passing the rows through
    a one-element ``inline`` generator keeps the decode evaluated once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def accepted_feed(envelopes: DataFrame, extra_text_fields=()) -> DataFrame:
    """Accepted feed rows only, without the validation columns."""
    keep = ["topic", "partition", "offset", "broker_time"] + TXN_FIELDS + list(extra_text_fields)
    checked = materialized_rows(validate_feed(envelopes, extra_text_fields))
    return checked.filter("accepted").select(*keep)


# ---------------------------------------------------------------- landed tables


def generated_id(repeat: Column) -> Column:
    """``gen-<user>-<time>-<n>-<digest>`` for a row without an id; n numbers rows of equal content, and the digest is that of the content."""
    content = F.concat_ws(
        "|", "merchant_id", "currency", F.floor(F.col("amount") * 1e6), F.floor(F.col("latitude") * 1e9), F.floor(F.col("longitude") * 1e9)
    )
    return F.concat_ws(
        "-",
        F.lit("gen"),
        F.coalesce(F.col("user_id").cast("string"), F.lit("")),
        F.col("timestamp_ms").cast("string"),
        F.lpad(repeat.cast("string"), 10, "0"),
        F.left(F.md5(content), F.lit(12)),
    )


def _without_ids(txns: DataFrame, now_ms: int) -> DataFrame:
    """All defaults but the id: a null currency becomes USD and a null time the run clock; ``id_generated`` marks rows that need an id."""
    filled = {
        "currency": F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)),
        "timestamp_ms": F.coalesce(F.col("timestamp_ms"), F.lit(int(now_ms)).cast("bigint")),
        ID_GENERATED: F.col("transaction_id").isNull(),
    }
    return txns.withColumns(filled).select(*TXN_FIELDS, ID_GENERATED)


def fill_landed_defaults(txns: DataFrame, now_ms: int) -> DataFrame:
    """Defaults for typed, landed transaction rows, marked with ``id_generated`` where that is so.

    Generated ids (see :func:`generated_id`) follow from the content, so that a rerun gives the same ones.
    """
    filled = _without_ids(txns, now_ms)
    repeat = F.row_number().over(Window.partitionBy(*CONTENT_ORDER, "user_id").orderBy("user_id"))
    missing = filled.filter(ID_GENERATED).withColumn("transaction_id", generated_id(repeat))
    return filled.filter(~F.col(ID_GENERATED)).unionByName(missing)


def landed_violations() -> Column:
    messages = []
    for name in TXN_FIELDS:
        if name in REQUIRED_FIELDS:
            messages.append(F.when(F.col(name).isNull(), F.lit(f"{name}: required")))
        if name in _RANGE_CHECKS:
            messages.append(_RANGE_CHECKS[name](name))
    return F.array_compact(F.array(*messages))


def validate_landed(txns: DataFrame, now_ms: int) -> DataFrame:
    """Landed rows with defaults, ``violations`` and ``accepted``."""
    v = landed_violations()
    return (
        fill_landed_defaults(txns, now_ms)
        .withColumn("violations", v)
        .withColumn("accepted", F.size("violations") == 0)
    )


def accepted_without_ids(txns: DataFrame, now_ms: int) -> DataFrame:
    """Accepted landed rows with defaults, where missing ids are still null; :func:`tripwire.operators.history.with_previous` fills them."""
    return _without_ids(txns, now_ms).filter(F.size(landed_violations()) == 0)


def valid_transactions(txns: DataFrame, now_ms: int) -> DataFrame:
    """Accepted landed rows with defaults and ``id_generated``: the input of batch scoring."""
    return validate_landed(txns, now_ms).filter("accepted").select(*TXN_FIELDS, ID_GENERATED)
