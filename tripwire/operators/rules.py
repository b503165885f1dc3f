"""The fraud rules as Column expressions, shared by batch and streaming.

Impossible travel is checked first, then a high amount; the first rule that
matches gives the reason, otherwise the row is VALID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.functions.geo import haversine_km, travel_speed_kmh
from tripwire.schemas import (
    EARTH_RADIUS_KM,
    HIGH_AMOUNT_LIMIT,
    HIGH_AMOUNT_REASON,
    MAX_SPEED_KMH,
    SPEED_REASON_PREFIX,
    VALID,
)


def has_previous() -> Column:
    return F.col("last_lat").isNotNull() & F.col("last_lon").isNotNull()


def distance_from_previous(radius_km: float = EARTH_RADIUS_KM) -> Column:
    return haversine_km("last_lat", "last_lon", "latitude", "longitude", radius_km)


def speed_from_previous(
    max_speed_kmh: float = MAX_SPEED_KMH, min_distance_km: float = 0.0, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    return travel_speed_kmh(
        distance_from_previous(radius_km), "time_diff_ms", has_previous(), max_speed_kmh, min_distance_km
    )


def impossible_travel(speed: Column, max_speed_kmh: float = MAX_SPEED_KMH) -> Column:
    """Speed strictly above the limit, only for rows with a previous point."""
    return has_previous() & (speed > F.lit(float(max_speed_kmh)))


def high_amount(amount="amount", limit: float = HIGH_AMOUNT_LIMIT) -> Column:
    """Amount strictly above the limit, in any currency; NaN never qualifies."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return ~F.isnan(a) & (a > F.lit(float(limit)))


def speed_reason(speed: Column) -> Column:
    """'IMPOSSIBLE_SPEED_(<speed>km/h)' with two correctly rounded decimals and no grouping."""
    return F.concat(
        F.lit(SPEED_REASON_PREFIX), F.call_function("format_number", speed, F.lit("0.00")), F.lit("km/h)")
    )


def score(
    df: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    amount_limit: float = HIGH_AMOUNT_LIMIT,
    min_distance_km: float = 0.0,
    radius_km: float = EARTH_RADIUS_KM,
    keep_speed: bool = False,
) -> DataFrame:
    """Add ``is_fraudulent`` and ``fraud_reason`` to rows that carry their previous point.

    Expects ``last_lat``, ``last_lon`` and ``time_diff_ms``. With
    ``keep_speed`` the intermediate ``speed_kmh`` column is kept.
    """
    scored = df.withColumn("speed_kmh", speed_from_previous(max_speed_kmh, min_distance_km, radius_km))
    speed = F.col("speed_kmh")
    reason = (
        F.when(impossible_travel(speed, max_speed_kmh), speed_reason(speed))
        .when(high_amount("amount", amount_limit), F.lit(HIGH_AMOUNT_REASON))
        .otherwise(F.lit(VALID))
    )
    scored = scored.withColumn("fraud_reason", reason).withColumn(
        "is_fraudulent", F.col("fraud_reason") != F.lit(VALID)
    )
    return scored if keep_speed else scored.drop("speed_kmh")


def rule_of(reason="fraud_reason") -> Column:
    """Rule name of a reason: IMPOSSIBLE_SPEED, HIGH_AMOUNT_THRESHOLD or VALID."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return F.when(r.startswith(SPEED_REASON_PREFIX), F.lit("IMPOSSIBLE_SPEED")).otherwise(r)
