"""Great-circle distance and apparent travel speed as Columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwire.schemas import EARTH_RADIUS_KM, GUARD_MS, MAX_SPEED_KMH


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    Null when any coordinate is null. The inner term is clamped to 1 so that
    rounding near antipodes never yields NaN from ``asin``.
    """
    cols = [_col(c) for c in (lat1, lon1, lat2, lon2)]
    known = cols[0].isNotNull() & cols[1].isNotNull() & cols[2].isNotNull() & cols[3].isNotNull()
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in cols)
    half = (
        F.pow(F.sin((lat2 - lat1) / 2), 2)
        + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    )
    # least() skips nulls, so the null test must come first.
    return F.when(known, F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def travel_speed_kmh(
    distance_km,
    gap_ms,
    has_previous,
    max_speed_kmh: float = MAX_SPEED_KMH,
    min_distance_km: float = 0.0,
) -> Column:
    """Apparent speed from the previous point.

    0 without a previous point. A gap under 360 ms (zero and negative gaps
    included) reports twice the limit whatever the distance, unless the
    distance is below ``min_distance_km``, which then reports 0. Otherwise
    distance over elapsed hours. The division only runs in its own branch, so
    ANSI mode never sees a zero divisor.
    """
    distance_km, gap_ms, has_previous = _col(distance_km), _col(gap_ms), _col(has_previous)
    in_guard = gap_ms < F.lit(GUARD_MS)
    guard_speed = F.lit(2.0 * max_speed_kmh)
    if min_distance_km > 0:
        guard_speed = F.when(distance_km < F.lit(float(min_distance_km)), F.lit(0.0)).otherwise(
            guard_speed
        )
    return (
        F.when(~has_previous, F.lit(0.0))
        .when(in_guard, guard_speed)
        .otherwise(distance_km / (gap_ms.cast("double") / F.lit(3_600_000.0)))
    )
