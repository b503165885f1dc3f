"""Time columns computed from epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: The largest whole number of milliseconds that a timestamp, which counts microseconds, can hold.
MAX_MS = (2**63 - 1) // 1000


def _in_range(ms: Column) -> Column:
    return F.when(ms.between(-MAX_MS, MAX_MS), ms)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms) -> Column:
    """UTC instant ``ms`` milliseconds after the epoch, kept to the millisecond; null beyond what a timestamp can hold."""
    return F.timestamp_millis(_in_range(_col(ms)))


def epoch_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value; null beyond what a timestamp can hold."""
    return F.date_from_unix_date(F.floor(_in_range(_col(ms)) / F.lit(MS_PER_DAY)).cast("int"))


def instant_ms(ts) -> Column:
    """Whole epoch milliseconds of a timestamp (truncating sub-millisecond digits)."""
    return F.unix_millis(_col(ts))


def processing_time_ms(now_ms: int) -> Column:
    """The job clock cut to whole seconds, as epoch milliseconds."""
    return F.lit((int(now_ms) // 1000) * 1000).cast("bigint")
