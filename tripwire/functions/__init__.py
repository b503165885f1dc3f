"""Column-level functions: geometry, time and text normalisation.

Everything here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so it runs inside whole-stage code generation.
"""

from tripwire.functions.geo import haversine_km, travel_speed_kmh
from tripwire.functions.text import currency_code, merchant_key, millis_text
from tripwire.functions.time import epoch_day, event_time, processing_time_ms

__all__ = [
    "haversine_km",
    "travel_speed_kmh",
    "currency_code",
    "merchant_key",
    "millis_text",
    "epoch_day",
    "event_time",
    "processing_time_ms",
]
