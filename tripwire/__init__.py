"""tripwire: card-payment fraud scoring on Spark.

The library decodes and validates transaction events, keeps each card
holder's last known position and activity, flags impossible travel and
unusually high amounts, and writes an enriched Parquet lake and keyed
alerts. Every rule is a Spark Column expression, so batch jobs and
Structured Streaming share one definition of the rules.
"""

__version__ = "0.1.0"
