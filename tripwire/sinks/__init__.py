"""Sinks: the partitioned Parquet lake, keyed tables (alerts) and quarantine folders.

Every write is idempotent: a rerun or a replayed micro-batch replaces what
the same run or batch wrote before instead of adding to it.
"""
