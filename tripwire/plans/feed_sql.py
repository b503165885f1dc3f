"""Reference SQL (DuckDB dialect) for feed-health queries over ``payment_events``."""

# Offset range, gaps and doubly landed offsets per topic partition.
OFFSET_GAP_CHECK_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM payment_events GROUP BY topic, "partition"
"""

# One envelope per distinct (key, value): the earliest copy and the number of copies.
DEDUPE_REDELIVERED_SQL = """
SELECT key, value, r.topic, r."partition", r."offset", r."timestamp", r."timestampType", copies FROM (
  SELECT key, value,
         arg_min({'topic': topic, 'partition': "partition", 'offset': "offset", 'timestamp': "timestamp",
                  'timestampType': "timestampType"}, ("timestamp", "partition", "offset")) AS r,
         count(*) AS copies
  FROM payment_events GROUP BY key, value)
"""

# Load, distinct keys, share and hot key per topic partition.
PARTITION_SKEW_SQL = """
WITH k AS (SELECT "partition", CAST(key AS VARCHAR) AS k, count(*) AS n FROM payment_events GROUP BY 1, 2),
top AS (SELECT "partition", k AS top_key, n AS top_key_messages FROM (
          SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY n DESC, k) AS r FROM k WHERE k IS NOT NULL)
        WHERE r = 1),
s AS (SELECT "partition", sum(n)::BIGINT AS messages, count(k) AS distinct_keys,
             coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_key_messages FROM k GROUP BY 1)
SELECT s."partition", messages, distinct_keys, messages / (SELECT count(*) FROM payment_events) AS share,
       top_key, top_key_messages, null_key_messages
FROM s LEFT JOIN top USING ("partition")
"""
