"""Reference SQL (DuckDB dialect) for the state tables."""

from tripwire.plans.scoring_sql import GENERATED_SQL, LANDED_ORDER_SQL, SCORE_TRANSACTIONS_SQL, SPEED_EXPR, VALID_TRANSACTIONS_SQL

# Each user's last point in scoring order and the row count.
USER_STATE_SNAPSHOT_SQL = f"""
WITH v AS ({VALID_TRANSACTIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, {GENERATED_SQL} DESC, CASE WHEN NOT {GENERATED_SQL} THEN transaction_id END DESC,
                 amount DESC, latitude DESC, longitude DESC, merchant_id DESC, currency DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n
      FROM v)
SELECT user_id, latitude AS last_lat, longitude AS last_lon, timestamp_ms AS last_ts_ms, n AS recent_txn_count
FROM r WHERE rn = 1
"""

# Saved states idle at most six hours at the state table's latest time.
PRUNE_IDLE_STATE_SQL = """
SELECT user_id, last_lat, last_lon, last_ts_ms, recent_txn_count FROM user_state
WHERE last_ts_ms IS NOT NULL AND (SELECT max(last_ts_ms) FROM user_state) - last_ts_ms <= 21600000
"""

# Each user's state just before the run clock (the latest landed swipe time).
USER_STATE_AS_OF_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_TRANSACTIONS_SQL}) WHERE timestamp_ms < (SELECT max(timestamp_ms) FROM card_txns)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, {GENERATED_SQL} DESC, CASE WHEN NOT {GENERATED_SQL} THEN transaction_id END DESC,
                 amount DESC, latitude DESC, longitude DESC, merchant_id DESC, currency DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n
      FROM v)
SELECT user_id, latitude AS last_lat, longitude AS last_lon, timestamp_ms AS last_ts_ms, n AS recent_txn_count
FROM r WHERE rn = 1
"""

_REASON = """CASE
      WHEN last_lat IS NOT NULL AND last_lon IS NOT NULL AND speed_kmh > 1200
        THEN 'IMPOSSIBLE_SPEED_(' || printf('%.2f', speed_kmh) || 'km/h)'
      WHEN NOT isnan(amount) AND amount > 2000 THEN 'HIGH_AMOUNT_THRESHOLD'
      ELSE 'VALID' END"""

# A batch scored with each user's saved state as the row before its first one.
INCREMENTAL_SCORE_WITH_STATE_SQL = f"""
WITH v AS ({VALID_TRANSACTIONS_SQL}),
seeded AS (
  SELECT 1 AS is_row, transaction_id, user_id, amount, currency, timestamp_ms, merchant_id, latitude, longitude,
         0 AS seed_count FROM v
  UNION ALL
  SELECT 0, NULL, user_id, NULL, NULL,
         CASE WHEN last_lat IS NOT NULL AND last_lon IS NOT NULL AND last_ts_ms IS NOT NULL THEN last_ts_ms END,
         NULL,
         CASE WHEN last_lat IS NOT NULL AND last_lon IS NOT NULL AND last_ts_ms IS NOT NULL THEN last_lat END,
         CASE WHEN last_lat IS NOT NULL AND last_lon IS NOT NULL AND last_ts_ms IS NOT NULL THEN last_lon END,
         recent_txn_count
  FROM user_state),
p AS (
  SELECT *, lag(latitude) OVER w AS last_lat, lag(longitude) OVER w AS last_lon, lag(timestamp_ms) OVER w AS last_ts_ms,
         sum(seed_count) OVER (PARTITION BY user_id) + sum(is_row) OVER (w ROWS UNBOUNDED PRECEDING) AS recent_txn_count
  FROM seeded
  WINDOW w AS (PARTITION BY user_id ORDER BY is_row, timestamp_ms, {LANDED_ORDER_SQL}, amount, latitude, longitude, merchant_id, currency, transaction_id)),
q AS (SELECT *, timestamp_ms - last_ts_ms AS time_diff_ms FROM p WHERE is_row = 1),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh FROM q),
r AS (SELECT *, {_REASON} AS fraud_reason FROM s)
SELECT transaction_id, user_id, amount, currency, timestamp_ms, merchant_id, latitude, longitude,
       fraud_reason <> 'VALID' AS is_fraudulent, fraud_reason, CAST(recent_txn_count AS BIGINT) AS recent_txn_count
FROM r
"""

# Day by day scoring seeded by the state the previous day left: equal to the incremental run.
DAILY_STATE_ROLLFORWARD_SQL = f"""
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS day, * FROM ({INCREMENTAL_SCORE_WITH_STATE_SQL})
"""

# The flagship's rows of the last seven UTC days up to the run clock.
RESCORE_DATE_RANGE_SQL = f"""
WITH bounds AS (SELECT (max(timestamp_ms) // 86400000 + 1) * 86400000 AS to_ms FROM card_txns)
SELECT * FROM ({SCORE_TRANSACTIONS_SQL})
WHERE timestamp_ms >= (SELECT to_ms FROM bounds) - 7 * 86400000 AND timestamp_ms < (SELECT to_ms FROM bounds)
"""
