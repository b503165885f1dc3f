"""Reference SQL (DuckDB dialect) for the batch scoring queries.

Each constant states what a query returns over views named after the landed
tables (``card_txns`` and so on). Tests run them in DuckDB and compare the
results with the Spark jobs. The run clock defaults to the latest landed
swipe time, as it does in the jobs.
"""

# Whether a row came without an id; such rows are last of their time.
GENERATED_SQL = "transaction_id LIKE 'gen-%'"
# Order of rows of one time: by the ids that they came with, and generated ones don't count.
LANDED_ORDER_SQL = f"{GENERATED_SQL}, CASE WHEN NOT {GENERATED_SQL} THEN transaction_id END"

# Valid landed transactions with defaults; ids generated as the job does.
VALID_TRANSACTIONS_SQL = """
WITH clock AS (SELECT max(timestamp_ms) AS now_ms FROM card_txns),
filled AS (
  SELECT transaction_id, user_id, amount, coalesce(currency, 'USD') AS currency,
         coalesce(timestamp_ms, (SELECT now_ms FROM clock)) AS timestamp_ms,
         merchant_id, latitude, longitude
  FROM card_txns
),
ided AS (
  SELECT coalesce(transaction_id,
           'gen-' || coalesce(CAST(user_id AS VARCHAR), '') || '-' || CAST(timestamp_ms AS VARCHAR) || '-' ||
           lpad(CAST(row_number() OVER (PARTITION BY user_id, timestamp_ms, transaction_id, amount, latitude, longitude,
                                          merchant_id, currency) AS VARCHAR), 10, '0') || '-' ||
           left(md5(concat_ws('|', merchant_id, currency, TRY_CAST(floor(amount * 1e6) AS BIGINT),
                              TRY_CAST(floor(latitude * 1e9) AS BIGINT), TRY_CAST(floor(longitude * 1e9) AS BIGINT))), 12)
         ) AS transaction_id,
         user_id, amount, currency, timestamp_ms, merchant_id, latitude, longitude
  FROM filled
)
SELECT * FROM ided
WHERE user_id IS NOT NULL AND amount IS NOT NULL AND merchant_id IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND amount > 0 AND NOT isnan(amount)
  AND NOT isnan(latitude) AND latitude BETWEEN -90 AND 90
  AND NOT isnan(longitude) AND longitude BETWEEN -180 AND 180
"""

# Each valid row with the previous row of its user in scoring order.
PREVIOUS_TRANSACTION_SQL = f"""
WITH v AS ({VALID_TRANSACTIONS_SQL})
SELECT *, timestamp_ms - last_ts_ms AS time_diff_ms FROM (
  SELECT v.*,
    lag(latitude) OVER w AS last_lat,
    lag(longitude) OVER w AS last_lon,
    lag(timestamp_ms) OVER w AS last_ts_ms
  FROM v
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, {LANDED_ORDER_SQL}, amount, latitude, longitude, merchant_id, currency, transaction_id)
)
"""

SPEED_EXPR = """
  CASE WHEN last_lat IS NULL OR last_lon IS NULL THEN 0.0
       WHEN time_diff_ms < 360 THEN 2400.0
       ELSE 2 * 6371.0088 * asin(sqrt(least(
              pow(sin((radians(latitude) - radians(last_lat)) / 2), 2)
              + cos(radians(last_lat)) * cos(radians(latitude))
                * pow(sin((radians(longitude) - radians(last_lon)) / 2), 2), 1.0)))
            / (time_diff_ms / 3600000.0)
  END
"""

# The flagship: one flag and one reason per valid row.
SCORE_TRANSACTIONS_SQL = f"""
WITH p AS ({PREVIOUS_TRANSACTION_SQL}),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh FROM p)
SELECT transaction_id, user_id, amount, currency, timestamp_ms, merchant_id, latitude, longitude,
       fraud_reason <> 'VALID' AS is_fraudulent, fraud_reason
FROM (
  SELECT *, CASE
      WHEN last_lat IS NOT NULL AND speed_kmh > 1200 THEN 'IMPOSSIBLE_SPEED_(' || printf('%.2f', speed_kmh) || 'km/h)'
      WHEN NOT isnan(amount) AND amount > 2000 THEN 'HIGH_AMOUNT_THRESHOLD'
      ELSE 'VALID' END AS fraud_reason
  FROM s
)
"""

# Amount rule alone; needs no history.
HIGH_AMOUNT_SQL = f"""
WITH v AS ({VALID_TRANSACTIONS_SQL})
SELECT transaction_id, user_id, amount, currency, NOT isnan(amount) AND amount > 2000 AS high_amount FROM v
"""

# Running position of each row in its user's order.
RUNNING_TXN_COUNT_SQL = f"""
WITH v AS ({VALID_TRANSACTIONS_SQL})
SELECT transaction_id, user_id, timestamp_ms,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY timestamp_ms, {LANDED_ORDER_SQL}, amount, latitude, longitude, merchant_id, currency, transaction_id) AS recent_txn_count
FROM v
"""

_DISTANCE = """
  CASE WHEN last_lat IS NULL OR last_lon IS NULL THEN NULL
       ELSE 2 * 6371.0088 * asin(sqrt(least(
              pow(sin((radians(latitude) - radians(last_lat)) / 2), 2)
              + cos(radians(last_lat)) * cos(radians(latitude))
                * pow(sin((radians(longitude) - radians(last_lon)) / 2), 2), 1.0)))
  END
"""

# Great-circle distance from the previous row.
TRAVEL_DISTANCE_SQL = f"""
WITH p AS ({PREVIOUS_TRANSACTION_SQL})
SELECT transaction_id, user_id, timestamp_ms, {_DISTANCE} AS distance_km FROM p
"""

# Apparent speed from the previous row, with the guard.
TRAVEL_SPEED_SQL = f"""
WITH p AS ({PREVIOUS_TRANSACTION_SQL})
SELECT transaction_id, user_id, timestamp_ms, time_diff_ms AS gap_ms, {SPEED_EXPR} AS speed_kmh FROM p
"""

# Speed strictly above 1200 km/h, only with a previous row.
IMPOSSIBLE_TRAVEL_SQL = f"""
WITH p AS ({PREVIOUS_TRANSACTION_SQL}),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh FROM p)
SELECT transaction_id, user_id, timestamp_ms, speed_kmh,
       last_lat IS NOT NULL AND last_lon IS NOT NULL AND speed_kmh > 1200 AS impossible
FROM s
"""

# Flagged rows of the scored set.
FRAUD_ONLY_SQL = f"SELECT * FROM ({SCORE_TRANSACTIONS_SQL}) WHERE is_fraudulent"

# Unflagged rows of the scored set.
VALID_ONLY_SQL = f"SELECT * FROM ({SCORE_TRANSACTIONS_SQL}) WHERE NOT is_fraudulent"

# UTC event time and date of every landed row.
EVENT_TIME_SQL = """
SELECT transaction_id, timestamp_ms, epoch_ms(timestamp_ms) AS event_time,
       CAST(epoch_ms(timestamp_ms) AS DATE) AS event_date
FROM card_txns
"""

# Valid rows with the previous row's id, merchant and amount as well.
_PREVIOUS_WITH_IDS = f"""
WITH v AS ({VALID_TRANSACTIONS_SQL})
SELECT *, timestamp_ms - last_ts_ms AS time_diff_ms FROM (
  SELECT v.*,
    lag(latitude) OVER w AS last_lat, lag(longitude) OVER w AS last_lon, lag(timestamp_ms) OVER w AS last_ts_ms,
    lag(transaction_id) OVER w AS last_id, lag(merchant_id) OVER w AS last_merchant, lag(amount) OVER w AS last_amount
  FROM v
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, {LANDED_ORDER_SQL}, amount, latitude, longitude, merchant_id, currency, transaction_id)
)
"""

# Every consecutive pair of a user's rows as a trip.
TRAVEL_LEGS_SQL = f"""
WITH p AS ({_PREVIOUS_WITH_IDS}),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh FROM p WHERE last_ts_ms IS NOT NULL)
SELECT user_id, last_id AS from_id, transaction_id AS to_id, last_lat AS from_lat, last_lon AS from_lon,
       latitude AS to_lat, longitude AS to_lon, last_ts_ms AS from_ts_ms, timestamp_ms AS to_ts_ms,
       time_diff_ms AS gap_ms, {_DISTANCE} AS distance_km, speed_kmh, speed_kmh > 1200 AS impossible
FROM s
"""

# Consecutive swipes under 360 ms apart.
REPEAT_SWIPE_PAIRS_SQL = f"""
WITH p AS ({_PREVIOUS_WITH_IDS})
SELECT user_id, last_id AS first_id, transaction_id AS second_id, time_diff_ms AS gap_ms,
       last_merchant = merchant_id AS same_merchant, last_amount = amount AS same_amount,
       last_lat = latitude AND last_lon = longitude AS same_place
FROM p WHERE time_diff_ms < 360
"""

# Speed verdict on rows paired with their previous point.
SPEED_CHECK_PAIRS_SQL = f"""
WITH p AS ({PREVIOUS_TRANSACTION_SQL}),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh FROM p)
SELECT transaction_id, user_id, last_lat IS NOT NULL AND last_lon IS NOT NULL AND speed_kmh > 1200 AS is_fraud, speed_kmh
FROM s
"""

# Every batch row scored against its user's saved state only.
SCORE_AGAINST_SNAPSHOT_SQL = f"""
WITH v AS ({VALID_TRANSACTIONS_SQL}),
p AS (
  SELECT v.*,
    CASE WHEN s.last_lat IS NOT NULL AND s.last_lon IS NOT NULL AND s.last_ts_ms IS NOT NULL THEN s.last_lat END AS last_lat,
    CASE WHEN s.last_lat IS NOT NULL AND s.last_lon IS NOT NULL AND s.last_ts_ms IS NOT NULL THEN s.last_lon END AS last_lon,
    CASE WHEN s.last_lat IS NOT NULL AND s.last_lon IS NOT NULL AND s.last_ts_ms IS NOT NULL THEN s.last_ts_ms END AS last_ts_ms
  FROM v LEFT JOIN user_state s USING (user_id)),
q AS (SELECT *, timestamp_ms - last_ts_ms AS time_diff_ms FROM p),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh FROM q)
SELECT transaction_id, user_id, amount, currency, timestamp_ms, merchant_id, latitude, longitude,
       fraud_reason <> 'VALID' AS is_fraudulent, fraud_reason
FROM (
  SELECT *, CASE
      WHEN last_lat IS NOT NULL AND speed_kmh > 1200 THEN 'IMPOSSIBLE_SPEED_(' || printf('%.2f', speed_kmh) || 'km/h)'
      WHEN NOT isnan(amount) AND amount > 2000 THEN 'HIGH_AMOUNT_THRESHOLD'
      ELSE 'VALID' END AS fraud_reason
  FROM s
)
"""

_NOW_SECONDS_MS = "(SELECT (max(timestamp_ms) // 1000) * 1000 FROM card_txns)"

# The job clock cut to whole seconds on every landed row.
PROCESSING_TIME_SQL = f"""
SELECT transaction_id, {_NOW_SECONDS_MS} AS processing_time_ms, epoch_ms({_NOW_SECONDS_MS}) AS processing_time
FROM card_txns
"""

# The eleven-column enriched record.
ENRICHED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, user_id, amount, timestamp_ms, latitude, longitude, is_fraudulent, fraud_reason,
       {_NOW_SECONDS_MS} AS processing_time_ms, epoch_ms(timestamp_ms) AS timestamp,
       epoch_ms({_NOW_SECONDS_MS}) AS processing_time
FROM ({SCORE_TRANSACTIONS_SQL})
"""


def _millis_text(ms: str) -> str:
    return (
        f"strftime(epoch_ms({ms}), '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN {ms} % 1000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST({ms} % 1000 AS VARCHAR), 3, '0'), '0') END"
    )


# Flagged enriched rows as all-text alert records.
FRAUD_ALERTS_SQL = f"""
SELECT 'fraud:' || transaction_id AS key, CAST(user_id AS VARCHAR) AS user_id_str, fraud_reason,
       {_millis_text("timestamp_ms")} AS timestamp, {_millis_text("processing_time_ms")} AS processing_time
FROM ({ENRICHED_TRANSACTIONS_SQL}) WHERE is_fraudulent
"""

# Flagship scoring with the default minimum distance of 0.
SCORE_WITH_MIN_DISTANCE_SQL = SCORE_TRANSACTIONS_SQL

# Flagship scoring that forgets history after six idle hours; the count restarts.
SCORE_WITH_STATE_EXPIRY_SQL = f"""
WITH p AS ({PREVIOUS_TRANSACTION_SQL}),
n AS (SELECT *, row_number() OVER w AS pos,
             time_diff_ms IS NOT NULL AND time_diff_ms > 21600000 AS expired
      FROM p
      WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, {LANDED_ORDER_SQL}, amount, latitude, longitude, merchant_id, currency, transaction_id)),
m AS (SELECT *, max(CASE WHEN expired OR last_ts_ms IS NULL THEN pos END) OVER (
               PARTITION BY user_id ORDER BY timestamp_ms, {LANDED_ORDER_SQL}, amount, latitude, longitude, merchant_id, currency, transaction_id
               ROWS UNBOUNDED PRECEDING) AS restart_pos
      FROM n),
e AS (SELECT transaction_id, user_id, amount, currency, timestamp_ms, merchant_id, latitude, longitude,
             CASE WHEN expired THEN NULL ELSE last_lat END AS last_lat,
             CASE WHEN expired THEN NULL ELSE last_lon END AS last_lon,
             CASE WHEN expired THEN NULL ELSE time_diff_ms END AS time_diff_ms,
             pos - restart_pos + 1 AS recent_txn_count
      FROM m),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh FROM e)
SELECT transaction_id, user_id, amount, currency, timestamp_ms, merchant_id, latitude, longitude,
       fraud_reason <> 'VALID' AS is_fraudulent, fraud_reason, recent_txn_count
FROM (
  SELECT *, CASE
      WHEN last_lat IS NOT NULL AND speed_kmh > 1200 THEN 'IMPOSSIBLE_SPEED_(' || printf('%.2f', speed_kmh) || 'km/h)'
      WHEN NOT isnan(amount) AND amount > 2000 THEN 'HIGH_AMOUNT_THRESHOLD'
      ELSE 'VALID' END AS fraud_reason
  FROM s
)
"""
