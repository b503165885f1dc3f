"""Reference SQL (DuckDB dialect) for the reports, over views named after the landed tables."""

from tripwire.plans.scoring_sql import (
    SPEED_EXPR,
    PREVIOUS_TRANSACTION_SQL,
    SCORE_TRANSACTIONS_SQL,
    VALID_TRANSACTIONS_SQL,
)

# Per UTC day: rows scored and rows flagged by each rule.
DAILY_ALERT_SUMMARY_SQL = f"""
WITH s AS ({SCORE_TRANSACTIONS_SQL})
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS day,
       count(*) AS transactions,
       count(*) FILTER (WHERE starts_with(fraud_reason, 'IMPOSSIBLE_SPEED_(')) AS impossible_speed,
       count(*) FILTER (WHERE fraud_reason = 'HIGH_AMOUNT_THRESHOLD') AS high_amount,
       count(*) FILTER (WHERE fraud_reason = 'VALID') AS valid,
       count(*) FILTER (WHERE fraud_reason <> 'VALID') AS flagged,
       count(*) FILTER (WHERE fraud_reason <> 'VALID') / count(*) AS flag_rate
FROM s GROUP BY 1
"""

# Totals per rule outcome.
ALERT_REASON_COUNTS_SQL = f"""
WITH s AS ({SCORE_TRANSACTIONS_SQL})
SELECT CASE WHEN starts_with(fraud_reason, 'IMPOSSIBLE_SPEED_(') THEN 'IMPOSSIBLE_SPEED' ELSE fraud_reason END AS rule,
       count(*) AS transactions, count(DISTINCT user_id) AS users, sum(amount) AS total_amount
FROM s GROUP BY 1
"""

# The twenty users with the most flagged rows.
TOP_FLAGGED_USERS_SQL = f"""
WITH s AS ({SCORE_TRANSACTIONS_SQL}),
u AS (SELECT user_id, count(*) FILTER (WHERE is_fraudulent) AS flagged, count(*) AS transactions
      FROM s GROUP BY user_id HAVING count(*) FILTER (WHERE is_fraudulent) > 0)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, user_id) AS INTEGER) AS rank,
       user_id, flagged, transactions, flagged / transactions AS share
FROM u ORDER BY flagged DESC, user_id LIMIT 20
"""

# Activity per one-degree cell.
GEO_CELL_ACTIVITY_SQL = f"""
WITH s AS ({SCORE_TRANSACTIONS_SQL})
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS transactions, count(*) FILTER (WHERE is_fraudulent) AS flagged,
       count(DISTINCT user_id) AS users
FROM s GROUP BY 1, 2
"""

_VALID = VALID_TRANSACTIONS_SQL

# Merchant names matched regardless of case and spacing.
MERCHANT_KEY_EXPR = (
    "replace(replace(lower(regexp_replace(regexp_replace(merchant_id, '[\\s\\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')),"
    " 'ß', 'ss'), 'ς', 'σ')"
)
_CURRENCY_CODE = "upper(regexp_replace(currency, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))"

# Per merchant: rows, flags and flag rate.
MERCHANT_ALERT_RATES_SQL = f"""
WITH s AS ({SCORE_TRANSACTIONS_SQL})
SELECT {MERCHANT_KEY_EXPR} AS merchant_key, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraudulent) AS flagged,
       count(*) FILTER (WHERE fraud_reason = 'HIGH_AMOUNT_THRESHOLD') AS high_amount,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE is_fraudulent) / count(*) AS flag_rate
FROM s GROUP BY 1
"""

# The ten busiest merchants by valid transactions.
TOP_MERCHANTS_BY_COUNT_SQL = f"""
WITH v AS ({_VALID}),
m AS (SELECT {MERCHANT_KEY_EXPR} AS merchant_key, count(*) AS transactions, count(DISTINCT user_id) AS users
      FROM v GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, merchant_key) AS INTEGER) AS rank,
       merchant_key, transactions, users
FROM m ORDER BY transactions DESC, merchant_key LIMIT 10
"""

# Amounts per currency code.
CURRENCY_AMOUNT_SUMMARY_SQL = f"""
WITH v AS ({_VALID})
SELECT {_CURRENCY_CODE} AS currency_code, count(*) AS transactions, sum(amount) AS total_amount,
       max(amount) AS max_amount, count(*) FILTER (WHERE amount > 2000) AS above_2000
FROM v GROUP BY 1
"""

# Per user, day and currency: count, spend, largest amount, distinct merchants.
USER_DAILY_SPEND_SQL = f"""
WITH v AS ({_VALID})
SELECT user_id, CAST(epoch_ms(timestamp_ms) AS DATE) AS day, {_CURRENCY_CODE} AS currency_code,
       count(*) AS transactions, sum(amount) AS total_amount, max(amount) AS max_amount,
       count(DISTINCT {MERCHANT_KEY_EXPR}) AS merchants
FROM v GROUP BY 1, 2, 3
"""

# Active and first-seen card holders per day.
NEW_USERS_PER_DAY_SQL = f"""
WITH v AS (SELECT user_id, CAST(epoch_ms(timestamp_ms) AS DATE) AS day FROM ({_VALID})),
a AS (SELECT day, count(DISTINCT user_id) AS active_users FROM v GROUP BY day),
f AS (SELECT user_id, min(day) AS day FROM v GROUP BY user_id),
n AS (SELECT day, count(*) AS new_users FROM f WHERE user_id NOT IN (SELECT user_id FROM user_state) GROUP BY day)
SELECT a.day, active_users, coalesce(new_users, 0) AS new_users FROM a LEFT JOIN n USING (day)
"""

# Ids landed with different contents.
CONFLICTING_TRANSACTION_IDS_SQL = """
WITH versions AS (
  SELECT transaction_id, user_id, amount, currency, timestamp_ms, merchant_id, latitude, longitude, count(*) AS n
  FROM card_txns WHERE transaction_id IS NOT NULL
  GROUP BY ALL)
SELECT transaction_id, sum(n)::BIGINT AS rows, count(*) AS versions, count(DISTINCT amount) AS amounts
FROM versions GROUP BY transaction_id HAVING count(*) >= 2
"""

# Per-user risk profile.
USER_RISK_SUMMARY_SQL = f"""
WITH p AS ({PREVIOUS_TRANSACTION_SQL}),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh FROM p),
r AS (SELECT *, CASE
      WHEN last_lat IS NOT NULL AND speed_kmh > 1200 THEN 'IMPOSSIBLE_SPEED'
      WHEN NOT isnan(amount) AND amount > 2000 THEN 'HIGH_AMOUNT_THRESHOLD' ELSE 'VALID' END AS rule FROM s)
SELECT user_id, count(*) AS transactions,
       count(*) FILTER (WHERE rule = 'IMPOSSIBLE_SPEED') AS impossible_speed,
       count(*) FILTER (WHERE rule = 'HIGH_AMOUNT_THRESHOLD') AS high_amount,
       max(speed_kmh) FILTER (WHERE last_ts_ms IS NOT NULL) AS max_speed_kmh,
       min(timestamp_ms) AS first_ts_ms, max(timestamp_ms) AS last_ts_ms, sum(amount) AS total_amount
FROM r GROUP BY user_id
"""
