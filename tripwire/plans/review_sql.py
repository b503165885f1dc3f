"""Reference SQL (DuckDB dialect) for the reviews against settled decisions."""

from tripwire.plans.labels_sql import LATEST_CASE_OUTCOMES_SQL
from tripwire.plans.reports_sql import MERCHANT_KEY_EXPR
from tripwire.plans.scoring_sql import PREVIOUS_TRANSACTION_SQL, SPEED_EXPR, VALID_TRANSACTIONS_SQL

# Both rules under every pair of limits, compared with the settled decisions.
THRESHOLD_BACKTEST_SQL = f"""
WITH p AS ({PREVIOUS_TRANSACTION_SQL}),
s AS (SELECT *, {SPEED_EXPR} AS speed_kmh,
             row_number() OVER (PARTITION BY transaction_id, user_id
                                ORDER BY timestamp_ms, amount, latitude, longitude, merchant_id,
                                         time_diff_ms DESC NULLS FIRST) AS copy
      FROM p),
labels AS ({LATEST_CASE_OUTCOMES_SQL}),
j AS (SELECT s.*, l.is_fraud, l.transaction_id IS NOT NULL AND s.copy = 1 AS reviewed
      FROM s LEFT JOIN labels l ON s.transaction_id = l.transaction_id AND s.user_id = l.user_id),
limits AS (SELECT CAST(speed_limit AS DOUBLE) AS speed_limit, CAST(amount_limit AS DOUBLE) AS amount_limit
           FROM unnest([600, 900, 1200, 1800]) a(speed_limit), unnest([250, 1000, 2000, 3000, 4000]) b(amount_limit)),
f AS (SELECT limits.*, j.reviewed, j.reviewed AND j.is_fraud AS confirmed,
             coalesce(time_diff_ms < 360, false) OR speed_kmh > speed_limit OR amount > amount_limit AS flag
      FROM limits, j),
t AS (SELECT speed_limit, amount_limit, count(*) AS transactions, count(*) FILTER (WHERE flag) AS flagged,
             count(*) FILTER (WHERE reviewed) AS reviewed, count(*) FILTER (WHERE confirmed) AS confirmed,
             count(*) FILTER (WHERE reviewed AND flag) AS flagged_reviewed,
             count(*) FILTER (WHERE confirmed AND flag) AS caught
      FROM f GROUP BY ALL)
SELECT *, caught / nullif(flagged_reviewed, 0) AS precision, caught / nullif(confirmed, 0) AS recall FROM t
"""

# Merchants paid by later-defrauded cards before their first confirmed fraud.
COMMON_PURCHASE_POINTS_SQL = f"""
WITH v AS ({VALID_TRANSACTIONS_SQL}),
labels AS ({LATEST_CASE_OUTCOMES_SQL}),
frauds AS (SELECT v.user_id, min(v.timestamp_ms) AS fraud_ms
           FROM v JOIN labels l ON v.transaction_id = l.transaction_id AND v.user_id = l.user_id
           WHERE l.is_fraud GROUP BY 1),
m AS (SELECT {MERCHANT_KEY_EXPR} AS merchant_key,
             count(DISTINCT user_id) FILTER (WHERE timestamp_ms < fraud_ms) AS exposed_cards,
             count(DISTINCT user_id) AS cards
      FROM v LEFT JOIN frauds USING (user_id) GROUP BY 1)
SELECT *, exposed_cards / cards AS share,
       exposed_cards / cards / ((SELECT count(*) FROM frauds) / (SELECT count(DISTINCT user_id) FROM v)) AS lift
FROM m WHERE exposed_cards > 0
"""
