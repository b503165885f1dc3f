"""Reference SQL (DuckDB dialect) for the label queries."""

# The latest decision per reviewed transaction and the number of decisions.
LATEST_CASE_OUTCOMES_SQL = """
SELECT transaction_id, user_id, outcome, is_fraud, decided_at, decisions FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, is_fraud DESC, outcome) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS decisions
  FROM case_outcomes)
WHERE rn = 1
"""
