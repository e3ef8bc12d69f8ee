"""Reference SQL of the cardholder statistics fold (DuckDB): a recursive walk over each
cardholder's valid transactions in (timestamp, transaction_id) order, in integer units."""

from cardlens.plans.sql_text import VALID_TX

UPDATE_CARDHOLDER_STATS = f"""
WITH RECURSIVE {VALID_TX},
ch AS (SELECT DISTINCT cardholder_id, historical_approval_rate, avg_transaction_amount, historical_decline_count,
              last_transaction_date FROM cardholders),
t AS (SELECT tx.cardholder_id, tx.timestamp, CAST(tx.is_approved AS INTEGER) AS o,
             CAST(tx.amount * 100 AS BIGINT) AS amt,
             row_number() OVER (PARTITION BY tx.cardholder_id ORDER BY tx.timestamp, tx.transaction_id) AS rn
      FROM tx JOIN ch USING (cardholder_id)),
s(cardholder_id, rn, r, a, n, last) AS (
  SELECT cardholder_id, 0, CAST(historical_approval_rate * 10000 AS BIGINT),
         CAST(avg_transaction_amount * 100 AS BIGINT), historical_decline_count, last_transaction_date FROM ch
  UNION ALL
  SELECT s.cardholder_id, s.rn + 1, (10000 * t.o + 9 * s.r + 5) // 10, (t.amt + 9 * s.a + 5) // 10,
         s.n + 1 - t.o, t.timestamp
  FROM s JOIN t ON t.cardholder_id = s.cardholder_id AND t.rn = s.rn + 1),
f AS (SELECT DISTINCT ON (cardholder_id) * FROM s ORDER BY cardholder_id, rn DESC)
SELECT cardholder_id, CAST(CAST(r AS DECIMAL(18,0)) / 10000 AS DECIMAL(5,4)) AS historical_approval_rate,
       CAST(CAST(a AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS avg_transaction_amount,
       CAST(n AS INTEGER) AS historical_decline_count, last AS last_transaction_date
FROM f
"""

REFERENCE_SQL = {"update_cardholder_stats": UPDATE_CARDHOLDER_STATS}
