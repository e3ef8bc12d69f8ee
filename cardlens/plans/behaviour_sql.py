"""Reference SQL of the reports on cardholder and merchant behaviour, incidents and privacy."""

from __future__ import annotations

from cardlens.plans.monitoring_sql import PAYMENT_OUTCOMES
from cardlens.plans.sql_text import AS_OF, VALID_TX

HISTORY_FEATURES = f"""
WITH {VALID_TX}, seen AS (
  SELECT *, timestamp = min(timestamp) OVER (PARTITION BY cardholder_id, merchant_id)
            AND row_number() OVER (PARTITION BY cardholder_id, merchant_id ORDER BY timestamp, transaction_id) = 1 AS met
  FROM tx)
SELECT transaction_id, count(*) OVER c AS card_transactions,
       (count(*) FILTER (WHERE is_approved) OVER c) / nullif(count(*) OVER c, 0) AS card_approval_rate,
       (sum(amount) OVER c)::DOUBLE / nullif(count(*) OVER c, 0) AS card_avg_amount,
       count(*) FILTER (WHERE met) OVER c AS card_merchants,
       (epoch_us(timestamp) - max(epoch_us(timestamp)) OVER c) / 3600000000.0::DOUBLE AS hours_since_last,
       count(*) OVER (PARTITION BY cardholder_id, merchant_id ORDER BY epoch_us(timestamp)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS card_merchant_transactions,
       count(*) OVER m AS merchant_transactions,
       (count(*) FILTER (WHERE is_approved) OVER m) / nullif(count(*) OVER m, 0) AS merchant_approval_rate
FROM seen
WINDOW c AS (PARTITION BY cardholder_id ORDER BY epoch_us(timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY merchant_id ORDER BY epoch_us(timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CHURN_AFTER_DECLINE = f"""
WITH outcomes AS ({PAYMENT_OUTCOMES}),
p AS (SELECT o.*, t.cardholder_id FROM outcomes o JOIN (SELECT DISTINCT transaction_id, cardholder_id FROM card_txns
        WHERE amount > 0 AND fraud_score BETWEEN 0 AND 100) t ON t.transaction_id = o.payment_id
      WHERE t.cardholder_id IS NOT NULL),
r AS (SELECT *, EXISTS (SELECT 1 FROM p n WHERE n.cardholder_id = p.cardholder_id AND n.started_at > p.started_at
                        AND n.started_at <= p.started_at + INTERVAL 14 DAY) AS returned
      FROM p WHERE started_at <= {AS_OF} - INTERVAL 14 DAY)
SELECT CASE WHEN first_approved THEN 'approved' WHEN finally_approved THEN 'recovered' ELSE 'lost' END AS outcome,
       CASE WHEN NOT first_approved THEN first_decline_reason_code END AS decline_reason_code,
       count(*) AS payments, count(*) FILTER (WHERE returned) AS returned_payments,
       (count(*) FILTER (WHERE returned)) / count(*) AS return_rate
FROM r GROUP BY ALL
"""

# The probability is summed term by term, as its definition says.
ISSUER_ANOMALIES = f"""
WITH {VALID_TX}, h AS (
  SELECT cardholder_country AS issuer_country, upper(trim(card_network)) AS card_network, date_trunc('hour', timestamp) AS hour,
         count(*) AS transactions, count(*) FILTER (WHERE is_approved) AS approved_transactions FROM tx GROUP BY ALL),
e AS (SELECT *, (coalesce(sum(approved_transactions) OVER w, 0) + 1) / (coalesce(sum(transactions) OVER w, 0) + 2)::DOUBLE AS expected_rate
      FROM h WINDOW w AS (PARTITION BY issuer_country, card_network ORDER BY epoch_us(hour)
                          RANGE BETWEEN 604800000000 PRECEDING AND 3600000000 PRECEDING)),
c AS (SELECT *, least(1.0, list_sum(list_transform(range(0, approved_transactions + 1), lambda i: exp(
        lgamma(transactions + 1) - lgamma(i + 1) - lgamma(transactions - i + 1)
        + i * ln(expected_rate) + (transactions - i) * ln(1 - expected_rate)))))::DOUBLE AS chance FROM e),
a AS (SELECT *, chance < 0.001 AS anomalous, epoch_us(hour) // 3600000000 - row_number() OVER (
        PARTITION BY issuer_country, card_network, chance < 0.001 ORDER BY hour) AS run FROM c)
SELECT issuer_country, card_network, hour, transactions, approved_transactions, expected_rate, chance, anomalous,
       CASE WHEN anomalous THEN min(hour) OVER (PARTITION BY issuer_country, card_network, anomalous, run) END AS incident_start
FROM a
"""

ERASE_CARDHOLDERS = r"""
WITH ids AS (SELECT DISTINCT cardholder_id FROM cardholders WHERE NOT is_active),
carried AS (SELECT 'cardholders' AS table_name, cardholder_id FROM cardholders
  UNION ALL SELECT 'card_txns', cardholder_id FROM card_txns
  UNION ALL SELECT 'fraud_signals', cardholder_id FROM fraud_signals
  UNION ALL SELECT 'txn_feed', regexp_replace(cardholder_id, '^\s+|\s+$', '', 'g') FROM txn_feed
  UNION ALL SELECT 'aml_screenings', entity_id FROM aml_screenings WHERE entity_type = 'CARDHOLDER')
SELECT table_name, cardholder_id, count(*) AS erased_rows FROM carried JOIN ids USING (cardholder_id) GROUP BY ALL
"""

# All columns but the pseudonym, which depends on a secret.
SHARED_TRANSACTIONS = f"""
WITH {VALID_TX},
p AS (SELECT t.cardholder_id, geography, country, gender, age // 10 * 10 AS age_band
      FROM (SELECT DISTINCT cardholder_id FROM tx) t
      LEFT JOIN (SELECT DISTINCT cardholder_id, geography, country, gender, age FROM cardholders) c USING (cardholder_id)),
a AS (SELECT *, count(*) OVER (PARTITION BY geography, country, gender, age_band) >= 10 AS ok FROM p),
b AS (SELECT *, count(*) OVER (PARTITION BY geography, age_band) >= 10 AS ok_2 FROM a WHERE NOT ok),
c AS (SELECT *, count(*) OVER (PARTITION BY geography) >= 10 AS ok_3 FROM b WHERE NOT ok_2),
s AS (SELECT cardholder_id, geography, country, gender, age_band FROM a WHERE ok
      UNION ALL SELECT cardholder_id, geography, NULL, NULL, age_band FROM b WHERE ok_2
      UNION ALL SELECT cardholder_id, geography, NULL, NULL, NULL FROM c WHERE ok_3)
SELECT s.geography, s.country, s.gender, s.age_band, (timestamp AT TIME ZONE 'UTC')::DATE AS txn_date,
       transaction_type, amount, is_approved, decline_reason_code FROM tx JOIN s USING (cardholder_id)
"""

REFERENCE_SQL = {
    "history_features": HISTORY_FEATURES,
    "churn_after_decline": CHURN_AFTER_DECLINE,
    "issuer_anomalies": ISSUER_ANOMALIES,
    "erase_cardholders": ERASE_CARDHOLDERS,
}
