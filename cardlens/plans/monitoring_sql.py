"""Reference SQL of the monitoring reports."""

from __future__ import annotations

from cardlens.ml.features import APPROVAL_BINARY, APPROVAL_CATEGORICAL, APPROVAL_NUMERIC
from cardlens.plans.business_sql import STREAM_APPROVAL_BY_GEOGRAPHY
from cardlens.plans.questions_sql import APPROVAL_FEATURES
from cardlens.plans.sql_text import APPROVAL_PROBABILITY, AS_OF, RISK_TX, VALID_TX

VELOCITY_BY_MERCHANT = f"""
WITH {VALID_TX}
SELECT transaction_id, merchant_id,
  count(*) OVER (PARTITION BY merchant_id ORDER BY epoch_us(timestamp)
                 RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS merchant_velocity_1h,
  count(*) OVER (PARTITION BY merchant_id ORDER BY epoch_us(timestamp)
                 RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS merchant_velocity_24h
FROM tx
"""

FRAUD_SIGNAL_DRIFT = f"""
WITH {VALID_TX}, s AS (SELECT DISTINCT ON (transaction_id) transaction_id, fraud_score::DOUBLE AS ext
                       FROM fraud_signals ORDER BY transaction_id, scored_at DESC),
j AS (SELECT timestamp::DATE AS txn_date, s.transaction_id IS NOT NULL AS scored, ext, fraud_score::DOUBLE AS own
      FROM tx LEFT JOIN s USING (transaction_id))
SELECT txn_date, count(*) AS transactions, count(*) FILTER (WHERE scored) AS scored_transactions,
       avg(ext) AS avg_external_score, avg(own) FILTER (WHERE scored) AS avg_landed_score,
       avg(ext - own) AS avg_difference, avg(abs(ext - own)) AS avg_abs_difference
FROM j GROUP BY txn_date
"""

AML_RESCREEN_QUEUE = f"""
WITH e AS (SELECT DISTINCT cardholder_id AS entity_id, 'CARDHOLDER' AS entity_type FROM cardholders
           UNION ALL SELECT DISTINCT merchant_id, 'MERCHANT' FROM merchants),
s AS (SELECT entity_id, screening_date, min(CASE
        WHEN coalesce(ofac_match, false) OR coalesce(un_sanctions_match, false) OR coalesce(eu_sanctions_match, false) THEN 1
        WHEN coalesce(pep_match, false) OR coalesce(country IN ('KP', 'IR', 'SY', 'CU'), false)
             OR coalesce(aml_risk_score > 80, false) THEN 2
        WHEN coalesce(aml_risk_score > 50, false) THEN 3 ELSE 4 END) AS sev
      FROM aml_screenings WHERE screening_date <= {AS_OF} GROUP BY ALL),
r AS (SELECT *, lag(sev) OVER w AS prev, lead(sev) OVER w AS nxt FROM s
      WINDOW w AS (PARTITION BY entity_id ORDER BY screening_date)),
n AS (SELECT ['BLOCKED', 'ENHANCED_DUE_DILIGENCE', 'STANDARD_DUE_DILIGENCE', 'CLEAR'] AS names)
SELECT entity_id, entity_type, screening_date, names[sev] AS aml_status, names[prev] AS previous_status,
       screening_date < {AS_OF} - INTERVAL 30 DAY AS overdue, coalesce(sev < prev, false) AS worsened
FROM r JOIN e USING (entity_id), n
WHERE nxt IS NULL AND (screening_date < {AS_OF} - INTERVAL 30 DAY OR sev < prev)
"""

COMPROMISED_MERCHANTS = f"""
WITH {VALID_TX}, a AS (SELECT merchant_id, cardholder_id, timestamp FROM tx WHERE is_approved),
f AS (SELECT cardholder_id, timestamp AS declined_at FROM tx
      WHERE NOT is_approved AND decline_reason_code IN ('41', '43', '59', '63')),
hit AS (SELECT DISTINCT merchant_id, a.cardholder_id FROM a JOIN f
        ON a.cardholder_id = f.cardholder_id AND declined_at > timestamp),
o AS (SELECT (SELECT count(DISTINCT cardholder_id) FROM hit) / (SELECT count(DISTINCT cardholder_id) FROM a) AS share),
c AS (SELECT merchant_id, count(DISTINCT cardholder_id) AS cards FROM a GROUP BY merchant_id),
h AS (SELECT merchant_id, count(*) AS later FROM hit GROUP BY merchant_id)
SELECT merchant_id, cards, coalesce(later, 0) AS later_fraud_cards, coalesce(later, 0) / cards AS fraud_share,
       coalesce(later, 0) / cards / nullif(share, 0) AS lift
FROM c LEFT JOIN h USING (merchant_id), o
"""

SLICED_DASHBOARD = f"""
WITH {VALID_TX}, s AS (SELECT * FROM tx WHERE timestamp::DATE BETWEEN DATE '2025-09-28' AND DATE '2025-10-05'
                       AND geography IN ('US', 'UK', 'EU', 'LATAM', 'APAC')),
i AS (SELECT 'date' AS panel, timestamp::DATE::VARCHAR AS item, * FROM s
      UNION ALL SELECT 'geography', geography, * FROM s
      UNION ALL SELECT 'decline_reason', decline_reason_description, * FROM s WHERE NOT is_approved),
g AS (SELECT panel, item, count(*) AS transactions, count(*) FILTER (WHERE is_approved) AS approved_transactions,
             avg(amount::DOUBLE) AS avg_amount, avg(processing_time_ms::DOUBLE) AS avg_processing_time_ms
      FROM i GROUP BY panel, item
      UNION ALL SELECT 'total', 'all', count(*), count(*) FILTER (WHERE is_approved), avg(amount::DOUBLE),
                       avg(processing_time_ms::DOUBLE) FROM s)
SELECT panel, item, transactions, approved_transactions,
       coalesce(approved_transactions / nullif(transactions, 0), 0) AS approval_rate, avg_amount, avg_processing_time_ms
FROM g QUALIFY panel <> 'decline_reason'
  OR row_number() OVER (PARTITION BY panel ORDER BY transactions DESC, item ASC NULLS LAST) <= 10
"""

MEASURED_SOLUTION_LIFT = f"""
WITH {VALID_TX}, g AS (
  SELECT transaction_id, is_approved, list_transform(string_split(payment_solutions_applied, ','), lambda x: trim(x)) AS names,
         concat_ws('|', coalesce(geography, '-'), coalesce(transaction_type, '-'), amount > 500, amount > 1000,
                   fraud_score > 40, fraud_score > 50) AS cell
  FROM tx WHERE payment_solutions_applied IS NOT NULL),
n AS (SELECT DISTINCT unnest(names) AS solution FROM g),
c AS (SELECT solution, cell, count(*) FILTER (WHERE list_contains(names, solution)) AS used,
             count(*) FILTER (WHERE NOT list_contains(names, solution)) AS others,
             avg(is_approved::INT) FILTER (WHERE list_contains(names, solution))
             - avg(is_approved::INT) FILTER (WHERE NOT list_contains(names, solution)) AS gain
      FROM g, n WHERE solution <> '' GROUP BY solution, cell)
SELECT solution, sum(used)::BIGINT AS transactions,
       coalesce(sum(used) FILTER (WHERE others > 0), 0)::BIGINT AS compared_transactions,
       sum(used * gain) / nullif(sum(used) FILTER (WHERE others > 0), 0) AS measured_lift,
       CASE solution WHEN '3DS' THEN 0.05 WHEN 'Antifraud' THEN 0.08 WHEN 'IDPay' THEN 0.12 WHEN 'NetworkToken' THEN 0.15
         WHEN 'Passkey' THEN 0.20 WHEN 'DataShareOnly' THEN 0.03 END::DOUBLE AS configured_lift
FROM c GROUP BY solution
"""

PAYMENT_OUTCOMES = f"""
WITH RECURSIVE {VALID_TX}, p AS (
  SELECT transaction_id AS payment_id, transaction_id AS id FROM tx
  WHERE original_transaction_id IS NULL OR original_transaction_id NOT IN (SELECT transaction_id FROM tx)
  UNION ALL SELECT payment_id, tx.transaction_id FROM p JOIN tx ON tx.original_transaction_id = p.id),
g AS (SELECT payment_id, count(*) AS attempts, coalesce(bool_or(is_approved), false) AS finally_approved,
             min(timestamp) FILTER (WHERE is_approved) AS approved_at
      FROM p JOIN tx ON tx.transaction_id = p.id GROUP BY payment_id)
SELECT payment_id, timestamp AS started_at, amount, is_approved AS first_approved,
       decline_reason_code AS first_decline_reason_code, attempts, finally_approved, approved_at,
       (epoch_us(approved_at) - epoch_us(timestamp)) / 3600000000.0 AS hours_to_approval
FROM g JOIN tx ON tx.transaction_id = payment_id
"""

CLUSTER_DIMENSIONS = """
SELECT 'cardholders' AS table_name, cardholder_id AS id, count(*) AS stored_rows FROM cardholders GROUP BY cardholder_id
UNION ALL SELECT 'merchants', merchant_id, count(*) FROM merchants GROUP BY merchant_id
"""

RESTATE_LATE_WINDOWS = STREAM_APPROVAL_BY_GEOGRAPHY.replace(
    "geography, count(*) AS total_transactions",
    "geography, count(*) FILTER (WHERE ingested_at > ws + INTERVAL 15 MINUTE) AS late_transactions, count(*) AS total_transactions"
).replace("SELECT * FROM g WHERE", "SELECT * FROM g WHERE late_transactions > 0 AND")

_NEVER = "decline_reason_code IN ('41', '43', '59', '63', '54') OR retry_attempt >= 3"
RETRY_POLICY_BACKTEST = f"""
WITH {RISK_TX}, d AS (SELECT *, {APPROVAL_PROBABILITY} AS p FROM rtx WHERE NOT is_approved),
a AS (SELECT 'decision' AS policy, transaction_id, timestamp, NOT coalesce({_NEVER} OR p < 0.30, false) AS yes,
             CASE WHEN decline_reason_code IN ('05', '57', '62') THEN 6 ELSE 24 END AS hours FROM d
      UNION ALL SELECT 'advice', transaction_id, timestamp, NOT coalesce({_NEVER}, false), 24 FROM d),
j AS (SELECT a.policy, r.is_approved, r.amount, CASE WHEN NOT yes THEN 'against'
        WHEN epoch_us(r.timestamp) - epoch_us(a.timestamp) < hours * 3600000000 THEN 'early' ELSE 'followed' END AS adherence
      FROM rtx r JOIN a ON a.transaction_id = r.original_transaction_id WHERE r.retry_attempt > 0)
SELECT policy, adherence, count(*) AS retries, count(*) FILTER (WHERE is_approved) AS successful_retries,
       (count(*) FILTER (WHERE is_approved)) / count(*) AS success_rate,
       coalesce(sum(amount) FILTER (WHERE is_approved), 0)::DOUBLE AS recovered_revenue
FROM j GROUP BY policy, adherence
"""

_TWO_WEEKS = APPROVAL_FEATURES.replace(
    "SELECT tx.transaction_id,", f"SELECT tx.timestamp > {AS_OF} - INTERVAL 7 DAY AS recent, tx.transaction_id,").replace(
    "BETWEEN TIMESTAMPTZ '2025-09-28 00:00:00+00' AND", f"> {AS_OF} - INTERVAL 14 DAY AND tx.timestamp <=")
_VALUES = " UNION ALL ".join(
    [f"SELECT recent, '{c}' AS feature, {c}::DOUBLE AS number, NULL::VARCHAR AS value FROM f" for c in APPROVAL_NUMERIC]
    + [f"SELECT recent, '{c}', NULL, {c}::VARCHAR FROM f" for c in (*APPROVAL_BINARY, *APPROVAL_CATEGORICAL)])
FEATURE_DRIFT = f"""
WITH f AS ({_TWO_WEEKS}), v AS ({_VALUES}),
l AS (SELECT feature, list_sort(list(number)) AS sorted FROM v WHERE NOT recent AND number IS NOT NULL GROUP BY feature),
cuts AS (SELECT DISTINCT feature, sorted[(k * len(sorted) + 9) // 10] AS cut FROM l, range(1, 10) t(k)),
places AS (SELECT d.feature, d.number, count(cut) AS below FROM (SELECT DISTINCT feature, number FROM v WHERE number IS NOT NULL) d
           LEFT JOIN cuts ON cuts.feature = d.feature AND cut < d.number GROUP BY ALL),
b AS (SELECT v.feature, coalesce(below::VARCHAR, value) AS bin, count(*) FILTER (WHERE NOT recent) AS nb,
             count(*) FILTER (WHERE recent) AS nc
      FROM v LEFT JOIN places p ON p.feature = v.feature AND p.number = v.number GROUP BY ALL),
s AS (SELECT feature, greatest(nb / sum(nb) OVER w, 0.0001) AS b, greatest(nc / sum(nc) OVER w, 0.0001) AS c
      FROM b WINDOW w AS (PARTITION BY feature))
SELECT feature, sum((c - b) * ln(c / b)) AS psi FROM s GROUP BY feature
"""

REFERENCE_SQL = {
    "restate_late_windows": RESTATE_LATE_WINDOWS,
    "retry_policy_backtest": RETRY_POLICY_BACKTEST,
    "feature_drift": FEATURE_DRIFT,
    "velocity_by_merchant": VELOCITY_BY_MERCHANT,
    "fraud_signal_drift": FRAUD_SIGNAL_DRIFT,
    "aml_rescreen_queue": AML_RESCREEN_QUEUE,
    "compromised_merchants": COMPROMISED_MERCHANTS,
    "sliced_dashboard": SLICED_DASHBOARD,
    "measured_solution_lift": MEASURED_SOLUTION_LIFT,
    "payment_outcomes": PAYMENT_OUTCOMES,
    "cluster_dimensions": CLUSTER_DIMENSIONS,
}
