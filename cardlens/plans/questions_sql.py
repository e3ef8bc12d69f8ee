"""Reference SQL of the business questions, dimension loads and feature tables (DuckDB)."""

from cardlens.functions.codes import REASON_DESCRIPTIONS
from cardlens.plans import approvals_sql, retries_sql
from cardlens.plans.sql_text import ADVICE, AS_OF, RISK_TX, SOLUTIONS, VALID_TX, avg2, lookback, pct, utc

_APPROVAL_PCT = pct("count(*) FILTER (WHERE is_approved)", "count(*)")

CURRENT_APPROVAL_RATE = f"""
WITH {VALID_TX} SELECT {_APPROVAL_PCT} AS approval_rate_pct FROM tx WHERE {lookback(hours=24)}
"""

APPROVAL_DAILY_PCT = f"""
WITH {VALID_TX}
SELECT CAST({utc()} AS DATE) AS txn_date, count(*) AS total_transactions, {_APPROVAL_PCT} AS approval_rate_pct
FROM tx WHERE {lookback(days=30)} GROUP BY 1 ORDER BY 1
"""

TRANSACTIONS_TODAY = f"""
WITH {VALID_TX} SELECT count(*) AS transactions_today FROM tx
WHERE timestamp BETWEEN TIMESTAMPTZ '2025-10-05 00:00:00+00' AND {AS_OF}
"""

INSUFFICIENT_FUNDS_SUMMARY = f"""
WITH {VALID_TX}
SELECT count(*) AS decline_count, {avg2('amount')} AS avg_amount, sum(amount) AS total_amount
FROM tx WHERE {lookback(days=7)} AND NOT is_approved AND decline_reason_code = '51'
"""

DECLINE_RATE_BY_GEOGRAPHY = f"""
WITH {VALID_TX}
SELECT geography, count(*) AS total_transactions, count(*) FILTER (WHERE NOT is_approved) AS declined_transactions,
       {pct("count(*) FILTER (WHERE NOT is_approved)", "count(*)")} AS decline_rate_pct
FROM tx WHERE {lookback(days=7)} GROUP BY 1 ORDER BY decline_rate_pct DESC, geography
"""

HIGH_VALUE_APPROVED = f"""
WITH {RISK_TX}
SELECT transaction_id, amount, geography, {SOLUTIONS} AS recommended_solutions,
       CAST(risk AS DOUBLE) AS composite_risk_score
FROM rtx WHERE {lookback(hours=24)} AND is_approved AND amount > 1000 ORDER BY amount DESC, transaction_id LIMIT 100
"""

BEST_RETRY_REASONS = f"""
WITH {VALID_TX}, r AS (SELECT * FROM tx WHERE retry_attempt > 0 AND {lookback(days=7)}),
l AS (SELECT r.is_approved, p.decline_reason_description AS d FROM r JOIN tx p
      ON r.original_transaction_id = p.transaction_id)
SELECT d AS decline_reason_description, count(*) AS total_retries,
       count(*) FILTER (WHERE is_approved) AS successful_retries, {_APPROVAL_PCT} AS success_rate_pct
FROM l GROUP BY 1 HAVING count(*) > 10 ORDER BY success_rate_pct DESC, 1 NULLS FIRST
"""

RISK_BY_GEOGRAPHY = f"""
WITH {RISK_TX}
SELECT geography, {avg2('risk')} AS avg_risk_score, {avg2('fraud_score')} AS avg_fraud_score,
       count(*) AS total_transactions
FROM rtx WHERE {lookback(days=7)} GROUP BY 1 ORDER BY avg_risk_score DESC NULLS LAST, geography
"""

DECLINE_COST_BY_CATEGORY = f"""
WITH {RISK_TX}
SELECT merchant_category, count(*) AS decline_count, sum(amount) AS declined_amount, {avg2('amount')} AS avg_amount
FROM rtx WHERE {lookback(days=7)} AND NOT is_approved GROUP BY 1
ORDER BY declined_amount DESC, merchant_category NULLS FIRST LIMIT 20
"""

KPI_TOP_REASONS = f"""
WITH {VALID_TX}
SELECT decline_reason_description, count(*) AS decline_count FROM tx
WHERE timestamp BETWEEN TIMESTAMPTZ '2025-09-28 00:00:00+00' AND {AS_OF} AND NOT is_approved
GROUP BY 1 ORDER BY decline_count DESC, 1 NULLS FIRST LIMIT 10
"""

REASON_BY_HOUR = f"""
WITH {VALID_TX}
SELECT hour_of_day, decline_reason_code, decline_reason_description, count(*) AS decline_count
FROM tx WHERE NOT is_approved GROUP BY ALL
ORDER BY hour_of_day, decline_count DESC, decline_reason_code NULLS FIRST, decline_reason_description NULLS FIRST
"""

DAILY_DECLINE_RATE = f"""
WITH {VALID_TX}
SELECT CAST({utc()} AS DATE) AS txn_date, count(*) AS total_transactions,
       count(*) FILTER (WHERE NOT is_approved) AS declined_transactions,
       (count(*) FILTER (WHERE NOT is_approved)) / count(*) AS decline_rate
FROM tx GROUP BY 1 ORDER BY 1
"""

LOAD_CARDHOLDERS = "SELECT DISTINCT * FROM cardholders"

LOAD_MERCHANTS = "SELECT DISTINCT * FROM merchants"

CLUSTER_TRANSACTIONS = "SELECT * FROM card_txns"

APPROVAL_FEATURES = f"""
WITH {VALID_TX},
c AS (SELECT DISTINCT cardholder_id, risk_score, account_age_months, historical_approval_rate, threeds_enrolled,
             digital_wallet_enrolled, biometric_enabled, risk_segment FROM cardholders),
m AS (SELECT DISTINCT merchant_id, risk_score, approval_rate, fraud_rate, mcc, category FROM merchants)
SELECT tx.transaction_id, CAST(tx.is_approved AS INTEGER) AS target_approved, tx.payment_solutions_applied,
  tx.amount::DOUBLE AS amount, tx.hour_of_day::DOUBLE AS hour_of_day, tx.day_of_week::DOUBLE AS day_of_week,
  tx.day_of_month::DOUBLE AS day_of_month, tx.fraud_score::DOUBLE AS fraud_score,
  c.risk_score::DOUBLE AS cardholder_risk_score, m.risk_score::DOUBLE AS merchant_risk_score,
  round(0.5 * tx.fraud_score + 0.3 * c.risk_score + 0.2 * m.risk_score, 2)::DOUBLE AS composite_risk_score,
  c.account_age_months::DOUBLE AS account_age_months, c.historical_approval_rate::DOUBLE AS cardholder_approval_rate,
  m.approval_rate::DOUBLE AS merchant_approval_rate, m.fraud_rate::DOUBLE AS merchant_fraud_rate,
  tx.processing_time_ms::DOUBLE AS processing_time_ms,
  CAST(tx.is_weekend AS INTEGER) AS is_weekend, CAST(tx.is_cross_border AS INTEGER) AS is_cross_border,
  CAST(tx.is_card_present AS INTEGER) AS is_card_present, CAST(c.threeds_enrolled AS INTEGER) AS threeds_enrolled,
  CAST(c.digital_wallet_enrolled AS INTEGER) AS digital_wallet_enrolled,
  CAST(c.biometric_enabled AS INTEGER) AS biometric_enabled,
  tx.currency, tx.card_network, tx.transaction_type, c.risk_segment, m.mcc, m.category AS merchant_category,
  tx.geography, tx.merchant_country, tx.cardholder_country
FROM tx LEFT JOIN c ON tx.cardholder_id = c.cardholder_id LEFT JOIN m ON tx.merchant_id = m.merchant_id
WHERE tx.timestamp BETWEEN TIMESTAMPTZ '2025-09-28 00:00:00+00' AND {AS_OF}
"""

RETRY_FEATURES = f"""
WITH {VALID_TX},
c AS (SELECT DISTINCT cardholder_id, risk_score, historical_approval_rate, account_age_months FROM cardholders),
m AS (SELECT DISTINCT merchant_id, risk_score, approval_rate FROM merchants),
l AS (SELECT r.*, p.timestamp AS pt, p.decline_reason_code AS pc FROM tx r JOIN tx p
      ON r.original_transaction_id = p.transaction_id WHERE r.retry_attempt > 0)
SELECT l.transaction_id, CAST(l.is_approved AS INTEGER) AS target, l.amount::DOUBLE AS amount,
  l.fraud_score::DOUBLE AS fraud_score, c.risk_score::DOUBLE AS cardholder_risk_score,
  m.risk_score::DOUBLE AS merchant_risk_score, c.historical_approval_rate::DOUBLE AS cardholder_approval_rate,
  m.approval_rate::DOUBLE AS merchant_approval_rate, c.account_age_months::DOUBLE AS account_age_months,
  (epoch_us(l.timestamp) - epoch_us(l.pt)) / 3600000000.0 AS retry_delay_hours,
  CAST(dayofweek({utc('l.timestamp')}) + 1 AS INTEGER) AS retry_day_of_week,
  CAST(day({utc('l.timestamp')}) AS INTEGER) AS retry_day_of_month,
  CAST(hour({utc('l.timestamp')}) AS INTEGER) AS retry_hour,
  CASE WHEN dayofweek({utc('l.timestamp')}) IN (0, 6) THEN 1 ELSE 0 END AS is_retry_weekend,
  l.retry_attempt,
  CASE WHEN l.pc = '51' THEN 1 ELSE 0 END AS is_insufficient_funds,
  CASE WHEN l.pc IN ('41', '43', '59', '63') THEN 1 ELSE 0 END AS is_fraud_related,
  CASE WHEN l.pc = '54' THEN 1 ELSE 0 END AS is_expired_card,
  CASE WHEN l.pc IN ('61', '65') THEN 1 ELSE 0 END AS is_limit_exceeded,
  l.hour_of_day, l.day_of_week, CAST(l.is_weekend AS INTEGER) AS is_weekend,
  CAST(l.is_cross_border AS INTEGER) AS is_cross_border
FROM l LEFT JOIN c ON l.cardholder_id = c.cardholder_id LEFT JOIN m ON l.merchant_id = m.merchant_id
"""

STREAM_APPROVAL_BY_SOLUTION = f"""
WITH {RISK_TX}, s AS (SELECT timestamp, is_approved, amount, risk, unnest({SOLUTIONS}) AS solution FROM rtx),
w AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws FROM s),
g AS (SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, solution, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_approved) AS approved_transactions,
             (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate, avg(amount)::DOUBLE AS avg_amount,
             avg(risk)::DOUBLE AS avg_risk_score FROM w GROUP BY ws, solution)
SELECT * FROM g WHERE window_end <= (SELECT max(timestamp) FROM rtx) - INTERVAL 10 MINUTE
ORDER BY window_start, solution
"""

STREAM_DECLINE_ANALYSIS = f"""
WITH {RISK_TX}, d AS (SELECT *, {SOLUTIONS} AS sol,
       time_bucket(INTERVAL 5 MINUTE, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws
       FROM rtx WHERE NOT is_approved),
g AS (SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, decline_reason_code, decline_reason_description,
             geography, count(*) AS decline_count, avg(amount)::DOUBLE AS avg_amount, avg(risk)::DOUBLE AS avg_risk_score,
             list_sort(list_distinct(list(sol))) AS recommendation_sets
      FROM d GROUP BY ws, decline_reason_code, decline_reason_description, geography)
SELECT * FROM g WHERE window_end <= (SELECT max(timestamp) FROM d) - INTERVAL 10 MINUTE
ORDER BY window_start, decline_reason_code, decline_reason_description, geography
"""

# Reference SQL per query name.
REFERENCE_SQL = {
    "current_approval_rate": CURRENT_APPROVAL_RATE,
    "approval_daily_pct": APPROVAL_DAILY_PCT,
    "transactions_today": TRANSACTIONS_TODAY,
    "insufficient_funds_summary": INSUFFICIENT_FUNDS_SUMMARY,
    "decline_rate_by_geography": DECLINE_RATE_BY_GEOGRAPHY,
    "high_value_approved": HIGH_VALUE_APPROVED,
    "best_retry_reasons": BEST_RETRY_REASONS,
    "risk_by_geography": RISK_BY_GEOGRAPHY,
    "decline_cost_by_category": DECLINE_COST_BY_CATEGORY,
    "kpi_top_reasons": KPI_TOP_REASONS,
    "reason_by_hour": REASON_BY_HOUR,
    "daily_decline_rate": DAILY_DECLINE_RATE,
    "load_cardholders": LOAD_CARDHOLDERS,
    "load_merchants": LOAD_MERCHANTS,
    "cluster_transactions": CLUSTER_TRANSACTIONS,
    "approval_features": APPROVAL_FEATURES,
    "retry_features": RETRY_FEATURES,
    "stream_approval_by_solution": STREAM_APPROVAL_BY_SOLUTION,
    "stream_decline_analysis": STREAM_DECLINE_ANALYSIS,
}

MERCHANT_PROFILE = """
WITH m AS (SELECT DISTINCT * FROM merchants), n AS (SELECT count(*) AS total FROM m),
c AS (SELECT 'merchant_size' AS dimension, merchant_size AS value, count(*) AS merchants FROM m GROUP BY 2
      UNION ALL SELECT 'geography', geography, count(*) FROM m GROUP BY 2
      UNION ALL SELECT 'category', category, count(*) FROM m GROUP BY 2
      UNION ALL SELECT 'capability', 'threeds_enabled', count(*) FILTER (WHERE threeds_enabled) FROM m
      UNION ALL SELECT 'capability', 'network_token_enabled', count(*) FILTER (WHERE network_token_enabled) FROM m
      UNION ALL SELECT 'capability', 'pci_compliant', count(*) FILTER (WHERE pci_compliant) FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY merchants DESC, value NULLS FIRST) AS rk FROM c),
counts AS (SELECT dimension, value, merchants, merchants / total AS share, NULL::DOUBLE AS stat_value
           FROM r, n WHERE dimension <> 'category' OR rk <= 10),
s AS (SELECT count(risk_score)::DOUBLE AS c, avg(risk_score)::DOUBLE AS mu, stddev_samp(risk_score) AS sd,
             min(risk_score)::DOUBLE AS lo, quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.5) AS q2,
             quantile_cont(risk_score, 0.75) AS q3, max(risk_score)::DOUBLE AS hi FROM m),
stats AS (SELECT 'risk_score' AS dimension, v.value, NULL::BIGINT AS merchants, NULL::DOUBLE AS share, v.stat_value
          FROM s, (VALUES ('count', 0), ('mean', 1), ('std', 2), ('min', 3), ('p25', 4), ('p50', 5), ('p75', 6),
                          ('max', 7)) AS k(value, i),
               LATERAL (SELECT k.value, [s.c, s.mu, s.sd, s.lo, s.q1, s.q2, s.q3, s.hi][k.i + 1]::DOUBLE AS stat_value) v)
SELECT * FROM counts UNION ALL SELECT * FROM stats ORDER BY dimension, value NULLS FIRST
"""

PERIOD_METRICS = f"""
WITH {VALID_TX},
w AS (SELECT *, timestamp BETWEEN {AS_OF} - INTERVAL 7 DAY AND {AS_OF} AS cur,
             timestamp >= {AS_OF} - INTERVAL 14 DAY AND timestamp < {AS_OF} - INTERVAL 7 DAY AS prev FROM tx),
a AS (SELECT count(*) FILTER (WHERE cur) AS n, count(*) FILTER (WHERE cur AND is_approved) AS ok,
             count(*) FILTER (WHERE prev) AS pn, count(*) FILTER (WHERE prev AND is_approved) AS pok,
             avg(amount::DOUBLE) FILTER (WHERE cur) AS avg_amount FROM w),
s AS (SELECT DISTINCT transaction_id, is_approved, trim(x) AS solution
      FROM w, unnest(string_split(payment_solutions_applied, ',')) AS u(x) WHERE cur AND trim(x) <> ''),
b AS (SELECT solution, count(*) AS uses, (count(*) FILTER (WHERE is_approved)) / count(*) AS rate FROM s GROUP BY 1)
SELECT n AS total_transactions, ok AS approved_transactions, ok / nullif(n, 0) AS approval_rate, avg_amount,
       pok / nullif(pn, 0) AS previous_approval_rate, ok / nullif(n, 0) - pok / nullif(pn, 0) AS rate_change,
       (SELECT solution FROM b ORDER BY rate DESC, uses DESC, solution LIMIT 1) AS best_solution
FROM a
"""

DECLINE_RECOMMENDATIONS = f"""
WITH {VALID_TX}, c AS (
  SELECT CASE decline_reason_code WHEN '51' THEN 'INSUFFICIENT_FUNDS' WHEN '05' THEN 'ISSUER_POLICY'
           WHEN '41' THEN 'FRAUD_LOST_CARD' WHEN '43' THEN 'FRAUD_STOLEN_CARD' WHEN '54' THEN 'EXPIRED_CARD'
           WHEN '57' THEN 'ISSUER_RESTRICTION' WHEN '59' THEN 'FRAUD_SUSPECTED' WHEN '61' THEN 'LIMIT_EXCEEDED'
           WHEN '65' THEN 'LIMIT_EXCEEDED' END AS root_cause, count(*) AS affected_transactions
  FROM tx WHERE NOT is_approved GROUP BY 1),
p AS (SELECT * FROM (VALUES
  ('INSUFFICIENT_FUNDS', 'HIGH', 'INSUFFICIENT_FUNDS', 65), ('FRAUD_LOST_CARD', 'CRITICAL', 'FRAUD_RELATED', 5),
  ('FRAUD_STOLEN_CARD', 'CRITICAL', 'FRAUD_RELATED', 5), ('FRAUD_SUSPECTED', 'CRITICAL', 'FRAUD_RELATED', 5),
  ('EXPIRED_CARD', 'MEDIUM', 'EXPIRED_CARD', 75), ('LIMIT_EXCEEDED', 'MEDIUM', 'LIMIT_EXCEEDED', 55),
  ('ISSUER_POLICY', 'HIGH', 'ISSUER_RESTRICTION', 35), ('ISSUER_RESTRICTION', 'HIGH', 'ISSUER_RESTRICTION', 35))
  AS t(root_cause, priority, cause_group, pct))
SELECT p.root_cause, priority, {ADVICE.format(g='cause_group')} AS action,
       (affected_transactions * pct + 50) // 100 || ' declines recovered' AS expected_impact, affected_transactions
FROM c JOIN p ON c.root_cause = p.root_cause ORDER BY affected_transactions DESC, p.root_cause
"""

REFERENCE_SQL.update({
    "merchant_profile": MERCHANT_PROFILE,
    "period_metrics": PERIOD_METRICS,
    "decline_recommendations": DECLINE_RECOMMENDATIONS,
})

BEST_SOLUTION = (f"SELECT solution, total_transactions, approval_rate_pct FROM ({approvals_sql.APPROVAL_BY_SOLUTION}) "
                 "ORDER BY approval_rate_pct DESC, solution")

APPROVAL_3DS_BRIEF = (f"SELECT auth_type, total_transactions, approval_rate_pct FROM ({approvals_sql.APPROVAL_BY_3DS}) "
                      "ORDER BY auth_type")

RETRY_SUCCESS_RATE = ("SELECT total_retries, successful_retries, retry_success_rate_pct AS success_rate_pct "
                      f"FROM ({retries_sql.RETRY_OVERVIEW})")

RETRY_RECOVERED_REVENUE = f"SELECT recovered_revenue, successful_retries FROM ({retries_sql.RETRY_OVERVIEW})"

TICKET_BY_CATEGORY = ("SELECT merchant_category, total_transactions, avg_amount, approval_rate_pct "
                      f"FROM ({approvals_sql.APPROVAL_BY_CATEGORY}) "
                      "ORDER BY total_transactions DESC, merchant_category NULLS FIRST")

BORDER_BRIEF = ("SELECT transaction_location AS transaction_type, total_transactions, approval_rate_pct, "
                f"avg_fraud_score FROM ({approvals_sql.APPROVAL_BY_BORDER}) ORDER BY transaction_type")

HIGH_RISK_APPROVED_BRIEF = ("SELECT transaction_id, amount, composite_risk_score, fraud_score, recommended_solutions "
                            f"FROM ({approvals_sql.HIGH_RISK_APPROVED.replace('LIMIT 100', 'LIMIT 50')}) "
                            "ORDER BY composite_risk_score DESC, transaction_id")

LOW_RISK_DECLINED_BRIEF = ("SELECT transaction_id, amount, composite_risk_score, decline_reason_description, geography "
                           f"FROM ({approvals_sql.LOW_RISK_DECLINED.replace('LIMIT 100', 'LIMIT 50')}) "
                           "ORDER BY composite_risk_score, transaction_id")

REFERENCE_SQL.update({
    "best_solution": BEST_SOLUTION,
    "approval_3ds_brief": APPROVAL_3DS_BRIEF,
    "retry_success_rate": RETRY_SUCCESS_RATE,
    "retry_recovered_revenue": RETRY_RECOVERED_REVENUE,
    "ticket_by_category": TICKET_BY_CATEGORY,
    "border_brief": BORDER_BRIEF,
    "high_risk_approved_brief": HIGH_RISK_APPROVED_BRIEF,
    "low_risk_declined_brief": LOW_RISK_DECLINED_BRIEF,
})

REASON_HOUR_PIVOT = (f"WITH {VALID_TX} SELECT hour_of_day, " + ", ".join(
    f"count(*) FILTER (WHERE decline_reason_description = '{d}') AS \"{d}\"" for d in REASON_DESCRIPTIONS.values())
    + " FROM tx WHERE NOT is_approved GROUP BY hour_of_day ORDER BY hour_of_day")

REFERENCE_SQL["reason_hour_pivot"] = REASON_HOUR_PIVOT
