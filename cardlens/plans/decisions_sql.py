"""Reference SQL of the per-transaction decisions, screens and profiles (DuckDB, over the raw tables)."""

from cardlens.plans.sql_text import ADVICE, AS_OF, APPROVAL_PROBABILITY, RISK_TX, SOLUTIONS, VALID_TX, whole_seconds

_H = f"(({whole_seconds(AS_OF)} - {whole_seconds()}) / 3600.0)"

COMPOSITE_RISK = f"""
WITH {RISK_TX}
SELECT transaction_id, CAST(risk AS DOUBLE) AS composite_risk_score FROM rtx
"""

TRANSACTION_APPROVAL_PROBABILITY = f"""
WITH {RISK_TX}
SELECT transaction_id, {APPROVAL_PROBABILITY} AS predicted_approval_probability FROM rtx
"""

RECOMMEND_SOLUTIONS = f"""
WITH {RISK_TX}
SELECT transaction_id, {SOLUTIONS} AS recommended_solutions FROM rtx
"""

RECOMMEND_SOLUTIONS_BASIC = f"""
WITH {RISK_TX}, s AS (
  SELECT transaction_id, list_filter([CASE WHEN requires_3ds OR amount > 500 OR fraud_score > 50 THEN '3DS' END,
      CASE WHEN fraud_score > 40 THEN 'Antifraud' END, CASE WHEN amount > 1000 THEN 'IDPay' END,
      CASE WHEN c_risk < 50 AND m_risk < 50 THEN 'NetworkToken' END,
      CASE WHEN c_risk < 30 AND fraud_score < 20 THEN 'Passkey' END], lambda x: x IS NOT NULL) AS l FROM rtx)
SELECT transaction_id, CASE WHEN len(l) = 0 THEN 'DataShareOnly' ELSE array_to_string(l, ',') END
       AS recommended_payment_solution FROM s
"""

RECOMMEND_SOLUTIONS_COSTED = f"""
WITH {RISK_TX}, s AS (
  SELECT transaction_id, amount, list_filter([CASE WHEN amount > 500 OR risk > 50 THEN '3DS' END,
      CASE WHEN risk < 30 THEN 'NetworkToken' END, CASE WHEN amount > 1000 THEN 'IDPay' END,
      CASE WHEN geography IN ('LATAM', 'APAC') THEN 'Antifraud' END], lambda x: x IS NOT NULL) AS l FROM rtx),
f AS (SELECT transaction_id, amount, CASE WHEN len(l) = 0 THEN ['DataShareOnly'] ELSE l END AS solutions FROM s),
t AS (SELECT transaction_id, amount, solutions,
        list_sum(list_transform(solutions, lambda x: CASE x WHEN '3DS' THEN 0.05 WHEN 'Antifraud' THEN 0.08
          WHEN 'IDPay' THEN 0.12 WHEN 'NetworkToken' THEN 0.15 WHEN 'Passkey' THEN 0.20 ELSE 0.03 END)) AS lift,
        list_sum(list_transform(solutions, lambda x: CASE x WHEN '3DS' THEN 0.15 WHEN 'Antifraud' THEN 0.10
          WHEN 'IDPay' THEN 0.20 WHEN 'NetworkToken' THEN 0.25 WHEN 'Passkey' THEN 0.30 ELSE 0.05 END)) AS cost
      FROM f)
SELECT transaction_id, solutions, round(lift, 3)::DOUBLE AS total_lift, round(cost, 2)::DOUBLE AS total_cost,
       ((2 * CAST(round(lift, 3) * 1000 AS HUGEINT) * CAST(amount * 100 AS HUGEINT) + 10 * CAST(round(cost, 2) * 100 AS HUGEINT))
        // (20 * CAST(round(cost, 2) * 100 AS HUGEINT))) / 100.0::DOUBLE AS roi
FROM t
"""

CLASSIFY_DECLINES = f"""
WITH {VALID_TX}, c AS (
  SELECT transaction_id, decline_reason_code,
    CASE decline_reason_code WHEN '51' THEN 'INSUFFICIENT_FUNDS' WHEN '05' THEN 'ISSUER_POLICY'
      WHEN '12' THEN 'INVALID_TRANSACTION' WHEN '41' THEN 'FRAUD_LOST_CARD' WHEN '43' THEN 'FRAUD_STOLEN_CARD'
      WHEN '54' THEN 'EXPIRED_CARD' WHEN '55' THEN 'INCORRECT_PIN' WHEN '57' THEN 'ISSUER_RESTRICTION'
      WHEN '59' THEN 'FRAUD_SUSPECTED' WHEN '61' THEN 'LIMIT_EXCEEDED' WHEN '62' THEN 'CARD_RESTRICTED'
      WHEN '63' THEN 'SECURITY_VIOLATION' WHEN '65' THEN 'LIMIT_EXCEEDED' ELSE 'OTHER' END AS root_cause,
    CASE WHEN decline_reason_code = '51' THEN 'INSUFFICIENT_FUNDS'
      WHEN decline_reason_code IN ('05', '57', '62') THEN 'ISSUER_RESTRICTION'
      WHEN decline_reason_code IN ('41', '43', '59', '63') THEN 'FRAUD_RELATED'
      WHEN decline_reason_code = '54' THEN 'EXPIRED_CARD'
      WHEN decline_reason_code IN ('61', '65') THEN 'LIMIT_EXCEEDED' ELSE 'OTHER' END AS cause_group
  FROM tx WHERE NOT is_approved)
SELECT transaction_id, decline_reason_code, root_cause, cause_group,
  CASE cause_group WHEN 'INSUFFICIENT_FUNDS' THEN 0.65 WHEN 'EXPIRED_CARD' THEN 0.75 WHEN 'LIMIT_EXCEEDED' THEN 0.55
    WHEN 'ISSUER_RESTRICTION' THEN 0.35 WHEN 'FRAUD_RELATED' THEN 0.05 ELSE 0.25 END::DOUBLE AS recovery_rate,
  CASE cause_group WHEN 'INSUFFICIENT_FUNDS' THEN 'HIGH' WHEN 'EXPIRED_CARD' THEN 'HIGH'
    WHEN 'FRAUD_RELATED' THEN 'LOW' ELSE 'MEDIUM' END AS recoverability,
  {ADVICE.format(g='cause_group')} AS action
FROM c
"""

RETRY_ADVICE = f"""
WITH {VALID_TX}, d AS (SELECT *, {_H} AS h FROM tx WHERE NOT is_approved AND timestamp <= {AS_OF})
SELECT transaction_id,
  CASE WHEN decline_reason_code IN ('41', '43', '59', '63') OR decline_reason_code = '54' OR retry_attempt >= 3
       THEN false ELSE true END AS should_retry,
  CASE WHEN decline_reason_code IN ('41', '43', '59', '63') OR decline_reason_code = '54' OR retry_attempt >= 3 THEN NULL
       WHEN decline_reason_code = '51' AND h < 24 THEN 24 WHEN decline_reason_code = '51' THEN 0
       ELSE 24 END::INTEGER AS recommended_delay_hours,
  CASE WHEN decline_reason_code IN ('41', '43', '59', '63') THEN 0.05 WHEN decline_reason_code = '54' THEN 0.10
       WHEN retry_attempt >= 3 THEN 0.15 WHEN decline_reason_code = '51' AND h < 72 THEN 0.65
       WHEN decline_reason_code = '51' THEN 0.40 WHEN decline_reason_code IN ('61', '65') THEN 0.55
       ELSE 0.35 END::DOUBLE AS expected_success_rate
FROM d
"""

RETRY_TRIAGE = f"""
WITH {VALID_TX}, d AS (SELECT *, {_H} AS h FROM tx WHERE NOT is_approved AND timestamp <= {AS_OF})
SELECT transaction_id,
  CASE WHEN decline_reason_code IN ('41', '43', '59', '63') THEN 'DO_NOT_RETRY'
       WHEN decline_reason_code = '54' THEN 'CONDITIONAL' WHEN retry_attempt >= 3 THEN 'DO_NOT_RETRY'
       WHEN decline_reason_code = '51' AND h >= 24 THEN 'RETRY' ELSE 'WAIT' END AS verdict
FROM d
"""

DERIVE_TRANSACTION_FIELDS = f"""
WITH {VALID_TX}, u AS (SELECT *, timestamp AT TIME ZONE 'UTC' AS t FROM tx)
SELECT transaction_id, CAST(hour(t) AS INTEGER) AS hour_of_day, CAST(isodow(t) - 1 AS INTEGER) AS day_of_week,
       CAST(day(t) AS INTEGER) AS day_of_month, isodow(t) >= 6 AS is_weekend,
       coalesce(transaction_type = 'RECURRING', false) AS merchant_initiated,
       CASE decline_reason_code WHEN '51' THEN 'Insufficient Funds' WHEN '05' THEN 'Do Not Honor'
         WHEN '12' THEN 'Invalid Transaction' WHEN '41' THEN 'Lost Card' WHEN '43' THEN 'Stolen Card'
         WHEN '54' THEN 'Expired Card' WHEN '55' THEN 'Incorrect PIN' WHEN '57' THEN 'Transaction Not Permitted'
         WHEN '59' THEN 'Suspected Fraud' WHEN '61' THEN 'Exceeds Withdrawal Limit' WHEN '62' THEN 'Restricted Card'
         WHEN '63' THEN 'Security Violation' WHEN '65' THEN 'Exceeds Frequency Limit' END AS decline_reason_description
FROM u
"""

EXPAND_RETRY_CANDIDATES = f"""
WITH {VALID_TX}, d AS (SELECT *, unnest([1, 6, 24, 48, 72, 168]) AS delay FROM tx WHERE NOT is_approved)
SELECT transaction_id AS original_transaction_id, CAST(delay AS INTEGER) AS retry_delay_hours,
       timestamp + delay * INTERVAL 1 HOUR AS candidate_time, retry_attempt + 1 AS retry_attempt, decline_reason_code,
       CASE WHEN decline_reason_code = '51' AND delay >= 24 THEN 0.65
            WHEN decline_reason_code IN ('41', '43', '59', '63') THEN 0.05
            WHEN decline_reason_code = '54' THEN 0.10 ELSE 0.35 END::DOUBLE AS prior_success_rate
FROM d
"""

SOLUTION_ECONOMICS = f"""
WITH {VALID_TX}, u AS (
  SELECT DISTINCT transaction_id, is_approved, trim(s) AS solution
  FROM tx, unnest(string_split(payment_solutions_applied, ',')) AS x(s) WHERE trim(s) <> '')
SELECT solution, count(*) AS usage, (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate,
  CASE solution WHEN '3DS' THEN 0.15 WHEN 'Antifraud' THEN 0.10 WHEN 'IDPay' THEN 0.20 WHEN 'NetworkToken' THEN 0.25
    WHEN 'Passkey' THEN 0.30 WHEN 'DataShareOnly' THEN 0.05 END::DOUBLE AS unit_cost,
  CASE solution WHEN '3DS' THEN 0.05 WHEN 'Antifraud' THEN 0.08 WHEN 'IDPay' THEN 0.12 WHEN 'NetworkToken' THEN 0.15
    WHEN 'Passkey' THEN 0.20 WHEN 'DataShareOnly' THEN 0.03 END::DOUBLE AS configured_lift
FROM u GROUP BY solution ORDER BY solution
"""

BASELINE_APPROVAL = f"""
WITH {VALID_TX}, p AS (
  SELECT geography, is_approved, greatest(0.0, least(1.0, 0.85 - CASE WHEN amount > 1000 THEN 0.05 ELSE 0 END
    + CASE geography WHEN 'US' THEN 0.05 WHEN 'UK' THEN 0.03 WHEN 'EU' THEN 0.02 WHEN 'LATAM' THEN -0.03 ELSE 0 END
    + CASE transaction_type WHEN 'RECURRING' THEN 0.05 WHEN 'REFUND' THEN 0.10 WHEN 'AUTHORIZATION' THEN 0.02 ELSE 0 END
    - CASE WHEN hour_of_day < 6 OR hour_of_day > 22 THEN 0.05 ELSE 0 END
    - CASE WHEN is_weekend THEN 0.02 ELSE 0 END)) AS prior FROM tx)
SELECT geography, count(*) AS transactions, avg(prior)::DOUBLE AS expected_rate,
       (count(*) FILTER (WHERE is_approved)) / count(*) AS actual_rate,
       (count(*) FILTER (WHERE is_approved)) / count(*) - avg(prior)::DOUBLE AS gap
FROM p GROUP BY geography ORDER BY geography
"""

FRAUD_SCREEN = f"""
WITH {VALID_TX}, s AS (
  SELECT DISTINCT ON (transaction_id) * FROM fraud_signals ORDER BY transaction_id, scored_at DESC),
j AS (SELECT tx.transaction_id, CASE WHEN s.transaction_id IS NOT NULL THEN least(100, s.fraud_score
        + CASE WHEN tx.amount > 1000 THEN 10 WHEN tx.amount > 500 THEN 5 ELSE 0 END
        + CASE tx.geography WHEN 'US' THEN 0 WHEN 'UK' THEN 1 WHEN 'EU' THEN 2 WHEN 'LATAM' THEN 5 ELSE 3 END)::DOUBLE
        END AS screen_score, s.card_testing_pattern, s.account_takeover_pattern, s.synthetic_identity_pattern
      FROM tx LEFT JOIN s ON tx.transaction_id = s.transaction_id)
SELECT transaction_id, screen_score,
  CASE WHEN screen_score IS NULL THEN NULL
       WHEN screen_score > 80 OR coalesce(card_testing_pattern, false) OR coalesce(account_takeover_pattern, false)
            OR coalesce(synthetic_identity_pattern, false) THEN 'DECLINE'
       WHEN screen_score > 60 THEN 'REVIEW' WHEN screen_score > 40 THEN 'CHALLENGE' ELSE 'APPROVE' END AS verdict
FROM j
"""

AML_SCREEN = """
WITH e AS (SELECT DISTINCT cardholder_id AS entity_id, 'CARDHOLDER' AS entity_type FROM cardholders
           UNION ALL SELECT DISTINCT merchant_id, 'MERCHANT' FROM merchants),
s AS (SELECT entity_id, screening_date, coalesce(country IN ('KP', 'IR', 'SY', 'CU'), false) AS high_risk_jurisdiction,
        CASE WHEN coalesce(ofac_match, false) OR coalesce(un_sanctions_match, false) OR coalesce(eu_sanctions_match, false)
             THEN 'BLOCKED'
             WHEN coalesce(pep_match, false) OR coalesce(country IN ('KP', 'IR', 'SY', 'CU'), false)
                  OR coalesce(aml_risk_score > 80, false) THEN 'ENHANCED_DUE_DILIGENCE'
             WHEN coalesce(aml_risk_score > 50, false) THEN 'STANDARD_DUE_DILIGENCE' ELSE 'CLEAR' END AS aml_status
      FROM aml_screenings),
l AS (SELECT DISTINCT ON (entity_id) * FROM s ORDER BY entity_id, screening_date DESC,
        CASE aml_status WHEN 'BLOCKED' THEN 0 WHEN 'ENHANCED_DUE_DILIGENCE' THEN 1
                        WHEN 'STANDARD_DUE_DILIGENCE' THEN 2 ELSE 3 END)
SELECT e.entity_id, e.entity_type, l.high_risk_jurisdiction, l.aml_status, l.screening_date
FROM e LEFT JOIN l ON e.entity_id = l.entity_id ORDER BY entity_type, entity_id
"""

MERCHANT_RISK_PROFILE = """
WITH m AS (SELECT DISTINCT merchant_id, mcc, business_age_months, merchant_size FROM merchants),
r AS (SELECT merchant_id, coalesce(mcc IN ('7995', '5993', '6211', '5816', '5817', '5818'), false) AS hr,
        CAST(greatest(0, least(100, 50 + CASE WHEN coalesce(mcc IN ('7995', '5993', '6211', '5816', '5817', '5818'), false)
          THEN 30 ELSE 0 END + CASE WHEN business_age_months < 12 THEN 15 WHEN business_age_months > 60 THEN -10 ELSE 0 END
          + CASE merchant_size WHEN 'ENTERPRISE' THEN -15 WHEN 'SMALL' THEN 10 ELSE 0 END)) AS INTEGER) AS risk FROM m)
SELECT merchant_id, hr AS is_high_risk_category, risk AS derived_risk_score,
       round(greatest(0.50, least(0.99, 0.90 - CAST(risk AS DECIMAL(10,4)) / 200)), 4)::DOUBLE AS implied_approval_rate
FROM r ORDER BY merchant_id
"""

DATA_QUALITY_REPORT = """
SELECT (SELECT count(*) FROM card_txns) AS transaction_rows, (SELECT count(*) FROM cardholders) AS cardholder_rows,
       (SELECT count(*) FROM merchants) AS merchant_rows,
       (SELECT (count(*) FILTER (WHERE is_approved)) / count(*) FROM card_txns) AS approval_rate,
       (SELECT avg(amount)::DOUBLE FROM card_txns) AS avg_amount,
       (SELECT min(timestamp) FROM card_txns) AS min_timestamp, (SELECT max(timestamp) FROM card_txns) AS max_timestamp,
       (SELECT (count(*) FILTER (WHERE threeds_enrolled)) / count(*) FROM cardholders) AS cardholder_3ds_share,
       (SELECT (count(*) FILTER (WHERE digital_wallet_enrolled)) / count(*) FROM cardholders) AS cardholder_wallet_share,
       (SELECT (count(*) FILTER (WHERE pci_compliant)) / count(*) FROM merchants) AS merchant_pci_share,
       (SELECT (count(*) FILTER (WHERE threeds_enabled)) / count(*) FROM merchants) AS merchant_3ds_share
"""

CHECK_TRANSACTION_CONSTRAINTS = """
WITH v AS (SELECT DISTINCT transaction_id, list_sort(list_distinct(list_filter([
    CASE WHEN NOT coalesce(amount > 0, false) THEN 'amount_positive' END,
    CASE WHEN NOT coalesce(fraud_score BETWEEN 0 AND 100, false) THEN 'fraud_score_range' END,
    CASE WHEN transaction_id IS NULL THEN 'transaction_id_not_null' END,
    CASE WHEN cardholder_id IS NULL THEN 'cardholder_id_not_null' END,
    CASE WHEN merchant_id IS NULL THEN 'merchant_id_not_null' END,
    CASE WHEN timestamp IS NULL THEN 'timestamp_not_null' END,
    CASE WHEN amount IS NULL THEN 'amount_not_null' END,
    CASE WHEN currency IS NULL THEN 'currency_not_null' END,
    CASE WHEN card_network IS NULL THEN 'card_network_not_null' END,
    CASE WHEN transaction_type IS NULL THEN 'transaction_type_not_null' END,
    CASE WHEN geography IS NULL THEN 'geography_not_null' END,
    CASE WHEN merchant_country IS NULL THEN 'merchant_country_not_null' END,
    CASE WHEN cardholder_country IS NULL THEN 'cardholder_country_not_null' END,
    CASE WHEN is_approved IS NULL THEN 'is_approved_not_null' END,
    CASE WHEN fraud_score IS NULL THEN 'fraud_score_not_null' END,
    CASE WHEN requires_3ds IS NULL THEN 'requires_3ds_not_null' END,
    CASE WHEN threeds_authenticated IS NULL THEN 'threeds_authenticated_not_null' END,
    CASE WHEN processing_time_ms IS NULL THEN 'processing_time_ms_not_null' END,
    CASE WHEN hour_of_day IS NULL THEN 'hour_of_day_not_null' END,
    CASE WHEN day_of_week IS NULL THEN 'day_of_week_not_null' END,
    CASE WHEN day_of_month IS NULL THEN 'day_of_month_not_null' END,
    CASE WHEN is_weekend IS NULL THEN 'is_weekend_not_null' END,
    CASE WHEN is_cross_border IS NULL THEN 'is_cross_border_not_null' END,
    CASE WHEN is_card_present IS NULL THEN 'is_card_present_not_null' END,
    CASE WHEN merchant_initiated IS NULL THEN 'merchant_initiated_not_null' END,
    CASE WHEN retry_attempt IS NULL THEN 'retry_attempt_not_null' END], lambda x: x IS NOT NULL))) AS violations
  FROM card_txns)
SELECT transaction_id, violations FROM v WHERE len(violations) > 0
"""

STREAM_NEW_TRANSACTIONS = """
SELECT * FROM card_txns WHERE ingested_at > TIMESTAMPTZ '2025-10-01 00:00:00+00'
"""

# Reference SQL per query name.
REFERENCE_SQL = {
    "composite_risk": COMPOSITE_RISK,
    "approval_probability": TRANSACTION_APPROVAL_PROBABILITY,
    "recommend_solutions": RECOMMEND_SOLUTIONS,
    "recommend_solutions_basic": RECOMMEND_SOLUTIONS_BASIC,
    "recommend_solutions_costed": RECOMMEND_SOLUTIONS_COSTED,
    "classify_declines": CLASSIFY_DECLINES,
    "retry_advice": RETRY_ADVICE,
    "retry_triage": RETRY_TRIAGE,
    "derive_transaction_fields": DERIVE_TRANSACTION_FIELDS,
    "expand_retry_candidates": EXPAND_RETRY_CANDIDATES,
    "solution_economics": SOLUTION_ECONOMICS,
    "baseline_approval": BASELINE_APPROVAL,
    "fraud_screen": FRAUD_SCREEN,
    "aml_screen": AML_SCREEN,
    "merchant_risk_profile": MERCHANT_RISK_PROFILE,
    "data_quality_report": DATA_QUALITY_REPORT,
    "check_transaction_constraints": CHECK_TRANSACTION_CONSTRAINTS,
    "stream_new_transactions": STREAM_NEW_TRANSACTIONS,
}

RETRY_DECISION = f"""
WITH {RISK_TX}, d AS (SELECT *, {APPROVAL_PROBABILITY} AS p, {_H} AS h FROM rtx
                      WHERE NOT is_approved AND timestamp <= {AS_OF}),
c AS (SELECT transaction_id,
  CASE WHEN decline_reason_code IN ('41', '43', '59', '63') THEN 0 WHEN decline_reason_code = '54' THEN 1
       WHEN retry_attempt >= 3 THEN 2 WHEN p < 0.30 THEN 3
       WHEN decline_reason_code = '51' AND h < 24 THEN 4 WHEN decline_reason_code = '51' AND h < 72 THEN 5
       WHEN decline_reason_code IN ('61', '65') THEN 6 WHEN decline_reason_code IN ('05', '57', '62') THEN 7
       ELSE 8 END AS line FROM d)
SELECT transaction_id, line >= 4 AS should_retry,
  CASE line WHEN 4 THEN 24 WHEN 5 THEN 48 WHEN 6 THEN 24 WHEN 7 THEN 6 WHEN 8 THEN 24 END::INTEGER
    AS recommended_delay_hours,
  CASE line WHEN 0 THEN 'Fraud-related decline; never retried' WHEN 1 THEN 'Expired card; update the card instead'
    WHEN 2 THEN 'Retry limit reached' WHEN 3 THEN 'Approval probability below 0.30'
    WHEN 4 THEN 'Insufficient funds; retry after 24 hours' WHEN 5 THEN 'Insufficient funds; retry after 48 hours'
    WHEN 6 THEN 'Limit exceeded; retry after 24 hours' WHEN 7 THEN 'Issuer decline; retry after 6 hours'
    ELSE 'Standard retry after 24 hours' END AS reason
FROM c
"""

REFERENCE_SQL["retry_decision"] = RETRY_DECISION
