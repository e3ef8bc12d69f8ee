"""Reference SQL of the approval dashboard (DuckDB, over the raw tables)."""

from cardlens.plans.sql_text import RISK_TX, SOLUTIONS, VALID_TX, avg2, lookback, pct, utc

_APPROVAL = ("count(*) AS total_transactions, count(*) FILTER (WHERE is_approved) AS approved_transactions, "
             + pct("count(*) FILTER (WHERE is_approved)", "count(*)") + " AS approval_rate_pct")

APPROVAL_OVERVIEW = f"""
WITH {VALID_TX}
SELECT {_APPROVAL}, {avg2('amount')} AS avg_amount, {avg2('processing_time_ms')} AS avg_processing_time_ms,
       {avg2('fraud_score')} AS avg_fraud_score
FROM tx WHERE {lookback(hours=24)}
"""

APPROVAL_HOURLY_TREND = f"""
WITH {VALID_TX}
SELECT date_trunc('hour', {utc()}) AT TIME ZONE 'UTC' AS hour, {_APPROVAL}
FROM tx WHERE {lookback(days=7)} GROUP BY 1 ORDER BY 1
"""

APPROVAL_BY_GEOGRAPHY = f"""
WITH {RISK_TX}
SELECT geography, {_APPROVAL}, {avg2('amount')} AS avg_amount, {avg2('risk')} AS avg_risk_score
FROM rtx WHERE {lookback(days=7)} GROUP BY geography ORDER BY total_transactions DESC, geography
"""

APPROVAL_BY_SOLUTION = f"""
WITH {RISK_TX}, sol AS (SELECT is_approved, amount, unnest({SOLUTIONS}) AS solution FROM rtx WHERE {lookback(days=7)})
SELECT solution, {_APPROVAL}, {avg2('amount')} AS avg_amount
FROM sol GROUP BY solution ORDER BY approval_rate_pct DESC, solution
"""

APPROVAL_BY_CATEGORY = f"""
WITH {RISK_TX}
SELECT merchant_category, {_APPROVAL}, {avg2('amount')} AS avg_amount,
       count(DISTINCT merchant_id) AS unique_merchants
FROM rtx WHERE {lookback(days=7)} GROUP BY merchant_category HAVING count(*) > 100
ORDER BY total_transactions DESC, merchant_category ASC NULLS FIRST LIMIT 20
"""

APPROVAL_BY_NETWORK = f"""
WITH {VALID_TX}
SELECT upper(trim(card_network)) AS card_network, {_APPROVAL}, {avg2('processing_time_ms')} AS avg_processing_time_ms
FROM tx WHERE {lookback(days=7)} GROUP BY 1 ORDER BY total_transactions DESC, card_network
"""

APPROVAL_BY_TYPE = f"""
WITH {VALID_TX}
SELECT transaction_type, {_APPROVAL}, {avg2('amount')} AS avg_amount
FROM tx WHERE {lookback(days=7)} GROUP BY 1 ORDER BY total_transactions DESC, transaction_type
"""

APPROVAL_BY_HOUR_OF_DAY = f"""
WITH {VALID_TX}
SELECT hour_of_day, {_APPROVAL} FROM tx WHERE {lookback(days=7)} GROUP BY 1 ORDER BY 1
"""

HIGH_RISK_APPROVED = f"""
WITH {RISK_TX}
SELECT transaction_id, timestamp, amount, geography, CAST(risk AS DOUBLE) AS composite_risk_score, fraud_score,
       {SOLUTIONS} AS recommended_solutions, is_approved
FROM rtx WHERE {lookback(hours=24)} AND is_approved AND risk > 70
ORDER BY risk DESC, transaction_id LIMIT 100
"""

LOW_RISK_DECLINED = f"""
WITH {RISK_TX}
SELECT transaction_id, timestamp, amount, geography, CAST(risk AS DOUBLE) AS composite_risk_score,
       decline_reason_code, decline_reason_description, {SOLUTIONS} AS recommended_solutions
FROM rtx WHERE {lookback(hours=24)} AND NOT is_approved AND risk < 30
ORDER BY risk ASC, transaction_id LIMIT 100
"""

APPROVAL_BY_3DS = f"""
WITH {VALID_TX}
SELECT CASE WHEN requires_3ds THEN 'With 3DS' ELSE 'Without 3DS' END AS auth_type, {_APPROVAL},
       {avg2('amount')} AS avg_amount
FROM tx WHERE {lookback(days=7)} GROUP BY 1 ORDER BY 1
"""

APPROVAL_BY_BORDER = f"""
WITH {VALID_TX}
SELECT CASE WHEN is_cross_border THEN 'Cross-Border' ELSE 'Domestic' END AS transaction_location, {_APPROVAL},
       {avg2('fraud_score')} AS avg_fraud_score
FROM tx WHERE {lookback(days=7)} GROUP BY 1 ORDER BY 1
"""

PEAK_HOURS = f"""
WITH {VALID_TX}, h AS (SELECT hour_of_day, count(*) AS transaction_count FROM tx WHERE {lookback(days=7)} GROUP BY 1)
SELECT hour_of_day, transaction_count, {pct('transaction_count', 'sum(transaction_count) OVER ()')} AS pct_of_transactions
FROM h ORDER BY transaction_count DESC, hour_of_day LIMIT 5
"""

# Reference SQL per query name.
REFERENCE_SQL = {
    "approval_overview": APPROVAL_OVERVIEW,
    "approval_hourly_trend": APPROVAL_HOURLY_TREND,
    "approval_by_geography": APPROVAL_BY_GEOGRAPHY,
    "approval_by_solution": APPROVAL_BY_SOLUTION,
    "approval_by_category": APPROVAL_BY_CATEGORY,
    "approval_by_network": APPROVAL_BY_NETWORK,
    "approval_by_type": APPROVAL_BY_TYPE,
    "approval_by_hour_of_day": APPROVAL_BY_HOUR_OF_DAY,
    "high_risk_approved": HIGH_RISK_APPROVED,
    "low_risk_declined": LOW_RISK_DECLINED,
    "approval_by_3ds": APPROVAL_BY_3DS,
    "approval_by_border": APPROVAL_BY_BORDER,
    "peak_hours": PEAK_HOURS,
}
