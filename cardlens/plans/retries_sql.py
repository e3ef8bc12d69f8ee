"""Reference SQL of the retry dashboard and retry analyses (DuckDB, over the raw tables)."""

from cardlens.plans.sql_text import (AS_OF, APPROVAL_PROBABILITY, RISK_TX, VALID_TX, avg2, half_up_div,
                                     lookback, pct, utc, whole_seconds)

_RETRY = ("count(*) AS total_retries, count(*) FILTER (WHERE is_approved) AS successful_retries, "
          + pct("count(*) FILTER (WHERE is_approved)", "count(*)") + " AS success_rate_pct")
_RECOVERED = "coalesce(sum(amount) FILTER (WHERE is_approved), 0)"


def _linked(where: str) -> str:
    return (f"r AS (SELECT * FROM tx WHERE retry_attempt > 0 AND {where}), "
            "l AS (SELECT r.*, p.timestamp AS parent_timestamp, p.decline_reason_code AS parent_code, "
            "p.decline_reason_description AS parent_description FROM r JOIN tx p "
            "ON r.original_transaction_id = p.transaction_id)")


_WEEK = lookback(days=7)
_HOURS = half_up_div(f"{whole_seconds('timestamp')} - {whole_seconds('parent_timestamp')}", 3600, 1)

RETRY_OVERVIEW = f"""
WITH {VALID_TX}
SELECT count(*) AS total_retries, count(*) FILTER (WHERE is_approved) AS successful_retries,
       {pct("count(*) FILTER (WHERE is_approved)", "count(*)")} AS retry_success_rate_pct,
       {avg2('amount')} AS avg_amount, {_RECOVERED} AS recovered_revenue
FROM tx WHERE retry_attempt > 0 AND {_WEEK}
"""

RETRY_BY_REASON = f"""
WITH {VALID_TX}, {_linked(_WEEK)}
SELECT parent_code AS decline_reason_code, parent_description AS decline_reason_description, {_RETRY},
       {avg2('amount')} AS avg_amount, {_RECOVERED} AS recovered_revenue
FROM l GROUP BY 1, 2 ORDER BY total_retries DESC, 1 NULLS FIRST, 2 NULLS FIRST
"""

RETRY_BY_ATTEMPT = f"""
WITH {VALID_TX}
SELECT retry_attempt, {_RETRY}, {_RECOVERED} AS recovered_revenue
FROM tx WHERE retry_attempt > 0 AND {_WEEK} GROUP BY 1 ORDER BY 1
"""

RETRY_BY_DELAY_BUCKET = f"""
WITH {VALID_TX}, {_linked(_WEEK)}, b AS (
  SELECT *, CASE WHEN h < 6 THEN 0 WHEN h < 24 THEN 1 WHEN h < 48 THEN 2 WHEN h < 72 THEN 3 ELSE 4 END AS bucket
  FROM (SELECT *, {_HOURS} AS h FROM l))
SELECT CASE bucket WHEN 0 THEN '0-6 hours' WHEN 1 THEN '6-24 hours' WHEN 2 THEN '24-48 hours'
                   WHEN 3 THEN '48-72 hours' ELSE '72+ hours' END AS delay_bucket,
       parent_code AS decline_reason_code, {_RETRY}
FROM b GROUP BY bucket, parent_code HAVING count(*) > 10 ORDER BY parent_code NULLS FIRST, bucket
"""

RETRY_BY_GEOGRAPHY = f"""
WITH {VALID_TX}
SELECT geography, {_RETRY}, {_RECOVERED} AS recovered_revenue
FROM tx WHERE retry_attempt > 0 AND {_WEEK} GROUP BY 1 ORDER BY total_retries DESC, geography
"""

RETRY_DAILY_TREND = f"""
WITH {VALID_TX}
SELECT CAST({utc()} AS DATE) AS retry_date, {_RETRY}, {_RECOVERED} AS recovered_revenue
FROM tx WHERE retry_attempt > 0 AND {lookback(days=30)} GROUP BY 1 ORDER BY 1
"""

RETRY_INSUFFICIENT_FUNDS = f"""
WITH {VALID_TX}, {_linked(_WEEK)}
SELECT retry_attempt, {_RETRY}, {avg2('amount')} AS avg_amount, {_RECOVERED} AS recovered_revenue
FROM l WHERE parent_code = '51' GROUP BY 1 ORDER BY 1
"""

BLOCKED_RETRIES = f"""
WITH {RISK_TX}, p AS (SELECT *, {APPROVAL_PROBABILITY} AS prob FROM rtx
                      WHERE {_WEEK} AND NOT is_approved AND retry_attempt = 0)
SELECT decline_reason_code, decline_reason_description, count(*) AS blocked_count,
       round(avg(CAST(prob AS DECIMAL(20,8))), 4)::DOUBLE AS avg_probability, {avg2('amount')} AS avg_amount,
       (0.15 * count(*))::DOUBLE AS estimated_savings
FROM p WHERE prob < 0.30 GROUP BY 1, 2
ORDER BY blocked_count DESC, decline_reason_code NULLS FIRST, decline_reason_description NULLS FIRST
"""

RETRY_ROI = f"""
WITH {VALID_TX}, a AS (
  SELECT {_RETRY}, {_RECOVERED} AS rev FROM tx WHERE retry_attempt > 0 AND {_WEEK})
SELECT total_retries, successful_retries, success_rate_pct, rev::DOUBLE AS recovered_revenue,
       (0.15 * total_retries)::DOUBLE AS retry_cost, (rev - 0.15 * total_retries)::DOUBLE AS net_revenue,
       CASE WHEN total_retries > 0 THEN round((rev - 0.15 * total_retries) * 100 / (0.15 * total_retries), 2)::DOUBLE
       END AS roi_pct
FROM a
"""

RETRY_BY_CARDHOLDER = f"""
WITH {VALID_TX}
SELECT cardholder_id, {_RETRY}, sum(amount) AS total_amount, {_RECOVERED} AS recovered_amount
FROM tx WHERE retry_attempt > 0 AND {lookback(days=30)} GROUP BY 1 HAVING count(*) >= 3
ORDER BY total_retries DESC, cardholder_id LIMIT 100
"""

RETRY_BY_MERCHANT = f"""
WITH {VALID_TX}, m AS (SELECT DISTINCT merchant_id, merchant_name, category AS merchant_category FROM merchants)
SELECT t.merchant_id, m.merchant_name, m.merchant_category, {_RETRY}, {_RECOVERED} AS recovered_revenue
FROM tx t JOIN m ON t.merchant_id = m.merchant_id
WHERE retry_attempt > 0 AND {_WEEK} GROUP BY 1, 2, 3 HAVING count(*) > 20
ORDER BY recovered_revenue DESC, t.merchant_id LIMIT 50
"""

RETRY_QUEUE = f"""
WITH {RISK_TX}, q AS (
  SELECT *, {APPROVAL_PROBABILITY} AS prob, {whole_seconds(AS_OF)} - {whole_seconds()} AS secs FROM rtx
  WHERE {_WEEK} AND NOT is_approved AND retry_attempt = 0 AND decline_reason_code IS NOT NULL
    AND decline_reason_code NOT IN ('41', '43', '54', '59', '63'))
SELECT transaction_id, cardholder_id, merchant_id, amount, decline_reason_code, decline_reason_description,
       timestamp AS declined_at, {half_up_div('secs', 3600, 1)} AS hours_since_decline,
       prob AS predicted_approval_probability,
       CASE WHEN decline_reason_code = '51' AND secs >= 86400 THEN 'RETRY_NOW'
            WHEN decline_reason_code = '51' THEN 'RETRY_IN_' || CAST(floor(24 - secs / 3600.0) AS BIGINT) || '_HOURS'
            WHEN decline_reason_code IN ('61', '65') AND secs >= 86400 THEN 'RETRY_NOW'
            WHEN decline_reason_code IN ('05', '57', '62') AND secs >= 21600 THEN 'RETRY_NOW'
            ELSE 'WAIT' END AS retry_recommendation
FROM q WHERE prob >= 0.30
ORDER BY CASE WHEN decline_reason_code = '51' AND secs >= 86400 THEN 0 ELSE 1 END, prob DESC, transaction_id
LIMIT 1000
"""

RETRY_TIMING_CURVE = f"""
WITH {VALID_TX}, {_linked('TRUE')}, c AS (
  SELECT *, CAST({half_up_div("epoch_us(timestamp) - epoch_us(parent_timestamp)", 3600000000, 0)} AS INTEGER)
         AS delay_hours FROM l)
SELECT delay_hours, parent_code AS decline_reason_code, count(*) AS retry_count,
       count(*) FILTER (WHERE is_approved) AS success_count,
       (count(*) FILTER (WHERE is_approved)) / count(*) AS success_rate
FROM c GROUP BY 1, 2 ORDER BY decline_reason_code NULLS FIRST, delay_hours
"""

LINK_RETRIES = f"""
WITH {VALID_TX}, r AS (SELECT * FROM tx WHERE retry_attempt > 0 AND {_WEEK})
SELECT r.transaction_id, r.original_transaction_id, r.retry_attempt, r.is_approved, r.amount,
       {half_up_div(f"{whole_seconds('r.timestamp')} - {whole_seconds('p.timestamp')}", 3600, 1)} AS hours_between,
       p.decline_reason_code AS parent_decline_reason_code,
       p.decline_reason_description AS parent_decline_reason_description,
       p.hour_of_day AS parent_hour_of_day, p.day_of_week AS parent_day_of_week,
       p.day_of_month AS parent_day_of_month, p.is_weekend AS parent_is_weekend
FROM r JOIN tx p ON r.original_transaction_id = p.transaction_id
"""

# Reference SQL per query name.
REFERENCE_SQL = {
    "retry_overview": RETRY_OVERVIEW,
    "retry_by_reason": RETRY_BY_REASON,
    "retry_by_attempt": RETRY_BY_ATTEMPT,
    "retry_by_delay_bucket": RETRY_BY_DELAY_BUCKET,
    "retry_by_geography": RETRY_BY_GEOGRAPHY,
    "retry_daily_trend": RETRY_DAILY_TREND,
    "retry_insufficient_funds": RETRY_INSUFFICIENT_FUNDS,
    "blocked_retries": BLOCKED_RETRIES,
    "retry_roi": RETRY_ROI,
    "retry_by_cardholder": RETRY_BY_CARDHOLDER,
    "retry_by_merchant": RETRY_BY_MERCHANT,
    "retry_queue": RETRY_QUEUE,
    "retry_timing_curve": RETRY_TIMING_CURVE,
    "link_retries": LINK_RETRIES,
}
