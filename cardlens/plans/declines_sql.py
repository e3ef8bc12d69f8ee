"""Reference SQL of the decline dashboard and decline analyses (DuckDB, over the raw tables)."""

from cardlens.plans.sql_text import ADVICE, AS_OF, RISK_TX, VALID_TX, avg2, lookback, pct, utc

_CAUSE_GROUP = ("CASE decline_reason_code WHEN '51' THEN 'INSUFFICIENT_FUNDS' WHEN '05' THEN 'ISSUER_RESTRICTION' "
                "WHEN '12' THEN 'OTHER' WHEN '41' THEN 'FRAUD_RELATED' WHEN '43' THEN 'FRAUD_RELATED' "
                "WHEN '54' THEN 'EXPIRED_CARD' WHEN '55' THEN 'OTHER' WHEN '57' THEN 'ISSUER_RESTRICTION' "
                "WHEN '59' THEN 'FRAUD_RELATED' WHEN '61' THEN 'LIMIT_EXCEEDED' WHEN '62' THEN 'ISSUER_RESTRICTION' "
                "WHEN '63' THEN 'FRAUD_RELATED' WHEN '65' THEN 'LIMIT_EXCEEDED' ELSE 'OTHER' END")
_ROOT_CAUSE = ("CASE decline_reason_code WHEN '51' THEN 'INSUFFICIENT_FUNDS' WHEN '05' THEN 'ISSUER_POLICY' "
               "WHEN '12' THEN 'INVALID_TRANSACTION' WHEN '41' THEN 'FRAUD_LOST_CARD' WHEN '43' THEN 'FRAUD_STOLEN_CARD' "
               "WHEN '54' THEN 'EXPIRED_CARD' WHEN '55' THEN 'INCORRECT_PIN' WHEN '57' THEN 'ISSUER_RESTRICTION' "
               "WHEN '59' THEN 'FRAUD_SUSPECTED' WHEN '61' THEN 'LIMIT_EXCEEDED' WHEN '62' THEN 'CARD_RESTRICTED' "
               "WHEN '63' THEN 'SECURITY_VIOLATION' WHEN '65' THEN 'LIMIT_EXCEEDED' ELSE 'OTHER' END")
_RECOVERY = ("CASE {g} WHEN 'INSUFFICIENT_FUNDS' THEN 0.65 WHEN 'EXPIRED_CARD' THEN 0.75 "
             "WHEN 'LIMIT_EXCEEDED' THEN 0.55 WHEN 'ISSUER_RESTRICTION' THEN 0.35 WHEN 'FRAUD_RELATED' THEN 0.05 "
             "ELSE 0.25 END::DOUBLE")
_RECOVERABILITY = ("CASE {g} WHEN 'INSUFFICIENT_FUNDS' THEN 'HIGH' WHEN 'EXPIRED_CARD' THEN 'HIGH' "
                   "WHEN 'FRAUD_RELATED' THEN 'LOW' ELSE 'MEDIUM' END")

_WEEK_DECLINES = f"d AS (SELECT * FROM rtx WHERE {lookback(days=7)} AND NOT is_approved)"

DECLINE_OVERVIEW = f"""
WITH {RISK_TX}, {_WEEK_DECLINES}
SELECT count(*) AS total_declines, {avg2('amount')} AS avg_amount, {avg2('risk')} AS avg_risk_score,
       count(DISTINCT cardholder_id) AS unique_cardholders, count(DISTINCT merchant_id) AS unique_merchants,
       sum(amount) AS total_declined_amount
FROM d
"""

DECLINE_REASON_SHARE = f"""
WITH {RISK_TX}, {_WEEK_DECLINES}, g AS (
  SELECT decline_reason_code, decline_reason_description, count(*) AS decline_count,
         {avg2('amount')} AS avg_amount, {avg2('fraud_score')} AS avg_fraud_score, {avg2('risk')} AS avg_risk_score
  FROM d GROUP BY ALL)
SELECT decline_reason_code, decline_reason_description, decline_count,
       {pct('decline_count', 'sum(decline_count) OVER ()')} AS pct_of_declines, avg_amount, avg_fraud_score, avg_risk_score
FROM g ORDER BY decline_count DESC, decline_reason_code NULLS FIRST, decline_reason_description NULLS FIRST
"""

DECLINE_DAILY_TREND = f"""
WITH {VALID_TX}
SELECT CAST({utc()} AS DATE) AS decline_date, count(*) AS decline_count,
       count(DISTINCT cardholder_id) AS unique_cardholders, {avg2('amount')} AS avg_amount, sum(amount) AS total_amount
FROM tx WHERE {lookback(days=30)} AND NOT is_approved GROUP BY 1 ORDER BY 1
"""

DECLINE_GEOGRAPHY_SHARE = f"""
WITH {VALID_TX}, g AS (
  SELECT geography, decline_reason_description, count(*) AS decline_count, {avg2('amount')} AS avg_amount
  FROM tx WHERE {lookback(days=7)} AND NOT is_approved GROUP BY ALL)
SELECT *, {pct('decline_count', 'sum(decline_count) OVER (PARTITION BY geography)')} AS pct_within_geography
FROM g ORDER BY geography, decline_count DESC, decline_reason_description NULLS FIRST
"""

DECLINE_BY_CATEGORY = f"""
WITH {RISK_TX}, {_WEEK_DECLINES}
SELECT merchant_category, count(*) AS decline_count, {avg2('amount')} AS avg_amount,
       count(DISTINCT merchant_id) AS unique_merchants, {avg2('m_risk')} AS avg_merchant_risk
FROM d GROUP BY 1 HAVING count(*) > 50 ORDER BY decline_count DESC, merchant_category NULLS FIRST LIMIT 20
"""

DECLINE_BY_HOUR_OF_DAY = f"""
WITH {VALID_TX}
SELECT hour_of_day, count(*) AS decline_count, {avg2('amount')} AS avg_amount, {avg2('fraud_score')} AS avg_fraud_score
FROM tx WHERE {lookback(days=7)} AND NOT is_approved GROUP BY 1 ORDER BY 1
"""

DECLINE_WEEK_HEATMAP = f"""
WITH {VALID_TX}
SELECT day_of_week, hour_of_day, count(*) AS decline_count
FROM tx WHERE {lookback(days=7)} AND NOT is_approved GROUP BY 1, 2 ORDER BY 1, 2
"""

DECLINE_ROOT_CAUSE_SHARE = f"""
WITH {VALID_TX}, g AS (
  SELECT {_CAUSE_GROUP} AS cause_group, count(*) AS decline_count, {avg2('amount')} AS avg_amount,
         count(DISTINCT cardholder_id) AS unique_cardholders, count(DISTINCT merchant_id) AS unique_merchants
  FROM tx WHERE {lookback(days=7)} AND NOT is_approved GROUP BY 1)
SELECT cause_group, decline_count, {pct('decline_count', 'sum(decline_count) OVER ()')} AS pct_of_declines,
       avg_amount, unique_cardholders, unique_merchants, {_RECOVERY.format(g='cause_group')} AS recovery_rate
FROM g ORDER BY decline_count DESC, cause_group
"""

DECLINE_BY_ISSUER = f"""
WITH {RISK_TX}, {_WEEK_DECLINES}
SELECT cardholder_country AS issuer_country, upper(trim(card_network)) AS card_network, count(*) AS decline_count,
       {avg2('processing_time_ms')} AS avg_processing_time_ms, count(DISTINCT decline_reason_code) AS unique_reason_codes,
       {avg2('risk')} AS avg_risk_score
FROM d GROUP BY 1, 2 HAVING count(*) > 100 ORDER BY decline_count DESC, issuer_country, card_network LIMIT 30
"""

RECOVERABLE_DECLINES = f"""
WITH {VALID_TX}, g AS (
  SELECT decline_reason_code, decline_reason_description, count(*) AS decline_count, sum(amount) AS total_amount,
         {_CAUSE_GROUP} AS grp
  FROM tx WHERE {lookback(days=7)} AND NOT is_approved GROUP BY decline_reason_code, decline_reason_description)
SELECT decline_reason_code, decline_reason_description, decline_count, total_amount,
       {_RECOVERABILITY.format(g='grp')} AS recoverability, {ADVICE.format(g='grp')} AS recommended_action
FROM g ORDER BY decline_count DESC, decline_reason_code NULLS FIRST, decline_reason_description NULLS FIRST
"""

DECLINE_BY_RISK_BAND = f"""
WITH {RISK_TX}, {_WEEK_DECLINES}, b AS (
  SELECT *, CASE WHEN risk IS NULL THEN 5 WHEN risk < 20 THEN 0 WHEN risk < 40 THEN 1 WHEN risk < 60 THEN 2
                 WHEN risk < 80 THEN 3 ELSE 4 END AS band FROM d)
SELECT CASE band WHEN 0 THEN '0-20 (Very Low)' WHEN 1 THEN '20-40 (Low)' WHEN 2 THEN '40-60 (Medium)'
                 WHEN 3 THEN '60-80 (High)' WHEN 4 THEN '80-100 (Very High)' ELSE 'Unknown' END AS risk_band,
       count(*) AS decline_count, {avg2('amount')} AS avg_amount, count(DISTINCT decline_reason_code) AS unique_reason_codes
FROM b GROUP BY band ORDER BY band
"""

TOP_DECLINING_MERCHANTS = f"""
WITH {RISK_TX}, {_WEEK_DECLINES},
m AS (SELECT DISTINCT merchant_id, merchant_name, category AS merchant_category, geography AS merchant_geography
      FROM merchants)
SELECT d.merchant_id, m.merchant_name, m.merchant_category, m.merchant_geography, count(*) AS decline_count,
       {avg2('d.amount')} AS avg_amount, count(DISTINCT d.decline_reason_code) AS unique_reason_codes,
       {avg2('d.risk')} AS avg_risk_score
FROM d JOIN m ON d.merchant_id = m.merchant_id
GROUP BY d.merchant_id, m.merchant_name, m.merchant_category, m.merchant_geography HAVING count(*) > 50
ORDER BY decline_count DESC, d.merchant_id LIMIT 50
"""

TOP_DECLINE_REASONS = f"""
WITH {VALID_TX}, g AS (
  SELECT decline_reason_description, count(*) AS decline_count FROM tx
  WHERE {lookback(days=7)} AND NOT is_approved GROUP BY 1)
SELECT decline_reason_description, decline_count, {pct('decline_count', 'sum(decline_count) OVER ()')} AS pct_of_declines
FROM g ORDER BY decline_count DESC, decline_reason_description NULLS FIRST LIMIT 10
"""

DECLINE_SUMMARY = f"""
WITH {VALID_TX}
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE NOT is_approved) AS declined_transactions,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE NOT is_approved)) / count(*) END AS decline_rate
FROM tx
"""

REASON_DISTRIBUTION = f"""
WITH {RISK_TX}
SELECT decline_reason_code, decline_reason_description, count(*) AS decline_count, avg(amount)::DOUBLE AS avg_amount,
       avg(fraud_score)::DOUBLE AS avg_fraud_score, avg(risk)::DOUBLE AS avg_risk_score
FROM rtx WHERE NOT is_approved GROUP BY ALL
ORDER BY decline_count DESC, decline_reason_code NULLS FIRST, decline_reason_description NULLS FIRST
"""

REASON_MIX_BY_GEOGRAPHY = f"""
WITH {VALID_TX}, g AS (
  SELECT geography, decline_reason_code, decline_reason_description, count(*) AS decline_count
  FROM tx WHERE NOT is_approved GROUP BY ALL)
SELECT *, sum(decline_count) OVER (PARTITION BY geography) AS geography_declines,
       decline_count / sum(decline_count) OVER (PARTITION BY geography) AS share
FROM g ORDER BY geography, decline_count DESC, decline_reason_code NULLS FIRST, decline_reason_description NULLS FIRST
"""

REASON_MIX_BY_CATEGORY = f"""
WITH {RISK_TX}, g AS (
  SELECT merchant_category, decline_reason_code, decline_reason_description, count(*) AS decline_count,
         avg(amount)::DOUBLE AS avg_amount
  FROM rtx WHERE NOT is_approved GROUP BY ALL),
w AS (SELECT *, sum(decline_count) OVER (PARTITION BY merchant_category) AS category_declines FROM g)
SELECT merchant_category, decline_reason_code, decline_reason_description, decline_count, category_declines,
       decline_count / category_declines AS share, avg_amount
FROM w WHERE category_declines > 100
ORDER BY decline_count DESC, merchant_category NULLS FIRST, decline_reason_code NULLS FIRST,
         decline_reason_description NULLS FIRST LIMIT 20
"""

ROOT_CAUSE_SUMMARY = f"""
WITH {VALID_TX}
SELECT {_ROOT_CAUSE} AS root_cause, count(*) AS decline_count, avg(amount)::DOUBLE AS avg_amount,
       avg(fraud_score)::DOUBLE AS avg_fraud_score, count(DISTINCT cardholder_id) AS unique_cardholders,
       count(DISTINCT merchant_id) AS unique_merchants
FROM tx WHERE NOT is_approved GROUP BY 1 ORDER BY decline_count DESC, root_cause
"""

ROOT_CAUSE_DAILY_TREND = f"""
WITH {VALID_TX}
SELECT CAST({utc()} AS DATE) AS decline_date, {_ROOT_CAUSE} AS root_cause, count(*) AS decline_count
FROM tx WHERE NOT is_approved GROUP BY 1, 2 ORDER BY 1, 2
"""

_ISSUERS = f"""
WITH {VALID_TX}
SELECT cardholder_country AS issuer_country, upper(trim(card_network)) AS card_network, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_approved) AS approved, count(*) FILTER (WHERE NOT is_approved) AS declined,
       avg(processing_time_ms)::DOUBLE AS avg_processing_time_ms,
       (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate,
       (count(*) FILTER (WHERE NOT is_approved)) / count(*) AS decline_rate
FROM tx GROUP BY 1, 2 HAVING count(*) > 100
"""

ISSUER_PERFORMANCE = _ISSUERS + "ORDER BY total_transactions DESC, issuer_country, card_network\n"

UNDERPERFORMING_ISSUERS = (f"SELECT * FROM ({_ISSUERS}) WHERE approval_rate < 0.80 "
                           "ORDER BY approval_rate, issuer_country, card_network\n")

DECLINE_SEGMENTS = f"""
WITH {RISK_TX}
SELECT decline_reason_code, geography, merchant_category, count(*) AS decline_count, avg(amount)::DOUBLE AS avg_amount,
       avg(fraud_score)::DOUBLE AS avg_fraud_score, avg(risk)::DOUBLE AS avg_risk_score
FROM rtx WHERE NOT is_approved GROUP BY ALL HAVING count(*) > 10
ORDER BY decline_count DESC, decline_reason_code NULLS FIRST, geography, merchant_category NULLS FIRST
"""

DECLINE_TODAY = f"""
WITH {VALID_TX},
t AS (SELECT count(*) FILTER (WHERE NOT is_approved AND timestamp >= TIMESTAMPTZ '2025-10-05 00:00:00+00'
                              AND timestamp <= {AS_OF}) AS today_declines,
             count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2025-10-05 00:00:00+00'
                              AND timestamp <= {AS_OF}) AS today_transactions,
             avg(amount) FILTER (WHERE NOT is_approved)::DOUBLE AS avg_declined_amount FROM tx),
c AS (SELECT geography, decline_reason_description, count(*) AS n FROM tx
      WHERE NOT is_approved AND decline_reason_description IS NOT NULL GROUP BY 1, 2),
r AS (SELECT decline_reason_description AS top_reason FROM c GROUP BY 1 ORDER BY sum(n) DESC, 1 LIMIT 1),
g AS (SELECT geography AS top_geography FROM c ORDER BY n DESC, geography, decline_reason_description LIMIT 1)
SELECT today_declines, CASE WHEN today_transactions > 0 THEN today_declines / today_transactions END
       AS today_decline_rate, (SELECT top_reason FROM r) AS top_reason, avg_declined_amount,
       (SELECT top_geography FROM g) AS top_geography
FROM t
"""

DECLINE_REACH_EXACT = f"""
WITH {VALID_TX}
SELECT geography, count(*) AS decline_count, count(DISTINCT cardholder_id) AS approx_cardholders,
       count(DISTINCT merchant_id) AS approx_merchants
FROM tx WHERE {lookback(days=7)} AND NOT is_approved GROUP BY 1 ORDER BY 1
"""

# Reference SQL per query name.
REFERENCE_SQL = {
    "decline_overview": DECLINE_OVERVIEW,
    "decline_reason_share": DECLINE_REASON_SHARE,
    "decline_daily_trend": DECLINE_DAILY_TREND,
    "decline_geography_share": DECLINE_GEOGRAPHY_SHARE,
    "decline_by_category": DECLINE_BY_CATEGORY,
    "decline_by_hour_of_day": DECLINE_BY_HOUR_OF_DAY,
    "decline_week_heatmap": DECLINE_WEEK_HEATMAP,
    "decline_root_cause_share": DECLINE_ROOT_CAUSE_SHARE,
    "decline_by_issuer": DECLINE_BY_ISSUER,
    "recoverable_declines": RECOVERABLE_DECLINES,
    "decline_by_risk_band": DECLINE_BY_RISK_BAND,
    "top_declining_merchants": TOP_DECLINING_MERCHANTS,
    "top_decline_reasons": TOP_DECLINE_REASONS,
    "decline_summary": DECLINE_SUMMARY,
    "reason_distribution": REASON_DISTRIBUTION,
    "reason_mix_by_geography": REASON_MIX_BY_GEOGRAPHY,
    "reason_mix_by_category": REASON_MIX_BY_CATEGORY,
    "root_cause_summary": ROOT_CAUSE_SUMMARY,
    "root_cause_daily_trend": ROOT_CAUSE_DAILY_TREND,
    "issuer_performance": ISSUER_PERFORMANCE,
    "underperforming_issuers": UNDERPERFORMING_ISSUERS,
    "decline_segments": DECLINE_SEGMENTS,
    "decline_today": DECLINE_TODAY,
}
