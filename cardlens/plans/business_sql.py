"""Reference SQL of the KPIs, what-if estimates, alerts, profiles and windowed gold (DuckDB)."""

from cardlens.plans.sql_text import ADVICE, AS_OF, APPROVAL_PROBABILITY, CAUSE_GROUP, RISK_TX, VALID_TX, lookback, utc

_SINCE_7 = f"timestamp BETWEEN TIMESTAMPTZ '2025-09-28 00:00:00+00' AND {AS_OF}"
_SINCE_30 = f"timestamp BETWEEN TIMESTAMPTZ '2025-09-05 00:00:00+00' AND {AS_OF}"
_SINCE_1 = f"timestamp BETWEEN TIMESTAMPTZ '2025-10-04 00:00:00+00' AND {AS_OF}"

KPI_OVERVIEW = f"""
WITH {VALID_TX}, a AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_approved) AS ok,
  avg(amount)::DOUBLE AS avg_amount, avg(processing_time_ms)::DOUBLE AS lat FROM tx WHERE {_SINCE_7})
SELECT n AS total_transactions, ok AS approved_transactions, coalesce(ok / nullif(n, 0), 0.0) AS approval_rate,
       avg_amount, lat AS avg_processing_time_ms, coalesce(ok / nullif(n, 0), 0.0) - 0.85 AS gap_to_baseline
FROM a
"""

KPI_DAILY_TREND = f"""
WITH {VALID_TX}
SELECT CAST({utc()} AS DATE) AS txn_date, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_approved) AS approved_transactions,
       (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate
FROM tx WHERE {_SINCE_30} GROUP BY 1 ORDER BY 1
"""

KPI_GEOGRAPHY = f"""
WITH {VALID_TX}
SELECT geography, count(*) AS transactions, (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate
FROM tx WHERE {_SINCE_7} GROUP BY 1 ORDER BY approval_rate DESC, geography
"""

UPLIFT_WHAT_IF = f"""
WITH {VALID_TX}, a AS (SELECT count(*) AS n, avg(amount)::DOUBLE AS av,
  100.0 * (count(*) FILTER (WHERE is_approved)) / nullif(count(*), 0) AS pct FROM tx WHERE {lookback(days=30)})
SELECT n AS transaction_count, round(av, 2) AS avg_amount, round(pct, 2) AS current_approval_pct,
       round(pct + 5.0, 2) AS improved_approval_pct, round(n * 0.05 * av, 2) AS monthly_revenue_gain,
       round(n * 0.05 * av * 12, 2) AS annual_revenue_gain
FROM a
"""

_SEGMENTS = f"""s AS (SELECT geography, count(*) AS volume, avg(amount)::DOUBLE AS avg_amount,
  (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate FROM tx WHERE {lookback(days=30)} GROUP BY 1)"""

UPLIFT_BY_SEGMENT = f"""
WITH {VALID_TX}, {_SEGMENTS}
SELECT geography, volume, avg_amount, approval_rate, least(0.99, approval_rate + 0.08) AS new_rate,
       volume * 0.08 AS extra_approvals, volume * 0.08 * avg_amount AS monthly_revenue,
       volume * 0.08 * avg_amount * 12 AS annual_revenue
FROM s ORDER BY geography
"""

ROI_BY_SEGMENT = f"""
WITH {VALID_TX}, {_SEGMENTS}, g AS (SELECT *, volume * 0.11 * avg_amount AS monthly_gain FROM s)
SELECT geography, volume, avg_amount, approval_rate, least(0.99, approval_rate + 0.11) AS new_rate,
       monthly_gain, monthly_gain * 12 AS annual_gain, 110000.0 AS first_year_cost,
       round((monthly_gain * 12 - 110000.0) * 100 / 110000.0, 1) AS roi_pct,
       CASE WHEN monthly_gain > 5000 THEN round(50000.0 / (monthly_gain - 5000), 1) END AS payback_months,
       CASE WHEN round((monthly_gain * 12 - 110000.0) * 100 / 110000.0, 1) > 200 THEN 'HIGHLY RECOMMENDED'
            ELSE 'RECOMMENDED' END AS verdict
FROM g ORDER BY geography
"""

RETRY_IMPACT = f"""
WITH {VALID_TX}, a AS (
  SELECT count(*) AS total_declines, count(*) FILTER (WHERE decline_reason_code IS NOT NULL
           AND decline_reason_code NOT IN ('41', '43', '54', '59', '63')) AS retryable,
         avg(amount)::DOUBLE AS mean_amount
  FROM tx WHERE {_SINCE_1} AND NOT is_approved)
SELECT total_declines, retryable, CAST(floor(retryable * 0.35) AS BIGINT) AS expected_recovered,
       floor(retryable * 0.35) * mean_amount AS expected_revenue,
       CAST(floor(retryable * 0.35) * 365 AS BIGINT) AS annual_recovered,
       floor(retryable * 0.35) * mean_amount * 365 AS annual_revenue
FROM a
"""

THRESHOLD_ALERTS = f"""
WITH {VALID_TX}, d AS (
  SELECT CAST({utc()} AS DATE) AS alert_date, (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate,
         (count(*) FILTER (WHERE NOT is_approved)) / count(*) AS decline_rate,
         avg(processing_time_ms)::DOUBLE AS avg_processing_time_ms,
         (count(*) FILTER (WHERE decline_reason_code IN ('41', '43', '59', '63'))) / count(*) AS fraud_rate
  FROM tx GROUP BY 1)
SELECT d.*, d.approval_rate < 0.80 AS low_approval, d.decline_rate > 0.20 AS high_declines,
       d.avg_processing_time_ms > 500 AS slow_processing, p.approval_rate - d.approval_rate > 0.05 AS approval_drop,
       d.fraud_rate - p.fraud_rate > 0.02 AS fraud_rise
FROM d LEFT JOIN d p ON p.alert_date = d.alert_date - INTERVAL 1 DAY ORDER BY d.alert_date
"""

_GROUP = ("CASE WHEN decline_reason_code = '51' THEN 0.65 WHEN decline_reason_code = '54' THEN 0.75 "
          "WHEN decline_reason_code IN ('61', '65') THEN 0.55 WHEN decline_reason_code IN ('05', '57', '62') THEN 0.35 "
          "WHEN decline_reason_code IN ('41', '43', '59', '63') THEN 0.05 ELSE 0.25 END")

RECOVERY_POTENTIAL = f"""
WITH {VALID_TX},
r AS (SELECT decline_reason_description AS d, count(*) AS n FROM tx
      WHERE NOT is_approved AND decline_reason_description IS NOT NULL GROUP BY 1),
t AS (SELECT list(d ORDER BY n DESC, d) AS top FROM r)
SELECT count(*) FILTER (WHERE NOT is_approved) AS declined_count,
       (count(*) FILTER (WHERE NOT is_approved)) / count(*) AS decline_rate,
       (SELECT top[1:5] FROM t) AS top_reasons,
       (count(*) FILTER (WHERE NOT is_approved AND {_GROUP} >= 0.5)) / nullif(count(*) FILTER (WHERE NOT is_approved), 0)
         AS recoverable_share,
       sum(CASE WHEN NOT is_approved THEN amount::DOUBLE * {_GROUP} END) AS recovery_value
FROM tx
"""

REASON_DRILLDOWN = f"""
WITH {VALID_TX}, c AS (SELECT decline_reason_code, geography, count(*) AS n, sum(amount) AS s FROM tx
                       WHERE NOT is_approved GROUP BY 1, 2),
p AS (SELECT decline_reason_code, sum(n) AS decline_count, sum(s)::DOUBLE / sum(n) AS avg_amount,
             arg_min(geography, (-n, geography)) AS top_geography FROM c GROUP BY 1),
w AS (SELECT *, decline_count / sum(decline_count) OVER () AS share FROM p)
SELECT decline_reason_code, decline_count, share, avg_amount, top_geography, {_GROUP}::DOUBLE AS recovery_rate,
       {_GROUP} >= 0.5 AS recoverable,
       {ADVICE.format(g='(' + CAUSE_GROUP + ')')} AS action
FROM w WHERE decline_count >= 100 ORDER BY decline_count DESC, decline_reason_code NULLS FIRST
"""

CARDHOLDER_PROFILE = """
WITH c AS (SELECT DISTINCT * FROM cardholders), n AS (SELECT count(*) AS total FROM c),
g AS (SELECT 'risk_segment' AS dimension, risk_segment AS value, count(*) AS cardholders FROM c GROUP BY 2
      UNION ALL SELECT 'geography', geography, count(*) FROM c GROUP BY 2
      UNION ALL SELECT 'card_type', card_type, count(*) FROM c GROUP BY 2
      UNION ALL SELECT 'enrolment', 'threeds_enrolled', count(*) FILTER (WHERE threeds_enrolled) FROM c
      UNION ALL SELECT 'enrolment', 'digital_wallet_enrolled', count(*) FILTER (WHERE digital_wallet_enrolled) FROM c
      UNION ALL SELECT 'enrolment', 'biometric_enabled', count(*) FILTER (WHERE biometric_enabled) FROM c)
SELECT dimension, value, cardholders, cardholders / total AS share FROM g, n ORDER BY dimension, value NULLS FIRST
"""

VELOCITY_FEATURES = f"""
WITH {VALID_TX}
SELECT transaction_id,
  count(*) OVER (PARTITION BY cardholder_id ORDER BY epoch_us(timestamp)
                 RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS velocity_1h,
  count(*) OVER (PARTITION BY cardholder_id ORDER BY epoch_us(timestamp)
                 RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS velocity_24h
FROM tx
"""

STREAM_APPROVAL_BY_GEOGRAPHY = f"""
WITH {RISK_TX}, w AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00')
                               AS ws, {APPROVAL_PROBABILITY} AS prob FROM rtx),
g AS (SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, geography, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_approved) AS approved_transactions,
             (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate, avg(amount)::DOUBLE AS avg_amount,
             avg(fraud_score)::DOUBLE AS avg_fraud_score, avg(prob) AS avg_approval_probability
      FROM w GROUP BY ws, geography)
SELECT * FROM g WHERE window_end <= (SELECT max(timestamp) FROM rtx) - INTERVAL 10 MINUTE
ORDER BY window_start, geography
"""

STREAM_APPROVAL_LATENCY = f"""
WITH {VALID_TX}, w AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00')
                                AS ws FROM tx),
g AS (SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, geography, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_approved) AS approved_transactions,
             (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate, avg(amount)::DOUBLE AS avg_amount,
             avg(fraud_score)::DOUBLE AS avg_fraud_score, avg(processing_time_ms)::DOUBLE AS avg_processing_time_ms
      FROM w GROUP BY ws, geography)
SELECT * FROM g WHERE window_end <= (SELECT max(timestamp) FROM tx) - INTERVAL 10 MINUTE
ORDER BY window_start, geography
"""

STREAM_DECLINE_REACH = f"""
WITH {VALID_TX}, d AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00')
                                AS ws FROM tx WHERE NOT is_approved),
g AS (SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, decline_reason_code,
             decline_reason_description, count(*) AS decline_count, avg(amount)::DOUBLE AS avg_amount,
             list_sort(list_distinct(list(geography))) AS geographies
      FROM d GROUP BY ALL)
SELECT * FROM g WHERE window_end <= (SELECT max(timestamp) FROM d) - INTERVAL 10 MINUTE
ORDER BY window_start, decline_reason_code, decline_reason_description
"""

STREAM_LIVE_APPROVAL = f"""
WITH {VALID_TX}
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, geography,
       count(*) AS transaction_count, (count(*) FILTER (WHERE is_approved)) / count(*) AS approval_rate
FROM tx GROUP BY 1, 2 ORDER BY 1, 2
"""

# Reference SQL per query name.
REFERENCE_SQL = {
    "kpi_overview": KPI_OVERVIEW,
    "kpi_daily_trend": KPI_DAILY_TREND,
    "kpi_geography": KPI_GEOGRAPHY,
    "uplift_what_if": UPLIFT_WHAT_IF,
    "uplift_by_segment": UPLIFT_BY_SEGMENT,
    "roi_by_segment": ROI_BY_SEGMENT,
    "retry_impact": RETRY_IMPACT,
    "threshold_alerts": THRESHOLD_ALERTS,
    "recovery_potential": RECOVERY_POTENTIAL,
    "reason_drilldown": REASON_DRILLDOWN,
    "cardholder_profile": CARDHOLDER_PROFILE,
    "velocity_features": VELOCITY_FEATURES,
    "stream_approval_by_geography": STREAM_APPROVAL_BY_GEOGRAPHY,
    "stream_approval_latency": STREAM_APPROVAL_LATENCY,
    "stream_decline_reach": STREAM_DECLINE_REACH,
    "stream_live_approval": STREAM_LIVE_APPROVAL,
}
