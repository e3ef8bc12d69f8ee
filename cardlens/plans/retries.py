"""Retry dashboard and retry analyses.

Reports that explain a retry by its decline reason use the parent's reason:
a successful retry carries no reason code of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import codes, rules
from cardlens.operators import retries as R
from cardlens.operators.timewindow import filter_window, rolling_bounds
from cardlens.plans.approvals import WEEK
from cardlens.plans.declines import MONTH

RETRY_COST = "0.15"


def retry_measures(rate_name: str = "success_rate_pct") -> list[Column]:
    total = F.count(F.lit(1))
    ok = rules.count_if(F.col("is_approved"))
    return [total.alias("total_retries"), ok.alias("successful_retries"),
            rules.percent(ok, total).alias(rate_name)]


def recovered(name: str = "recovered_revenue") -> Column:
    """Sum of amount over approved rows (0 when none), unconverted across currencies."""
    return F.coalesce(F.sum(F.when(F.col("is_approved"), F.col("amount"))),
                      F.lit(0)).cast("decimal(28,2)").alias(name)


def recent_retries(silver: DataFrame, as_of=None, days: float = WEEK) -> DataFrame:
    start, end = rolling_bounds(as_of, days=days)
    return filter_window(silver, start, end).where(R.is_retry())


def retry_overview(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days: retries, successes, success rate, average amount and recovered revenue."""
    return recent_retries(silver, as_of).agg(
        *retry_measures("retry_success_rate_pct"),
        rules.avg2(F.col("amount")).alias("avg_amount"), recovered())


def retry_by_reason(linked: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per parent decline reason."""
    return (recent_retries(linked, as_of)
            .groupBy(F.col("parent_decline_reason_code").alias("decline_reason_code"),
                     F.col("parent_decline_reason_description").alias("decline_reason_description"))
            .agg(*retry_measures(), rules.avg2(F.col("amount")).alias("avg_amount"), recovered())
            .orderBy(F.desc("total_retries"), F.asc_nulls_first("decline_reason_code"),
                     F.asc_nulls_first("decline_reason_description")))


def retry_by_attempt(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per attempt number."""
    return (recent_retries(silver, as_of).groupBy("retry_attempt")
            .agg(*retry_measures(), recovered()).orderBy("retry_attempt"))


def retry_by_delay_bucket(linked: DataFrame, as_of=None, min_retries: int = 10) -> DataFrame:
    """Last 7 days per (delay bucket, parent code) with more than ``min_retries``."""
    df = recent_retries(linked, as_of)
    hours = R.hours_between(df)
    return (df.groupBy(rules.delay_bucket_order(hours).alias("bucket_order"),
                       rules.delay_bucket(hours).alias("delay_bucket"),
                       F.col("parent_decline_reason_code").alias("decline_reason_code"))
            .agg(*retry_measures())
            .where(F.col("total_retries") > min_retries)
            .orderBy(F.asc_nulls_first("decline_reason_code"), "bucket_order")
            .select("delay_bucket", "decline_reason_code", "total_retries", "successful_retries",
                    "success_rate_pct"))


def retry_by_geography(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per geography."""
    return (recent_retries(silver, as_of).groupBy("geography")
            .agg(*retry_measures(), recovered())
            .orderBy(F.desc("total_retries"), "geography"))


def retry_daily_trend(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 30 days per UTC date of the retry."""
    return (recent_retries(silver, as_of, MONTH).groupBy(F.to_date("timestamp").alias("retry_date"))
            .agg(*retry_measures(), recovered()).orderBy("retry_date"))


def retry_insufficient_funds(linked: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days: retries of insufficient-funds declines, per attempt."""
    return (recent_retries(linked, as_of)
            .where(F.col("parent_decline_reason_code") == codes.INSUFFICIENT_FUNDS_CODE)
            .groupBy("retry_attempt")
            .agg(*retry_measures(), rules.avg2(F.col("amount")).alias("avg_amount"), recovered())
            .orderBy("retry_attempt"))


def blocked_retries(silver: DataFrame, as_of=None, max_probability: float = 0.30) -> DataFrame:
    """First-attempt declines of the last 7 days too unlikely to succeed, by reason."""
    start, end = rolling_bounds(as_of, days=WEEK)
    p = F.col("predicted_approval_probability")
    blocked = (filter_window(silver, start, end)
               .where(~F.col("is_approved") & (F.col("retry_attempt") == 0) & (p < max_probability)))
    return (blocked.groupBy("decline_reason_code", "decline_reason_description")
            .agg(F.count(F.lit(1)).alias("blocked_count"),
                 F.round(F.avg(p.cast("decimal(20,8)")), 4).cast("double").alias("avg_probability"),
                 rules.avg2(F.col("amount")).alias("avg_amount"))
            .withColumn("estimated_savings",
                        (F.col("blocked_count") * rules.dec(RETRY_COST)).cast("double"))
            .orderBy(F.desc("blocked_count"), F.asc_nulls_first("decline_reason_code"),
                     F.asc_nulls_first("decline_reason_description")))


def retry_roi(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days: recovered revenue against the cost of retrying."""
    agg = recent_retries(silver, as_of).agg(*retry_measures(), recovered())
    cost = (F.col("total_retries") * rules.dec(RETRY_COST)).cast("decimal(28,2)")
    net = F.col("recovered_revenue") - cost
    return agg.select(
        "total_retries", "successful_retries", "success_rate_pct",
        F.col("recovered_revenue").cast("double").alias("recovered_revenue"),
        cost.cast("double").alias("retry_cost"),
        net.cast("double").alias("net_revenue"),
        F.when(cost > 0, F.round(net * 100 / cost, 2)).cast("double").alias("roi_pct"))


def retry_by_cardholder(silver: DataFrame, as_of=None, min_retries: int = 3, top: int = 100) -> DataFrame:
    """Last 30 days: cardholders with at least ``min_retries`` retries, most retries first."""
    return (recent_retries(silver, as_of, MONTH).groupBy("cardholder_id")
            .agg(*retry_measures(), F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
                 recovered("recovered_amount"))
            .where(F.col("total_retries") >= min_retries)
            .orderBy(F.desc("total_retries"), "cardholder_id").limit(top))


def retry_by_merchant(silver: DataFrame, merchants: DataFrame, as_of=None, min_retries: int = 20,
                      top: int = 50) -> DataFrame:
    """Last 7 days: known merchants with more than ``min_retries`` retries, by recovered revenue.

    Retries are aggregated per merchant id before meeting the merchant master.
    """
    from cardlens.operators.enrich import merchant_master
    per_merchant = (recent_retries(silver, as_of).groupBy("merchant_id")
                    .agg(*retry_measures(), recovered())
                    .where(F.col("total_retries") > min_retries))
    return (per_merchant.join(merchant_master(merchants), "merchant_id", "inner")
            .select("merchant_id", "merchant_name", "merchant_category", "total_retries",
                    "successful_retries", "success_rate_pct", "recovered_revenue")
            .orderBy(F.desc("recovered_revenue"), "merchant_id").limit(top))


def retry_queue(silver: DataFrame, as_of=None, min_probability: float = 0.30, top: int = 1000) -> DataFrame:
    """Retryable first-attempt declines of the last 7 days, most urgent first."""
    start, end = rolling_bounds(as_of, days=WEEK)
    code = F.col("decline_reason_code")
    p = F.col("predicted_approval_probability")
    seconds = rules.epoch_seconds(F.lit(end)) - rules.epoch_seconds(F.col("timestamp"))
    queue = (filter_window(silver, start, end)
             .where(~F.col("is_approved") & (F.col("retry_attempt") == 0) & code.isNotNull()
                    & ~code.isin(*codes.NON_RETRYABLE_CODES) & (p >= min_probability))
             .withColumn("secs", seconds)
             .withColumn("h", F.col("secs").cast("double") / F.lit(3600.0)))
    urgent = (code == codes.INSUFFICIENT_FUNDS_CODE) & (F.col("h") >= 24)
    return (queue.select(
                "transaction_id", "cardholder_id", "merchant_id", "amount", "decline_reason_code",
                "decline_reason_description", F.col("timestamp").alias("declined_at"),
                rules.half_up_ratio(F.col("secs"), F.lit(3600), 1).alias("hours_since_decline"),
                p.alias("predicted_approval_probability"),
                rules.retry_queue_verdict(code, F.col("h")).alias("retry_recommendation"),
                F.when(urgent, 0).otherwise(1).alias("_urgency"))
            .orderBy("_urgency", F.desc("predicted_approval_probability"), "transaction_id")
            .limit(top).drop("_urgency"))


def retry_timing_curve(linked: DataFrame) -> DataFrame:
    """Whole table: retry success by whole-hour delay and parent code."""
    micros = F.unix_micros("timestamp") - F.unix_micros("parent_timestamp")
    delay = rules.half_up_ratio(micros, F.lit(3_600_000_000), 0).cast("int")
    return (linked.where(R.is_retry())
            .groupBy(delay.alias("delay_hours"),
                     F.col("parent_decline_reason_code").alias("decline_reason_code"))
            .agg(F.count(F.lit(1)).alias("retry_count"),
                 rules.count_if(F.col("is_approved")).alias("success_count"))
            .withColumn("success_rate", F.col("success_count") / F.col("retry_count"))
            .orderBy(F.asc_nulls_first("decline_reason_code"), "delay_hours"))
