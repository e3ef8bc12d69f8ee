"""Approval dashboard: approval counts, rates and averages over look-backs.

Each report takes silver rows (valid, one per transaction, decorated with
whatever decisions it reads) and the reporting instant. All are hash
aggregates with partial (map-side) and final phases; top-k reports are
sort-and-limit, which Spark plans as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import rules
from cardlens.operators.timewindow import filter_window, rolling_bounds

# Look-backs of the dashboard, in days.
DAY = 1
WEEK = 7


def approval_measures() -> list[Column]:
    """total_transactions, approved_transactions and approval_rate_pct."""
    total = F.count(F.lit(1))
    approved = rules.count_if(F.col("is_approved"))
    return [total.alias("total_transactions"), approved.alias("approved_transactions"),
            rules.percent(approved, total).alias("approval_rate_pct")]


def last(silver: DataFrame, as_of=None, days: float = WEEK) -> DataFrame:
    start, end = rolling_bounds(as_of, days=days)
    return filter_window(silver, start, end)


def approval_overview(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 24 hours: counts, approval rate, average amount, latency and fraud score."""
    return last(silver, as_of, DAY).agg(
        *approval_measures(),
        rules.avg2(F.col("amount")).alias("avg_amount"),
        rules.avg2(F.col("processing_time_ms")).alias("avg_processing_time_ms"),
        rules.avg2(F.col("fraud_score")).alias("avg_fraud_score"))


def approval_hourly_trend(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days by clock hour (empty hours absent), hour ascending."""
    return (last(silver, as_of).groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(*approval_measures()).orderBy("hour"))


def approval_by_geography(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days by geography, with average amount and composite risk."""
    return (last(silver, as_of).groupBy("geography")
            .agg(*approval_measures(),
                 rules.avg2(F.col("amount")).alias("avg_amount"),
                 rules.avg2(F.col("composite_risk_score")).alias("avg_risk_score"))
            .orderBy(F.desc("total_transactions"), "geography"))


def approval_by_solution(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per recommended solution (a transaction counts under each of its solutions)."""
    return (last(silver, as_of)
            .select("is_approved", "amount", F.explode("recommended_solutions").alias("solution"))
            .groupBy("solution")
            .agg(*approval_measures(), rules.avg2(F.col("amount")).alias("avg_amount"))
            .orderBy(F.desc("approval_rate_pct"), "solution"))


def approval_by_category(silver: DataFrame, as_of=None, min_transactions: int = 100,
                         top: int = 20) -> DataFrame:
    """Last 7 days per merchant category with more than ``min_transactions``, top by volume."""
    return (last(silver, as_of).groupBy("merchant_category")
            .agg(*approval_measures(), rules.avg2(F.col("amount")).alias("avg_amount"),
                 F.count_distinct("merchant_id").alias("unique_merchants"))
            .where(F.col("total_transactions") > min_transactions)
            .orderBy(F.desc("total_transactions"), F.asc_nulls_first("merchant_category"))
            .limit(top))


def approval_by_network(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per normalised card network, with average latency."""
    return (last(silver, as_of)
            .groupBy(rules.normalized_network().alias("card_network"))
            .agg(*approval_measures(),
                 rules.avg2(F.col("processing_time_ms")).alias("avg_processing_time_ms"))
            .orderBy(F.desc("total_transactions"), "card_network"))


def approval_by_type(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per transaction type, with average amount."""
    return (last(silver, as_of).groupBy("transaction_type")
            .agg(*approval_measures(), rules.avg2(F.col("amount")).alias("avg_amount"))
            .orderBy(F.desc("total_transactions"), "transaction_type"))


def approval_by_hour_of_day(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per stored hour of day."""
    return (last(silver, as_of).groupBy("hour_of_day")
            .agg(*approval_measures()).orderBy("hour_of_day"))


def high_risk_approved(silver: DataFrame, as_of=None, min_risk: float = 70, top: int = 100) -> DataFrame:
    """The riskiest approved transactions of the last 24 hours above a risk threshold."""
    return (last(silver, as_of, DAY)
            .where(F.col("is_approved") & (F.col("composite_risk_score") > min_risk))
            .orderBy(F.desc("composite_risk_score"), "transaction_id").limit(top)
            .select("transaction_id", "timestamp", "amount", "geography", "composite_risk_score",
                    "fraud_score", "recommended_solutions", "is_approved"))


def low_risk_declined(silver: DataFrame, as_of=None, max_risk: float = 30, top: int = 100) -> DataFrame:
    """The lowest-risk declines of the last 24 hours below a risk threshold."""
    return (last(silver, as_of, DAY)
            .where(~F.col("is_approved") & (F.col("composite_risk_score") < max_risk))
            .orderBy(F.asc("composite_risk_score"), "transaction_id").limit(top)
            .select("transaction_id", "timestamp", "amount", "geography", "composite_risk_score",
                    "decline_reason_code", "decline_reason_description", "recommended_solutions"))


def approval_by_3ds(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days: payments requiring 3-D Secure against those that do not."""
    label = F.when(F.col("requires_3ds"), "With 3DS").otherwise("Without 3DS")
    return (last(silver, as_of).groupBy(label.alias("auth_type"))
            .agg(*approval_measures(), rules.avg2(F.col("amount")).alias("avg_amount"))
            .orderBy("auth_type"))


def approval_by_border(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days: cross-border against domestic payments."""
    label = F.when(F.col("is_cross_border"), "Cross-Border").otherwise("Domestic")
    return (last(silver, as_of).groupBy(label.alias("transaction_location"))
            .agg(*approval_measures(), rules.avg2(F.col("fraud_score")).alias("avg_fraud_score"))
            .orderBy("transaction_location"))


def peak_hours(silver: DataFrame, as_of=None, top: int = 5) -> DataFrame:
    """The busiest stored hours of day over the last 7 days, with their share."""
    counts = last(silver, as_of).groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("transaction_count"))
    total = F.sum("transaction_count").over(_whole())
    return (counts.withColumn("pct_of_transactions", rules.percent(F.col("transaction_count"), total))
            .orderBy(F.desc("transaction_count"), "hour_of_day").limit(top))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()
