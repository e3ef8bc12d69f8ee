"""Answers to recurring business questions: narrow views of the dashboard reports.

Where a question is a projection of a dashboard report it calls that report,
so both always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import codes, rules
from cardlens.operators.timewindow import filter_window, midnight_bounds, rolling_bounds
from cardlens.plans import approvals, declines, retries
from cardlens.plans.approvals import DAY, WEEK
from cardlens.plans.declines import MONTH


def current_approval_rate(silver: DataFrame, as_of=None) -> DataFrame:
    """Approval percent of the last 24 hours."""
    return approvals.approval_overview(silver, as_of).select("approval_rate_pct")


def approval_daily_pct(silver: DataFrame, as_of=None) -> DataFrame:
    """Approval percent per UTC date over the last 30 days."""
    start, end = rolling_bounds(as_of, days=MONTH)
    total = F.count(F.lit(1))
    return (filter_window(silver, start, end).groupBy(F.to_date("timestamp").alias("txn_date"))
            .agg(total.alias("total_transactions"),
                 rules.percent(rules.count_if(F.col("is_approved")), total).alias("approval_rate_pct"))
            .orderBy("txn_date"))


def transactions_today(silver: DataFrame, as_of=None) -> DataFrame:
    """Transactions on the reporting instant's UTC date (up to the instant)."""
    start, end = midnight_bounds(as_of, 0)
    return filter_window(silver, start, end).agg(F.count(F.lit(1)).alias("transactions_today"))


def insufficient_funds_summary(silver: DataFrame, as_of=None) -> DataFrame:
    """Insufficient-funds declines of the last 7 days: count, average and total amount."""
    return (declines.recent_declines(silver, as_of)
            .where(F.col("decline_reason_code") == codes.INSUFFICIENT_FUNDS_CODE)
            .agg(F.count(F.lit(1)).alias("decline_count"), rules.avg2(F.col("amount")).alias("avg_amount"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount")))


def decline_rate_by_geography(silver: DataFrame, as_of=None) -> DataFrame:
    """Per geography over the last 7 days: transactions, declines and decline percent."""
    total = F.count(F.lit(1))
    declined = rules.count_if(~F.col("is_approved"))
    return (approvals.last(silver, as_of).groupBy("geography")
            .agg(total.alias("total_transactions"), declined.alias("declined_transactions"),
                 rules.percent(declined, total).alias("decline_rate_pct"))
            .orderBy(F.desc("decline_rate_pct"), "geography"))


def best_solution(silver: DataFrame, as_of=None) -> DataFrame:
    """Recommended solutions by approval percent over the last 7 days."""
    return approvals.approval_by_solution(silver, as_of).select("solution", "total_transactions",
                                                                "approval_rate_pct")


def high_value_approved(silver: DataFrame, as_of=None, min_amount: float = 1000, top: int = 100) -> DataFrame:
    """The largest approved payments of the last 24 hours above ``min_amount``."""
    return (approvals.last(silver, as_of, DAY)
            .where(F.col("is_approved") & (F.col("amount") > min_amount))
            .orderBy(F.desc("amount"), "transaction_id").limit(top)
            .select("transaction_id", "amount", "geography", "recommended_solutions", "composite_risk_score"))


def approval_3ds_brief(silver: DataFrame, as_of=None) -> DataFrame:
    return approvals.approval_by_3ds(silver, as_of).select("auth_type", "total_transactions", "approval_rate_pct")


def retry_success_rate(silver: DataFrame, as_of=None) -> DataFrame:
    return retries.retry_overview(silver, as_of).select(
        "total_retries", "successful_retries", F.col("retry_success_rate_pct").alias("success_rate_pct"))


def retry_recovered_revenue(silver: DataFrame, as_of=None) -> DataFrame:
    return retries.retry_overview(silver, as_of).select("recovered_revenue", "successful_retries")


def best_retry_reasons(linked: DataFrame, as_of=None, min_retries: int = 10) -> DataFrame:
    """Retry success per parent decline description over the last 7 days, best first."""
    return (retries.recent_retries(linked, as_of)
            .groupBy(F.col("parent_decline_reason_description").alias("decline_reason_description"))
            .agg(*retries.retry_measures())
            .where(F.col("total_retries") > min_retries)
            .orderBy(F.desc("success_rate_pct"), F.asc_nulls_first("decline_reason_description")))


def ticket_by_category(silver: DataFrame, as_of=None, min_transactions: int = 100, top: int = 20) -> DataFrame:
    """Per merchant category over the last 7 days: volume, average ticket and approval percent."""
    return approvals.approval_by_category(silver, as_of, min_transactions, top).select(
        "merchant_category", "total_transactions", "avg_amount", "approval_rate_pct")


def border_brief(silver: DataFrame, as_of=None) -> DataFrame:
    return approvals.approval_by_border(silver, as_of).select(
        F.col("transaction_location").alias("transaction_type"), "total_transactions", "approval_rate_pct",
        "avg_fraud_score")


def high_risk_approved_brief(silver: DataFrame, as_of=None) -> DataFrame:
    return approvals.high_risk_approved(silver, as_of, top=50).select(
        "transaction_id", "amount", "composite_risk_score", "fraud_score", "recommended_solutions")


def risk_by_geography(silver: DataFrame, as_of=None) -> DataFrame:
    """Average composite risk and fraud score per geography over the last 7 days, riskiest first."""
    return (approvals.last(silver, as_of).groupBy("geography")
            .agg(rules.avg2(F.col("composite_risk_score")).alias("avg_risk_score"),
                 rules.avg2(F.col("fraud_score")).alias("avg_fraud_score"),
                 F.count(F.lit(1)).alias("total_transactions"))
            .orderBy(F.desc_nulls_last("avg_risk_score"), "geography"))


def low_risk_declined_brief(silver: DataFrame, as_of=None) -> DataFrame:
    return approvals.low_risk_declined(silver, as_of, top=50).select(
        "transaction_id", "amount", "composite_risk_score", "decline_reason_description", "geography")


def decline_cost_by_category(silver: DataFrame, as_of=None, top: int = 20) -> DataFrame:
    """Declined value per merchant category over the last 7 days, largest first."""
    return (declines.recent_declines(silver, as_of).groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 F.sum("amount").cast("decimal(28,2)").alias("declined_amount"),
                 rules.avg2(F.col("amount")).alias("avg_amount"))
            .orderBy(F.desc("declined_amount"), F.asc_nulls_first("merchant_category")).limit(top))


def kpi_top_reasons(silver: DataFrame, as_of=None, top: int = 10) -> DataFrame:
    """The most frequent decline descriptions since midnight seven days ago."""
    start, end = midnight_bounds(as_of, WEEK)
    return (filter_window(silver, start, end).where(~F.col("is_approved"))
            .groupBy("decline_reason_description").agg(F.count(F.lit(1)).alias("decline_count"))
            .orderBy(F.desc("decline_count"), F.asc_nulls_first("decline_reason_description")).limit(top))


def reason_by_hour(silver: DataFrame) -> DataFrame:
    """Whole table: declines per stored hour of day and reason."""
    return (declines.declines(silver)
            .groupBy("hour_of_day", "decline_reason_code", "decline_reason_description")
            .agg(F.count(F.lit(1)).alias("decline_count"))
            .orderBy("hour_of_day", F.desc("decline_count"), F.asc_nulls_first("decline_reason_code"),
                     F.asc_nulls_first("decline_reason_description")))


def reason_hour_pivot(silver: DataFrame) -> DataFrame:
    """Whole table: hour-of-day by decline description matrix of counts, zero-filled.

    The pivot values are the known descriptions, passed explicitly so Spark
    needs no extra job to discover them and the columns are fixed.
    """
    names = list(codes.REASON_DESCRIPTIONS.values())
    return (declines.declines(silver).groupBy("hour_of_day")
            .pivot("decline_reason_description", names).agg(F.count(F.lit(1)))
            .fillna(0, subset=names).orderBy("hour_of_day"))
