"""Per-transaction decisions: solutions, risk, approval, decline labels and retry policies.

Each function maps valid transactions (already decorated where needed) to
one row per transaction or per decline; all are narrow projections that stay
inside one generated code stage after the enrichment joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import codes, rules
from cardlens.operators.timewindow import filter_window, to_instant


def recommend_solutions(silver: DataFrame) -> DataFrame:
    return silver.select("transaction_id", "recommended_solutions")


def recommend_solutions_basic(enriched: DataFrame) -> DataFrame:
    """Alternate policy as a comma list; expects cardholder and merchant risk scores."""
    return enriched.select("transaction_id", rules.recommend_solutions_basic(
        F.col("amount"), F.col("fraud_score"), F.col("requires_3ds"),
        F.col("cardholder_risk_score"), F.col("merchant_risk_score")
    ).alias("recommended_payment_solution"))


def recommend_solutions_costed(silver: DataFrame) -> DataFrame:
    """Advisor policy with total lift, total cost and return on investment."""
    sol = rules.recommend_solutions_costed(F.col("amount"), F.col("geography"),
                                           F.col("composite_risk_score"))
    df = silver.select("transaction_id", "amount", sol.alias("solutions"))
    lift = F.round(rules.sum_over_solutions(F.col("solutions"), codes.SOLUTION_LIFT), 3)
    cost = F.round(rules.sum_over_solutions(F.col("solutions"), codes.SOLUTION_COST), 2)
    df = df.withColumns({"lift": lift, "cost": cost})
    return df.select(
        "transaction_id", "solutions", F.col("lift").cast("double").alias("total_lift"),
        F.col("cost").cast("double").alias("total_cost"),
        F.when(F.col("cost") > 0,
               F.round(F.col("lift") * F.col("amount").cast("decimal(20,2)") / F.col("cost"), 2))
        .cast("double").alias("roi"))


def composite_risk(silver: DataFrame) -> DataFrame:
    return silver.select("transaction_id", "composite_risk_score")


def approval_probability(silver: DataFrame) -> DataFrame:
    return silver.select("transaction_id", "predicted_approval_probability")


def classify_declines(valid: DataFrame) -> DataFrame:
    """Fine root cause, coarse group, recovery rate, recoverability and advice per decline."""
    code = F.col("decline_reason_code")
    group = rules.cause_group(code)
    return (valid.where(~F.col("is_approved"))
            .select("transaction_id", "decline_reason_code",
                    rules.root_cause(code).alias("root_cause"), group.alias("cause_group"))
            .withColumns({
                "recovery_rate": rules.recovery_rate(F.col("cause_group")),
                "recoverability": rules.recoverability(F.col("cause_group")),
                "action": rules.reason_action(code),
            }))


def _declines_until(valid: DataFrame, as_of) -> tuple[DataFrame, F.Column]:
    end = to_instant(as_of)
    df = filter_window(valid, None, end).where(~F.col("is_approved"))
    return df, rules.whole_hours_between(F.col("timestamp"), F.lit(end))


def retry_decision(silver: DataFrame, as_of=None) -> DataFrame:
    """Probability-gated retry decision for each decline up to the reporting instant."""
    df, h = _declines_until(silver, as_of)
    out = rules.retry_decision(F.col("decline_reason_code"), F.col("retry_attempt"),
                               F.col("predicted_approval_probability"), h)
    return df.select("transaction_id", out["should_retry"].alias("should_retry"),
                     out["recommended_delay_hours"].alias("recommended_delay_hours"),
                     out["reason"].alias("reason"))


def retry_advice(valid: DataFrame, as_of=None) -> DataFrame:
    """Advisor retry policy with an expected success rate per decline."""
    df, h = _declines_until(valid, as_of)
    out = rules.retry_advice(F.col("decline_reason_code"), F.col("retry_attempt"), h)
    return df.select("transaction_id", out["should_retry"].alias("should_retry"),
                     out["recommended_delay_hours"].alias("recommended_delay_hours"),
                     out["expected_success_rate"].alias("expected_success_rate"))


def retry_triage(valid: DataFrame, as_of=None) -> DataFrame:
    """Four-way retry verdict per decline."""
    df, h = _declines_until(valid, as_of)
    return df.select("transaction_id",
                     rules.retry_triage(F.col("decline_reason_code"), F.col("retry_attempt"), h)
                     .alias("verdict"))


def derive_transaction_fields(valid: DataFrame) -> DataFrame:
    """Calendar fields, flags and description recomputed from event time, type and code."""
    ts = F.col("timestamp")
    dow = F.weekday(ts)
    return valid.select(
        "transaction_id", F.hour(ts).alias("hour_of_day"), dow.alias("day_of_week"),
        F.dayofmonth(ts).alias("day_of_month"), (dow >= 5).alias("is_weekend"),
        F.coalesce(F.col("transaction_type") == "RECURRING", F.lit(False)).alias("merchant_initiated"),
        rules.reason_description(F.col("decline_reason_code")).alias("decline_reason_description"))


def expand_retry_candidates(valid: DataFrame, delays=codes.RETRY_DELAYS_HOURS) -> DataFrame:
    """Every decline expanded into one retry candidate per delay, with a prior success rate."""
    d = F.explode(F.array(*[F.lit(int(x)) for x in delays])).alias("retry_delay_hours")
    df = valid.where(~F.col("is_approved")).select(
        F.col("transaction_id").alias("original_transaction_id"), "timestamp",
        "retry_attempt", "decline_reason_code", d)
    return df.select(
        "original_transaction_id", "retry_delay_hours",
        F.timestamp_add("HOUR", F.col("retry_delay_hours"), F.col("timestamp")).alias("candidate_time"),
        (F.col("retry_attempt") + 1).alias("retry_attempt"), "decline_reason_code",
        rules.prior_success_rate(F.col("decline_reason_code"), F.col("retry_delay_hours"))
        .alias("prior_success_rate"))


def solution_economics(valid: DataFrame) -> DataFrame:
    """Per applied solution: usage, approval rate where used, unit cost and configured lift."""
    names = F.array_distinct(rules.solution_list(F.col("payment_solutions_applied")))
    used = valid.select("is_approved", F.explode(names).alias("solution"))
    usage = F.count(F.lit(1))
    return (used.groupBy("solution")
            .agg(usage.alias("usage"), (rules.count_if(F.col("is_approved")) / usage).alias("approval_rate"))
            .withColumns({
                "unit_cost": rules.lookup(codes.SOLUTION_COST, F.col("solution")).cast("double"),
                "configured_lift": rules.lookup(codes.SOLUTION_LIFT, F.col("solution")).cast("double"),
            })
            .orderBy("solution"))


def baseline_approval(valid: DataFrame, by: str = "geography") -> DataFrame:
    """Expected (rule prior) against actual approval rate per group."""
    prior = rules.baseline_prior(F.col("amount"), F.col("geography"), F.col("transaction_type"),
                                 F.col("hour_of_day"), F.col("is_weekend"))
    n = F.count(F.lit(1))
    return (valid.groupBy(by)
            .agg(n.alias("transactions"), F.avg(prior).alias("expected_rate"),
                 (rules.count_if(F.col("is_approved")) / n).alias("actual_rate"))
            .withColumn("gap", F.col("actual_rate") - F.col("expected_rate"))
            .orderBy(by))
