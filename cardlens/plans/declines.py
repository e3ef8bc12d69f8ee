"""Decline dashboard, decline analyses and the decline gold tables.

Dashboard reports cover a look-back; the analyses cover the whole table and
report unrounded means and fractional shares. Shares of a total are window
sums over the already aggregated rows, never over raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import codes, rules
from cardlens.operators.timewindow import filter_window, midnight_bounds, rolling_bounds
from cardlens.plans.approvals import WEEK

MONTH = 30


def declines(silver: DataFrame) -> DataFrame:
    return silver.where(~F.col("is_approved"))


def recent_declines(silver: DataFrame, as_of=None, days: float = WEEK) -> DataFrame:
    start, end = rolling_bounds(as_of, days=days)
    return declines(filter_window(silver, start, end))


def share_of_total(count_col: str, *within: str) -> F.Column:
    """A group's count as a percent of the total (or of its parent group), half-up to 2 places."""
    total = F.sum(count_col).over(Window.partitionBy(*within))
    return rules.percent(F.col(count_col), total)


def with_cause_group(df: DataFrame) -> DataFrame:
    return df.withColumn("cause_group", rules.cause_group(F.col("decline_reason_code")))


# ---------------------------------------------------------------------------
# Dashboard (look-backs).
# ---------------------------------------------------------------------------

def decline_overview(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days: declines, average amount and risk, reach and declined value."""
    return recent_declines(silver, as_of).agg(
        F.count(F.lit(1)).alias("total_declines"),
        rules.avg2(F.col("amount")).alias("avg_amount"),
        rules.avg2(F.col("composite_risk_score")).alias("avg_risk_score"),
        F.count_distinct("cardholder_id").alias("unique_cardholders"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.sum("amount").cast("decimal(28,2)").alias("total_declined_amount"))


def decline_reason_share(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per reason code: count, share of all declines and averages."""
    return (recent_declines(silver, as_of)
            .groupBy("decline_reason_code", "decline_reason_description")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.avg2(F.col("amount")).alias("avg_amount"),
                 rules.avg2(F.col("fraud_score")).alias("avg_fraud_score"),
                 rules.avg2(F.col("composite_risk_score")).alias("avg_risk_score"))
            .withColumn("pct_of_declines", share_of_total("decline_count"))
            .select("decline_reason_code", "decline_reason_description", "decline_count",
                    "pct_of_declines", "avg_amount", "avg_fraud_score", "avg_risk_score")
            .orderBy(F.desc("decline_count"), F.asc_nulls_first("decline_reason_code"),
                     F.asc_nulls_first("decline_reason_description")))


def decline_daily_trend(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 30 days per UTC date: declines, reach, average and total amount."""
    return (recent_declines(silver, as_of, MONTH)
            .groupBy(F.to_date("timestamp").alias("decline_date"))
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 F.count_distinct("cardholder_id").alias("unique_cardholders"),
                 rules.avg2(F.col("amount")).alias("avg_amount"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
            .orderBy("decline_date"))


def decline_geography_share(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days: reasons per geography with each reason's share of the geography."""
    return (recent_declines(silver, as_of)
            .groupBy("geography", "decline_reason_description")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.avg2(F.col("amount")).alias("avg_amount"))
            .withColumn("pct_within_geography", share_of_total("decline_count", "geography"))
            .orderBy("geography", F.desc("decline_count"),
                     F.asc_nulls_first("decline_reason_description")))


def decline_by_category(silver: DataFrame, as_of=None, min_declines: int = 50, top: int = 20) -> DataFrame:
    """Last 7 days per merchant category with more than ``min_declines``, largest first."""
    return (recent_declines(silver, as_of).groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.avg2(F.col("amount")).alias("avg_amount"),
                 F.count_distinct("merchant_id").alias("unique_merchants"),
                 rules.avg2(F.col("merchant_risk_score")).alias("avg_merchant_risk"))
            .where(F.col("decline_count") > min_declines)
            .orderBy(F.desc("decline_count"), F.asc_nulls_first("merchant_category"))
            .limit(top))


def decline_by_hour_of_day(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per stored hour of day."""
    return (recent_declines(silver, as_of).groupBy("hour_of_day")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.avg2(F.col("amount")).alias("avg_amount"),
                 rules.avg2(F.col("fraud_score")).alias("avg_fraud_score"))
            .orderBy("hour_of_day"))


def decline_week_heatmap(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days: declines per (day of week, hour of day), long form."""
    return (recent_declines(silver, as_of).groupBy("day_of_week", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("decline_count"))
            .orderBy("day_of_week", "hour_of_day"))


def decline_root_cause_share(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per coarse cause group: share, average amount, reach and recovery rate."""
    return (with_cause_group(recent_declines(silver, as_of)).groupBy("cause_group")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.avg2(F.col("amount")).alias("avg_amount"),
                 F.count_distinct("cardholder_id").alias("unique_cardholders"),
                 F.count_distinct("merchant_id").alias("unique_merchants"))
            .withColumn("pct_of_declines", share_of_total("decline_count"))
            .withColumn("recovery_rate", rules.recovery_rate(F.col("cause_group")))
            .select("cause_group", "decline_count", "pct_of_declines", "avg_amount",
                    "unique_cardholders", "unique_merchants", "recovery_rate")
            .orderBy(F.desc("decline_count"), "cause_group"))


def decline_by_issuer(silver: DataFrame, as_of=None, min_declines: int = 100, top: int = 30) -> DataFrame:
    """Last 7 days per (issuer country, network) with more than ``min_declines``."""
    return (recent_declines(silver, as_of)
            .groupBy(F.col("cardholder_country").alias("issuer_country"),
                     rules.normalized_network().alias("card_network"))
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.avg2(F.col("processing_time_ms")).alias("avg_processing_time_ms"),
                 F.count_distinct("decline_reason_code").alias("unique_reason_codes"),
                 rules.avg2(F.col("composite_risk_score")).alias("avg_risk_score"))
            .where(F.col("decline_count") > min_declines)
            .orderBy(F.desc("decline_count"), "issuer_country", "card_network")
            .limit(top))


def recoverable_declines(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per reason: declined volume, recoverability and advised action."""
    group = rules.cause_group(F.col("decline_reason_code"))
    return (recent_declines(silver, as_of)
            .groupBy("decline_reason_code", "decline_reason_description")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
            .withColumn("recoverability", rules.recoverability(group))
            .withColumn("recommended_action", rules.group_action(group))
            .orderBy(F.desc("decline_count"), F.asc_nulls_first("decline_reason_code"),
                     F.asc_nulls_first("decline_reason_description")))


def decline_by_risk_band(silver: DataFrame, as_of=None) -> DataFrame:
    """Last 7 days per composite-risk band, in band order."""
    risk = F.col("composite_risk_score")
    return (recent_declines(silver, as_of)
            .groupBy(rules.risk_band_order(risk).alias("band_order"), rules.risk_band(risk).alias("risk_band"))
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.avg2(F.col("amount")).alias("avg_amount"),
                 F.count_distinct("decline_reason_code").alias("unique_reason_codes"))
            .orderBy("band_order").drop("band_order"))


def top_declining_merchants(silver: DataFrame, merchants: DataFrame, as_of=None,
                            min_declines: int = 50, top: int = 50) -> DataFrame:
    """The merchants with most declines over the last 7 days (known merchants only).

    Declines are aggregated per merchant id first, so the join to the merchant
    master sees one row per merchant instead of every decline.
    """
    from cardlens.operators.enrich import merchant_master
    per_merchant = (recent_declines(silver, as_of).groupBy("merchant_id")
                    .agg(F.count(F.lit(1)).alias("decline_count"),
                         rules.avg2(F.col("amount")).alias("avg_amount"),
                         F.count_distinct("decline_reason_code").alias("unique_reason_codes"),
                         rules.avg2(F.col("composite_risk_score")).alias("avg_risk_score"))
                    .where(F.col("decline_count") > min_declines))
    return (per_merchant.join(merchant_master(merchants), "merchant_id", "inner")
            .select("merchant_id", "merchant_name", "merchant_category", "merchant_geography",
                    "decline_count", "avg_amount", "unique_reason_codes", "avg_risk_score")
            .orderBy(F.desc("decline_count"), "merchant_id").limit(top))


def top_decline_reasons(silver: DataFrame, as_of=None, top: int = 10) -> DataFrame:
    """The most frequent decline descriptions of the last 7 days with their share."""
    return (recent_declines(silver, as_of).groupBy("decline_reason_description")
            .agg(F.count(F.lit(1)).alias("decline_count"))
            .withColumn("pct_of_declines", share_of_total("decline_count"))
            .orderBy(F.desc("decline_count"), F.asc_nulls_first("decline_reason_description"))
            .limit(top))


def decline_reach_approx(silver: DataFrame, as_of=None, rsd: float = 0.01) -> DataFrame:
    """Last 7 days per geography: exact declines and HyperLogLog++ reach estimates.

    ``rsd`` 0.01 keeps the estimate well inside a 5% error; the estimate is
    capped by the exact decline count, which it can never truly exceed.
    """
    df = recent_declines(silver, as_of).groupBy("geography").agg(
        F.count(F.lit(1)).alias("decline_count"),
        F.approx_count_distinct("cardholder_id", rsd).alias("approx_cardholders"),
        F.approx_count_distinct("merchant_id", rsd).alias("approx_merchants"))
    return df.select("geography", "decline_count",
                     F.least("approx_cardholders", "decline_count").alias("approx_cardholders"),
                     F.least("approx_merchants", "decline_count").alias("approx_merchants")
                     ).orderBy("geography")


# ---------------------------------------------------------------------------
# Whole-table analyses and gold tables.
# ---------------------------------------------------------------------------

def decline_summary(silver: DataFrame) -> DataFrame:
    """Whole table: transactions, declines and the decline rate."""
    total = F.count(F.lit(1))
    declined = rules.count_if(~F.col("is_approved"))
    return silver.agg(total.alias("total_transactions"), declined.alias("declined_transactions"),
                      F.when(total > 0, declined / total).alias("decline_rate"))


def reason_distribution(silver: DataFrame) -> DataFrame:
    """Whole table per reason code: count and mean amount, fraud score and risk."""
    return (declines(silver).groupBy("decline_reason_code", "decline_reason_description")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.mean(F.col("amount")).alias("avg_amount"),
                 rules.mean(F.col("fraud_score")).alias("avg_fraud_score"),
                 rules.mean(F.col("composite_risk_score")).alias("avg_risk_score"))
            .orderBy(F.desc("decline_count"), F.asc_nulls_first("decline_reason_code"),
                     F.asc_nulls_first("decline_reason_description")))


def reason_mix_by_geography(silver: DataFrame) -> DataFrame:
    """Whole table: each reason's share of its geography's declines."""
    return (declines(silver).groupBy("geography", "decline_reason_code", "decline_reason_description")
            .agg(F.count(F.lit(1)).alias("decline_count"))
            .withColumn("geography_declines", F.sum("decline_count").over(Window.partitionBy("geography")))
            .withColumn("share", F.col("decline_count") / F.col("geography_declines"))
            .orderBy("geography", F.desc("decline_count"), F.asc_nulls_first("decline_reason_code"),
                     F.asc_nulls_first("decline_reason_description")))


def reason_mix_by_category(silver: DataFrame, min_category_declines: int = 100, top: int = 20) -> DataFrame:
    """Whole table: reason mix within merchant categories with over 100 declines, top cells."""
    keys = ["merchant_category", "decline_reason_code", "decline_reason_description"]
    return (declines(silver).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("decline_count"), rules.mean(F.col("amount")).alias("avg_amount"))
            .withColumn("category_declines",
                        F.sum("decline_count").over(Window.partitionBy("merchant_category")))
            .where(F.col("category_declines") > min_category_declines)
            .withColumn("share", F.col("decline_count") / F.col("category_declines"))
            .select(*keys, "decline_count", "category_declines", "share", "avg_amount")
            .orderBy(F.desc("decline_count"), *[F.asc_nulls_first(k) for k in keys])
            .limit(top))


def with_root_cause(df: DataFrame) -> DataFrame:
    return df.withColumn("root_cause", rules.root_cause(F.col("decline_reason_code")))


def root_cause_summary(silver: DataFrame) -> DataFrame:
    """Whole table per fine root cause: count, means and reach."""
    return (with_root_cause(declines(silver)).groupBy("root_cause")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.mean(F.col("amount")).alias("avg_amount"),
                 rules.mean(F.col("fraud_score")).alias("avg_fraud_score"),
                 F.count_distinct("cardholder_id").alias("unique_cardholders"),
                 F.count_distinct("merchant_id").alias("unique_merchants"))
            .orderBy(F.desc("decline_count"), "root_cause"))


def decline_recommendations(silver: DataFrame) -> DataFrame:
    """What to do about every root cause that has a priority, and how many declines that may recover."""
    group = rules.cause_group(F.col("decline_reason_code"))
    counts = (with_root_cause(declines(silver)).groupBy("root_cause", group.alias("cause_group"))
              .agg(F.count(F.lit(1)).alias("affected_transactions")))
    recovered = F.round(F.col("affected_transactions") * rules.recovery_rate(F.col("cause_group"))).cast("long")
    return (counts.withColumn("priority", rules.lookup(codes.CAUSE_PRIORITIES, F.col("root_cause")))
            .where("priority is not null")
            .select("root_cause", "priority", rules.group_action(F.col("cause_group")).alias("action"),
                    F.concat(recovered.cast("string"), F.lit(" declines recovered")).alias("expected_impact"),
                    "affected_transactions")
            .orderBy(F.desc("affected_transactions"), "root_cause"))


def root_cause_daily_trend(silver: DataFrame) -> DataFrame:
    """Whole table: declines per (UTC date, fine root cause)."""
    return (with_root_cause(declines(silver))
            .groupBy(F.to_date("timestamp").alias("decline_date"), "root_cause")
            .agg(F.count(F.lit(1)).alias("decline_count"))
            .orderBy("decline_date", "root_cause"))


def daily_decline_rate(silver: DataFrame) -> DataFrame:
    """Whole table per UTC date: transactions, declines and the decline rate."""
    total = F.count(F.lit(1))
    declined = rules.count_if(~F.col("is_approved"))
    return (silver.groupBy(F.to_date("timestamp").alias("txn_date"))
            .agg(total.alias("total_transactions"), declined.alias("declined_transactions"),
                 (declined / total).alias("decline_rate"))
            .orderBy("txn_date"))


def issuer_performance(silver: DataFrame, min_transactions: int = 100) -> DataFrame:
    """Whole table per (issuer country, network) with more than ``min_transactions``."""
    total = F.count(F.lit(1))
    approved = rules.count_if(F.col("is_approved"))
    declined = rules.count_if(~F.col("is_approved"))
    return (silver.groupBy(F.col("cardholder_country").alias("issuer_country"),
                           rules.normalized_network().alias("card_network"))
            .agg(total.alias("total_transactions"), approved.alias("approved"), declined.alias("declined"),
                 rules.mean(F.col("processing_time_ms")).alias("avg_processing_time_ms"),
                 (approved / total).alias("approval_rate"), (declined / total).alias("decline_rate"))
            .where(F.col("total_transactions") > min_transactions)
            .orderBy(F.desc("total_transactions"), "issuer_country", "card_network"))


def underperforming_issuers(silver: DataFrame, min_transactions: int = 100,
                            max_approval_rate: float = 0.80) -> DataFrame:
    """Issuer pairs whose approval rate is below the bar, worst first."""
    return (issuer_performance(silver, min_transactions)
            .where(F.col("approval_rate") < max_approval_rate)
            .orderBy("approval_rate", "issuer_country", "card_network"))


def decline_segments(silver: DataFrame, min_declines: int = 10) -> DataFrame:
    """Whole table per (reason code, geography, merchant category) with more than 10 declines."""
    return (declines(silver).groupBy("decline_reason_code", "geography", "merchant_category")
            .agg(F.count(F.lit(1)).alias("decline_count"),
                 rules.mean(F.col("amount")).alias("avg_amount"),
                 rules.mean(F.col("fraud_score")).alias("avg_fraud_score"),
                 rules.mean(F.col("composite_risk_score")).alias("avg_risk_score"))
            .where(F.col("decline_count") > min_declines)
            .orderBy(F.desc("decline_count"), F.asc_nulls_first("decline_reason_code"), "geography",
                     F.asc_nulls_first("merchant_category")))


def decline_today(silver: DataFrame, as_of=None) -> DataFrame:
    """One row: today's declines and rate, all-time top reason and average, hardest-hit geography.

    One pass over the table: today's figures are conditional counts, and the
    two arg-max picks run over small aggregated tables.
    """
    start, end = midnight_bounds(as_of, 0)
    today = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") <= F.lit(end))
    is_decline = ~F.col("is_approved")
    totals = silver.agg(
        rules.count_if(today & is_decline).alias("today_declines"),
        rules.count_if(today).alias("today_transactions"),
        rules.mean(F.when(is_decline, F.col("amount"))).alias("avg_declined_amount"))
    cells = (declines(silver).where(F.col("decline_reason_description").isNotNull())
             .groupBy("geography", "decline_reason_description").agg(F.count(F.lit(1)).alias("n")))
    top_reason = (cells.groupBy("decline_reason_description").agg(F.sum("n").alias("n"))
                  .agg(F.min_by("decline_reason_description",
                                F.struct(-F.col("n"), F.col("decline_reason_description")))
                       .alias("top_reason")))
    top_geo = cells.agg(F.min_by("geography", F.struct(-F.col("n"), F.col("geography"),
                                                       F.col("decline_reason_description")))
                        .alias("top_geography"))
    one = combine_single_rows(totals, top_reason, top_geo)
    return one.select(
        "today_declines",
        F.when(F.col("today_transactions") > 0,
               F.col("today_declines") / F.col("today_transactions")).alias("today_decline_rate"),
        "top_reason", "avg_declined_amount", "top_geography")


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Side-by-side combination of one-row frames with distinct columns.

    A union of the rows (each padded with NULLs) followed by one global
    aggregate, so no join is needed to put single figures together.
    """
    columns = [(c, f.schema[c].dataType) for f in frames for c in f.columns]
    padded = []
    for i, f in enumerate(frames):
        padded.append(f.select(F.lit(i).alias("_part"), *[
            (F.col(c) if c in f.columns else F.lit(None).cast(t)).alias(c) for c, t in columns]))
    union = padded[0]
    for f in padded[1:]:
        union = union.unionByName(f)
    return union.agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_part"))).alias(c)
                       for c, _ in columns])
