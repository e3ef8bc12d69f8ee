"""Profiles of the raw tables and of the two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import rules
from cardlens.operators.quality import dedupe
from cardlens.plans.declines import combine_single_rows


def _share_true(flag: str) -> F.Column:
    return (rules.count_if(F.col(flag)) / F.count(F.lit(1))).cast("double")


def data_quality_report(tx: DataFrame, cardholders: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row over the tables as stored: counts, approval rate, amount, time range, shares."""
    t = tx.agg(F.count(F.lit(1)).alias("transaction_rows"),
               (rules.count_if(F.col("is_approved")) / F.count(F.lit(1))).alias("approval_rate"),
               rules.mean(F.col("amount")).alias("avg_amount"),
               F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"))
    c = cardholders.agg(F.count(F.lit(1)).alias("cardholder_rows"),
                        _share_true("threeds_enrolled").alias("cardholder_3ds_share"),
                        _share_true("digital_wallet_enrolled").alias("cardholder_wallet_share"))
    m = merchants.agg(F.count(F.lit(1)).alias("merchant_rows"),
                      _share_true("pci_compliant").alias("merchant_pci_share"),
                      _share_true("threeds_enabled").alias("merchant_3ds_share"))
    return combine_single_rows(t, c, m).select(
        "transaction_rows", "cardholder_rows", "merchant_rows", "approval_rate", "avg_amount",
        "min_timestamp", "max_timestamp", "cardholder_3ds_share", "cardholder_wallet_share",
        "merchant_pci_share", "merchant_3ds_share")


def _profile_counts(df: DataFrame, dims: list[str], flags: list[str], flag_dim: str) -> DataFrame:
    """Counts per (dimension, value) for categorical columns and true flags, in one pass."""
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"),
                      F.lit(True).alias("hit")) for d in dims]
    pairs += [F.struct(F.lit(flag_dim).alias("dimension"), F.lit(f).alias("value"),
                       F.coalesce(F.col(f), F.lit(False)).alias("hit")) for f in flags]
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    return (exploded.groupBy("dimension", "value")
            .agg(rules.count_if(F.col("hit")).alias("n")))


def cardholder_profile(cardholders: DataFrame) -> DataFrame:
    """Counts and shares by risk segment, geography and card type, plus enrolment shares."""
    one = dedupe(cardholders)
    counts = _profile_counts(one, ["risk_segment", "geography", "card_type"],
                             ["threeds_enrolled", "digital_wallet_enrolled", "biometric_enabled"],
                             "enrolment")
    total = F.sum(F.when(F.col("dimension") == "risk_segment", F.col("n"))).over(Window.partitionBy())
    return (counts.select("dimension", "value", F.col("n").alias("cardholders"),
                          (F.col("n") / total).alias("share"))
            .orderBy("dimension", F.asc_nulls_first("value")))


def merchant_profile(merchants: DataFrame, top_categories: int = 10) -> DataFrame:
    """Counts by size, geography and top categories; capability shares; risk-score statistics."""
    one = dedupe(merchants)
    counts = _profile_counts(one, ["merchant_size", "geography", "category"],
                             ["threeds_enabled", "network_token_enabled", "pci_compliant"], "capability")
    total = F.sum(F.when(F.col("dimension") == "merchant_size", F.col("n"))).over(Window.partitionBy())
    counts = counts.withColumn("share", F.col("n") / total)
    rank = F.row_number().over(Window.partitionBy("dimension")
                               .orderBy(F.desc("n"), F.asc_nulls_first("value")))
    counts = (counts.withColumn("rank", rank)
              .where((F.col("dimension") != "category") | (F.col("rank") <= top_categories))
              .select("dimension", "value", F.col("n").alias("merchants"), "share",
                      F.lit(None).cast("double").alias("stat_value")))
    r = F.col("risk_score").cast("double")
    stats = one.agg(F.count(r).cast("double").alias("count"), F.avg(r).alias("mean"),
                    F.stddev_samp(r).alias("std"), F.min(r).alias("min"),
                    F.percentile(r, 0.25).alias("p25"), F.percentile(r, 0.5).alias("p50"),
                    F.percentile(r, 0.75).alias("p75"), F.max(r).alias("max"))
    names = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    stat_rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("value"), F.col(n).alias("stat_value")) for n in names])).alias("s")
    ).select(F.lit("risk_score").alias("dimension"), "s.value",
             F.lit(None).cast("long").alias("merchants"), F.lit(None).cast("double").alias("share"),
             "s.stat_value")
    return counts.unionByName(stat_rows).orderBy("dimension", F.asc_nulls_first("value"))
