"""Screens against external intelligence and the merchant risk profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import rules
from cardlens.operators.quality import dedupe


def latest_fraud_signal(signals: DataFrame) -> DataFrame:
    """The latest scoring per transaction (re-sends are identical copies).

    One max-by per field, ordered by the fixed-width ``scored_at``: every
    buffer is fixed-width, so this plans as a hash aggregate whose partial
    phase keeps one candidate per id and map task. Rows equal in (id,
    scored_at) are identical, so the fields always come from one scoring.
    """
    fields = ["fraud_score", "card_testing_pattern", "account_takeover_pattern", "synthetic_identity_pattern"]
    return (signals.groupBy("transaction_id")
            .agg(*[F.max_by(f, "scored_at").alias(f) for f in fields], F.max("scored_at").alias("scored_at")))


def fraud_screen(valid: DataFrame, signals: DataFrame) -> DataFrame:
    """Raise the supplied base score for amount and geography and give a verdict."""
    latest = latest_fraud_signal(signals)
    df = valid.select("transaction_id", "amount", "geography").join(latest, "transaction_id", "left")
    score = F.when(F.col("scored_at").isNotNull(),
                   rules.fraud_screen_score(F.col("fraud_score"), F.col("amount"), F.col("geography")))
    df = df.withColumn("screen_score", score)
    return df.select("transaction_id", "screen_score", rules.fraud_screen_verdict(
        F.col("screen_score"), F.col("card_testing_pattern"), F.col("account_takeover_pattern"),
        F.col("synthetic_identity_pattern")).alias("verdict"))


def aml_screen(screenings: DataFrame, cardholders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Status and jurisdiction flag of every cardholder and merchant from its latest screening."""
    entities = (dedupe(cardholders.select(F.col("cardholder_id").alias("entity_id")))
                .withColumn("entity_type", F.lit("CARDHOLDER"))
                .unionByName(dedupe(merchants.select(F.col("merchant_id").alias("entity_id")))
                             .withColumn("entity_type", F.lit("MERCHANT"))))
    jurisdiction = rules.high_risk_jurisdiction(F.col("country"))
    status = rules.aml_status(F.col("ofac_match"), F.col("un_sanctions_match"), F.col("eu_sanctions_match"),
                              F.col("pep_match"), jurisdiction, F.col("aml_risk_score"))
    severity = rules.aml_severity(status)
    # Latest screening per id; among equal dates the most severe status. The
    # ordering key packs (date, severity) into one long, so every max-by has a
    # fixed-width buffer and the aggregate is hash-based.
    order = F.unix_micros("screening_date") * 4 + (F.lit(3) - severity)
    scored = screenings.select("entity_id", "screening_date", jurisdiction.alias("high_risk_jurisdiction"),
                               severity.alias("severity"), order.alias("order"))
    latest = (scored.groupBy("entity_id")
              .agg(F.max_by("high_risk_jurisdiction", "order").alias("high_risk_jurisdiction"),
                   F.max_by("severity", "order").alias("severity"),
                   F.max_by("screening_date", "order").alias("screening_date"))
              .select("entity_id", "high_risk_jurisdiction",
                      rules.aml_status_name(F.col("severity")).alias("aml_status"), "screening_date"))
    return (entities.join(latest, "entity_id", "left")
            .select("entity_id", "entity_type", "high_risk_jurisdiction", "aml_status", "screening_date")
            .orderBy("entity_type", "entity_id"))


def merchant_risk_profile(merchants: DataFrame) -> DataFrame:
    """High-risk category flag, derived risk and the approval rate it implies."""
    risk = rules.merchant_derived_risk(F.col("mcc"), F.col("business_age_months"), F.col("merchant_size"))
    from cardlens.functions import codes
    return (dedupe(merchants).select(
        "merchant_id",
        F.coalesce(F.col("mcc").isin(*codes.HIGH_RISK_MCCS), F.lit(False)).alias("is_high_risk_category"),
        risk.alias("derived_risk_score"))
        .withColumn("implied_approval_rate", rules.implied_approval_rate(F.col("derived_risk_score")))
        .orderBy("merchant_id"))
