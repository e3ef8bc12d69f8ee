"""The enriched silver transaction table and its decision columns.

``decorate`` is the one transform shared by the batch build, the streaming
build and every report: it adds only the dimension attributes and decision
columns a caller asks for, so a report that needs the composite risk joins
two risk scores and nothing else, and column pruning reaches the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import rules
from cardlens.operators import enrich as E
from cardlens.operators.timewindow import to_instant

MODEL_VERSION = "v1.0"

# Dimension attributes each decision column needs.
DECISION_INPUTS = {
    "composite_risk_score": {"cardholder_risk_score", "merchant_risk_score"},
    "recommended_solutions": {"cardholder_risk_score", "merchant_risk_score", "threeds_enrolled"},
    "predicted_approval_probability": {"cardholder_approval_rate", "merchant_approval_rate"},
}
ALL_DECISIONS = ("recommended_solutions", "composite_risk_score", "predicted_approval_probability")

# Fact columns each decision column reads.
DECISION_FACT_COLUMNS = {
    "composite_risk_score": {"cardholder_id", "merchant_id", "fraud_score"},
    "recommended_solutions": {"cardholder_id", "merchant_id", "fraud_score", "amount", "is_cross_border"},
    "predicted_approval_probability": {"cardholder_id", "merchant_id", "fraud_score", "amount",
                                       "payment_solutions_applied", "hour_of_day", "is_weekend"},
}
CARDHOLDER_ATTRIBUTE_NAMES = {"cardholder_risk_score", "risk_segment", "cardholder_approval_rate",
                              "threeds_enrolled", "digital_wallet_enrolled", "biometric_enabled",
                              "account_age_months", "cardholder_avg_amount"}


def fact_columns(columns=(), decisions=(), attributes=()) -> list[str]:
    """The fact columns a report needs, given its own columns, decisions and attributes."""
    need = {"transaction_id", "timestamp", "is_approved"} | set(columns)
    for d in decisions:
        need |= DECISION_FACT_COLUMNS[d]
    for a in attributes:
        need.add("cardholder_id" if a in CARDHOLDER_ATTRIBUTE_NAMES else "merchant_id")
    return sorted(need)


def add_decisions(df: DataFrame, decisions=ALL_DECISIONS) -> DataFrame:
    """Append the requested decision columns to an enriched transaction frame."""
    cols = {}
    if "recommended_solutions" in decisions:
        cols["recommended_solutions"] = rules.recommend_solutions(
            F.col("amount"), F.col("fraud_score"), F.col("cardholder_risk_score"),
            F.col("merchant_risk_score"), F.col("is_cross_border"), F.col("threeds_enrolled"))
    if "composite_risk_score" in decisions:
        cols["composite_risk_score"] = rules.composite_risk_decimal(
            F.col("fraud_score"), F.col("cardholder_risk_score"),
            F.col("merchant_risk_score")).cast("double")
    if "predicted_approval_probability" in decisions:
        cols["predicted_approval_probability"] = rules.approval_probability(
            F.col("cardholder_approval_rate"), F.col("merchant_approval_rate"),
            F.col("fraud_score"), F.col("amount"), F.col("payment_solutions_applied"),
            F.col("hour_of_day"), F.col("is_weekend"))
    return df.withColumns(cols) if cols else df


def decorate(tx: DataFrame, cardholders: DataFrame, merchants: DataFrame,
             decisions=(), attributes=()) -> DataFrame:
    """Valid transactions plus only the attributes and decisions requested."""
    wanted = set(attributes)
    for d in decisions:
        wanted |= DECISION_INPUTS[d]
    if not wanted:
        return tx
    return add_decisions(E.enrich(tx, cardholders, merchants, wanted), decisions)


def add_audit_columns(df: DataFrame, processed_at=None) -> DataFrame:
    """Processing time, data quality score and model version of the build."""
    return df.withColumns({
        "processing_timestamp": F.lit(to_instant(processed_at)) if processed_at is not None
        else F.current_timestamp(),
        "data_quality_score": F.lit(1.0),
        "model_version": F.lit(MODEL_VERSION),
    })


def build_silver(tx: DataFrame, cardholders: DataFrame, merchants: DataFrame,
                 processed_at=None) -> DataFrame:
    """The full silver table: valid transactions, both dimensions, decisions and audit columns."""
    df = E.enrich(tx, cardholders, merchants)
    df = add_decisions(df)
    df = add_audit_columns(df, processed_at)
    if "timestamp" in df.columns:
        df = df.withColumn("event_date", F.to_date("timestamp"))
    return df


def add_basic_decisions(df: DataFrame, processed_at=None) -> DataFrame:
    """The alternate profile's comma-list policy, outcome-as-probability and watermark columns."""
    return df.withColumns({
        "recommended_payment_solution": rules.recommend_solutions_basic(
            F.col("amount"), F.col("fraud_score"), F.col("requires_3ds"),
            F.col("risk_score"), F.col("merchant_risk_score")),
        "processing_timestamp": F.lit(to_instant(processed_at)) if processed_at is not None
        else F.current_timestamp(),
        "watermark_time": F.col("timestamp"),
        "approval_probability": F.when(F.col("is_approved"), 1.0).otherwise(0.0),
    })


def build_silver_basic(tx: DataFrame, cardholders: DataFrame, merchants: DataFrame,
                       processed_at=None) -> DataFrame:
    """The alternate enrichment profile: card type, merchant size and the basic policy."""
    df = E.enrich(tx, cardholders, merchants,
                  cardholder_attributes=E.BASIC_CARDHOLDER_ATTRIBUTES,
                  merchant_attributes=E.BASIC_MERCHANT_ATTRIBUTES)
    return add_basic_decisions(df, processed_at)
