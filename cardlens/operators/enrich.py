"""Enrichment joins of transactions with the cardholder and merchant dimensions.

Dimensions are de-duplicated on their key before the join, so a repeated
dimension row can never multiply facts. The joins are plain left equi-joins
without hints: the planner broadcasts a dimension only when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at run
time), and otherwise uses a sort-merge join whose hot fact keys AQE splits
(``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.quality import dedupe

# Cardholder attributes carried into silver: (silver name, dimension column).
CARDHOLDER_ATTRIBUTES = (
    ("cardholder_risk_score", "risk_score"),
    ("risk_segment", "risk_segment"),
    ("cardholder_approval_rate", "historical_approval_rate"),
    ("threeds_enrolled", "threeds_enrolled"),
    ("digital_wallet_enrolled", "digital_wallet_enrolled"),
    ("biometric_enabled", "biometric_enabled"),
    ("account_age_months", "account_age_months"),
    ("cardholder_avg_amount", "avg_transaction_amount"),
)

# Merchant attributes carried into silver.
MERCHANT_ATTRIBUTES = (
    ("merchant_name", "merchant_name"),
    ("mcc", "mcc"),
    ("merchant_category", "category"),
    ("merchant_risk_score", "risk_score"),
    ("merchant_approval_rate", "approval_rate"),
    ("merchant_fraud_rate", "fraud_rate"),
    ("merchant_threeds_enabled", "threeds_enabled"),
    ("merchant_network_token_enabled", "network_token_enabled"),
)

# The alternate (basic) profile's attributes.
BASIC_CARDHOLDER_ATTRIBUTES = (
    ("risk_segment", "risk_segment"),
    ("risk_score", "risk_score"),
    ("historical_approval_rate", "historical_approval_rate"),
    ("threeds_enrolled", "threeds_enrolled"),
    ("digital_wallet_enrolled", "digital_wallet_enrolled"),
    ("card_type", "card_type"),
)
BASIC_MERCHANT_ATTRIBUTES = (
    ("merchant_name", "merchant_name"),
    ("mcc", "mcc"),
    ("category", "category"),
    ("merchant_size", "merchant_size"),
    ("merchant_risk_score", "risk_score"),
    ("merchant_approval_rate", "approval_rate"),
    ("threeds_enabled", "threeds_enabled"),
    ("network_token_enabled", "network_token_enabled"),
)


def dimension(df: DataFrame, key: str, attributes, wanted: set[str] | None = None) -> DataFrame:
    """The dimension pruned to the wanted attributes and de-duplicated on its key."""
    cols = [F.col(src).alias(dst) for dst, src in attributes if wanted is None or dst in wanted]
    return dedupe(df.select(F.col(key), *cols))


def attach(tx: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join of facts to a de-duplicated dimension; unknown keys keep the row."""
    return tx.join(dim, on=key, how="left")


def enrich(tx: DataFrame, cardholders: DataFrame | None, merchants: DataFrame | None,
           wanted: set[str] | None = None,
           cardholder_attributes=CARDHOLDER_ATTRIBUTES,
           merchant_attributes=MERCHANT_ATTRIBUTES) -> DataFrame:
    """Add cardholder and merchant attributes (all, or only the ``wanted`` ones)."""
    out = tx
    if cardholders is not None:
        names = {d for d, _ in cardholder_attributes}
        if wanted is None or names & wanted:
            out = attach(out, dimension(cardholders, "cardholder_id", cardholder_attributes, wanted),
                         "cardholder_id")
    if merchants is not None:
        names = {d for d, _ in merchant_attributes}
        if wanted is None or names & wanted:
            out = attach(out, dimension(merchants, "merchant_id", merchant_attributes, wanted),
                         "merchant_id")
    return out


def merchant_master(merchants: DataFrame) -> DataFrame:
    """Merchant id, name, category and geography, one row per merchant."""
    return dedupe(merchants.select(
        "merchant_id", "merchant_name", F.col("category").alias("merchant_category"),
        F.col("geography").alias("merchant_geography")))
