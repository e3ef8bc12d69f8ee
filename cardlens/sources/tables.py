"""Declared schemas of the raw tables and typed batch reads.

Reads always pass the declared schema, so Parquet never infers types and the
scan only decodes the columns a plan actually uses (``ReadSchema``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)

# Authorisation attempts as landed (bronze): 28 declared columns plus the
# landing time.
TRANSACTION_DDL = """
transaction_id string, cardholder_id string, merchant_id string,
timestamp timestamp, amount decimal(18,2), currency string,
card_network string, transaction_type string, geography string,
merchant_country string, cardholder_country string, is_approved boolean,
decline_reason_code string, decline_reason_description string,
fraud_score decimal(5,2), requires_3ds boolean, threeds_authenticated boolean,
payment_solutions_applied string, processing_time_ms decimal(10,2),
hour_of_day int, day_of_week int, day_of_month int, is_weekend boolean,
is_cross_border boolean, is_card_present boolean, merchant_initiated boolean,
retry_attempt int, original_transaction_id string
"""

CARDHOLDER_DDL = """
cardholder_id string, first_name string, last_name string, email string,
gender string, age int, geography string, country string, city string,
postal_code string, card_type string, risk_segment string,
risk_score decimal(5,2), credit_limit decimal(18,2), account_age_months int,
account_created timestamp, card_expiry timestamp, avg_monthly_transactions int,
avg_transaction_amount decimal(18,2), historical_approval_rate decimal(5,4),
historical_decline_count int, historical_fraud_incidents int,
threeds_enrolled boolean, digital_wallet_enrolled boolean, wallet_types string,
biometric_enabled boolean, is_active boolean, last_transaction_date timestamp,
kyc_verified boolean, email_verified boolean, phone_verified boolean,
address_verified boolean, created_at timestamp, updated_at timestamp
"""

MERCHANT_DDL = """
merchant_id string, merchant_name string, mcc string, category string,
merchant_size string, geography string, country string, city string,
postal_code string, business_age_months int, onboarded_date timestamp,
risk_score int, approval_rate decimal(5,4), avg_daily_transactions int,
avg_monthly_volume decimal(18,2), avg_ticket_size decimal(18,2),
chargeback_rate decimal(5,4), fraud_rate decimal(5,4), threeds_enabled boolean,
network_token_enabled boolean, recurring_billing_enabled boolean,
supports_credit boolean, supports_debit boolean,
supports_digital_wallets boolean, supports_bnpl boolean, pci_compliant boolean,
kyb_verified boolean, settlement_currency string, settlement_period_days int,
is_active boolean, last_transaction_date timestamp,
total_lifetime_volume decimal(18,2), total_lifetime_transactions bigint,
created_at timestamp, updated_at timestamp
"""

FRAUD_SIGNAL_DDL = """
transaction_id string, cardholder_id string, merchant_id string,
fraud_score decimal(5,2), velocity_1h int, velocity_24h int,
device_fingerprint_match boolean, ip_country_match boolean,
behavioral_anomaly_score double, card_testing_pattern boolean,
account_takeover_pattern boolean, synthetic_identity_pattern boolean,
scored_at timestamp, data_source string
"""

AML_SCREENING_DDL = """
entity_id string, entity_type string, entity_name string, country string,
aml_risk_score decimal(5,2), ofac_match boolean, un_sanctions_match boolean,
eu_sanctions_match boolean, pep_match boolean, structuring_indicator boolean,
rapid_movement_indicator boolean, screening_date timestamp, data_source string
"""


_SIMPLE_TYPES = {
    "string": StringType(), "timestamp": TimestampType(), "boolean": BooleanType(),
    "int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "date": DateType(),
}


def _type(name: str) -> DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(ddl: str) -> StructType:
    """StructType from a flat 'name type, ...' column list (no JVM needed)."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", " ".join(ddl.split())):
        name, type_name = item.strip().split(" ", 1)
        fields.append(StructField(name, _type(type_name.strip()), True))
    return StructType(fields)


TRANSACTION_SCHEMA = _schema(TRANSACTION_DDL)
CARD_TXNS_SCHEMA = _schema(TRANSACTION_DDL + ", ingested_at timestamp")
CARDHOLDER_SCHEMA = _schema(CARDHOLDER_DDL)
MERCHANT_SCHEMA = _schema(MERCHANT_DDL)
FRAUD_SIGNAL_SCHEMA = _schema(FRAUD_SIGNAL_DDL)
AML_SCREENING_SCHEMA = _schema(AML_SCREENING_DDL)
TXN_FEED_SCHEMA = _schema(
    ", ".join(f"{f.name} string" for f in CARD_TXNS_SCHEMA.fields if f.name != "ingested_at")
    + ", received_at string")

SCHEMAS = {
    "card_txns": CARD_TXNS_SCHEMA,
    "cardholders": CARDHOLDER_SCHEMA,
    "merchants": MERCHANT_SCHEMA,
    "fraud_signals": FRAUD_SIGNAL_SCHEMA,
    "aml_screenings": AML_SCREENING_SCHEMA,
    "txn_feed": TXN_FEED_SCHEMA,
}

# Columns that may be NULL in a valid transaction; every other declared
# transaction column is required.
NULLABLE_TRANSACTION_COLUMNS = (
    "decline_reason_code", "decline_reason_description",
    "payment_solutions_applied", "original_transaction_id",
)
REQUIRED_TRANSACTION_COLUMNS = tuple(
    f.name for f in TRANSACTION_SCHEMA.fields if f.name not in NULLABLE_TRANSACTION_COLUMNS)


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder (one Parquet dataset per name)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a named table with its declared schema."""
    reader = spark.read.format(fmt)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(table_path(root, name))


def read_path(spark: SparkSession, path: str, schema: StructType | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Batch read of a table directory, with a schema when one is given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Point an external table's name at a location; the files it named before stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def read_evolved(spark: SparkSession, path: str, schema: StructType = CARD_TXNS_SCHEMA) -> DataFrame:
    """Read a table whose later batches gained columns; older rows get NULL in the added columns.

    Parquet schema merging unions the file schemas; the declared schema then
    fixes column order and types.
    """
    from pyspark.sql import functions as F
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    cols = []
    for f in schema.fields:
        if f.name in merged.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return merged.select(*cols)
