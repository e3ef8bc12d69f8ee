"""Erasing cardholders on request, and transactions that can be shared without naming anyone."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.quality import dedupe

#: Tables that name cardholders, each with the id that a row carries.
CARDHOLDER_TABLES = {
    "cardholders": F.col, "card_txns": F.col, "fraud_signals": F.col,
    "txn_feed": lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""),
    "aml_screenings": lambda _: F.when(F.col("entity_type") == "CARDHOLDER", F.col("entity_id")),
}


def carried_id(table: str) -> Column:
    """The cardholder id in a row of a table, NULL if it has none."""
    return CARDHOLDER_TABLES[table]("cardholder_id")


def without_cardholders(rows: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """The rows of a table that carry none of the ids, unchanged."""
    gone = erased.select(F.col("cardholder_id").alias("erased_id"))
    return rows.join(gone, carried_id(table) == F.col("erased_id"), "left_anti")


def erased_rows(rows: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """How many rows of a table carry each of the ids."""
    return (rows.select(carried_id(table).alias("cardholder_id")).groupBy("cardholder_id")
            .agg(F.count(F.lit(1)).alias("erased_rows")).join(erased, "cardholder_id", "left_semi")
            .select(F.lit(table).alias("table_name"), "cardholder_id", "erased_rows"))


PROFILE = ("geography", "country", "gender", "age_band")
#: What is published of a profile, from the most to the least telling.
LEVELS = (PROFILE, ("geography", "age_band"), ("geography",))
SHARED_COLUMNS = ("transaction_type", "amount", "is_approved", "decline_reason_code")


def published_profiles(people: DataFrame, least: int = 10) -> DataFrame:
    """What may be published of each cardholder, so that at least ``least`` of them share it.

    ``people`` has one row per cardholder with a profile. Those whose profile is too rare are compared
    again by less of it, among themselves; whoever is rare in the end is left out. Cardholders are counted
    per profile first, so all levels are settled on distinct profiles.
    """
    left = people.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("people"))
    for k, level in enumerate(LEVELS):
        # Profiles settled by an earlier level no longer count.
        open_people = F.when(F.col("level").isNull(), F.col("people")) if k else F.col("people")
        groups = left.groupBy(*[F.col(c).alias(f"group_{c}") for c in level]).agg(F.sum(open_people).alias("sharing"))
        same = [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in level]
        settled = F.when(F.col("sharing") >= least, k)
        left = left.join(groups, same).withColumn("level", F.coalesce("level", settled) if k else settled).select(
            *PROFILE, "people", "level")
    settled = left.where("level IS NOT NULL").select(*[F.col(c).alias(f"own_{c}") for c in PROFILE], "level")
    shown = [F.when(F.col("level").isin([k for k, level in enumerate(LEVELS) if c in level]), F.col(c)).alias(c) for c in PROFILE]
    return people.join(settled, [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in PROFILE]).select("cardholder_id", *shown)


def anonymize_transactions(valid: DataFrame, cardholders: DataFrame, least: int = 10, secret: str | None = None) -> DataFrame:
    """Transactions with a pseudonym and a profile that at least ``least`` cardholders publish.

    Pseudonyms are keyed hashes. With the same ``secret`` they stay the same from run to run; without
    one, each run draws its own and forgets it.
    """
    spark = valid.sparkSession
    profiles = dedupe(cardholders.select("cardholder_id", "geography", "country", "gender",
                                         (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")))
    people = valid.select("cardholder_id").distinct().join(profiles, "cardholder_id", "left")
    # As the result of a subquery the secret stays out of printed plans and event logs.
    key = spark.createDataFrame([(secret or secrets.token_hex(32),)], "secret string").scalar()
    person = F.sha2(F.concat(key, F.sha2(F.concat(key, F.col("cardholder_id")), 256)), 256)
    rows = valid.select("cardholder_id", "timestamp", *SHARED_COLUMNS)
    return rows.join(published_profiles(people, least), "cardholder_id").select(
        person.alias("person"), *PROFILE, F.to_date("timestamp").alias("txn_date"), *SHARED_COLUMNS)
