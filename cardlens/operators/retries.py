"""Retry chains: linking a retry to the attempt it retried.

A retry names its immediate parent in ``original_transaction_id``. Linking is
one equi-join on that id. Only the transactions that some retry names are
de-duplicated and joined, so a report on a week of retries does not
de-duplicate the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import rules

PARENT_COLUMNS = ("timestamp", "decline_reason_code", "decline_reason_description",
                  "hour_of_day", "day_of_week", "day_of_month", "is_weekend")


def is_retry() -> Column:
    return F.col("retry_attempt") > 0


def retried(tx: DataFrame, retries: DataFrame) -> DataFrame:
    """The delivered transactions that one of the retries names as its parent."""
    named = retries.select(F.col("original_transaction_id").alias("transaction_id"))
    return tx.join(named, "transaction_id", "left_semi")


def link_to_parent(retries: DataFrame, parents: DataFrame) -> DataFrame:
    """Inner join of retries to their parent; adds ``parent_*`` columns. Orphans drop out."""
    p = parents.select(F.col("transaction_id").alias("original_transaction_id"),
                       *[F.col(c).alias(f"parent_{c}") for c in PARENT_COLUMNS if c in parents.columns])
    return retries.join(p, "original_transaction_id", "inner")


def seconds_since_parent(df: DataFrame) -> Column:
    return rules.epoch_seconds(F.col("timestamp")) - rules.epoch_seconds(F.col("parent_timestamp"))


def hours_between(df: DataFrame) -> Column:
    """Whole seconds from parent to retry / 3600, rounded half-up to one place."""
    return rules.half_up_ratio(seconds_since_parent(df), F.lit(3600), 1)


def link_retries(retries: DataFrame, parents: DataFrame) -> DataFrame:
    """Each retry with its parent's id, reason, calendar and the hours between them."""
    linked = link_to_parent(retries, parents)
    return linked.select(
        "transaction_id", "original_transaction_id", "retry_attempt", "is_approved", "amount",
        hours_between(linked).alias("hours_between"),
        F.col("parent_decline_reason_code"), F.col("parent_decline_reason_description"),
        F.col("parent_hour_of_day"), F.col("parent_day_of_week"), F.col("parent_day_of_month"),
        F.col("parent_is_weekend"))
