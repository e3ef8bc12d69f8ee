"""Bronze constraints, validity and de-duplication of delivered rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.timewindow import filter_window
from cardlens.sources.tables import REQUIRED_TRANSACTION_COLUMNS


def violations(required=REQUIRED_TRANSACTION_COLUMNS) -> Column:
    """Sorted array of the names of the bronze rules a transaction row breaks."""
    rules = [
        F.when(~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("amount_positive")),
        F.when(~F.coalesce(F.col("fraud_score").between(0, 100), F.lit(False)),
               F.lit("fraud_score_range")),
    ]
    rules += [F.when(F.col(c).isNull(), F.lit(f"{c}_not_null")) for c in required]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))


def is_valid() -> Column:
    """A row every report may use: positive amount, fraud score in [0,100], known cardholder.

    The remaining not-NULL rules hold for every landed row, so they are not
    re-checked here; ``violations`` checks them all when rows are written.
    """
    return (F.coalesce(F.col("amount") > 0, F.lit(False))
            & F.coalesce(F.col("fraud_score").between(0, 100), F.lit(False))
            & F.col("cardholder_id").isNotNull())


def dedupe(df: DataFrame) -> DataFrame:
    """One row of each set of copies, for tables whose rows equal in the key are identical.

    A whole-row ``distinct``: copies delivered together collapse before the
    exchange, and a report's later filters still reach the scan through it.
    Callers prune the columns first.
    """
    return df.distinct()


def valid_transactions(tx: DataFrame, start: datetime | None = None, end: datetime | None = None,
                       columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Valid transactions, one per transaction_id, optionally limited to an event-time window.

    The window and validity filters run before the de-duplicating shuffle, so
    only rows a report can use are exchanged, and both filters reach the scan.
    ``columns`` prunes the exchange to what the caller needs, and ``where``
    adds a row filter (copies are identical, so any row filter commutes with
    the de-duplication and is applied first).
    """
    df = filter_window(tx, start, end).where(is_valid())
    if where is not None:
        df = df.where(where)
    if columns is not None:
        keep = ["transaction_id"] + [c for c in columns if c != "transaction_id"]
        df = df.select(*keep)
    return dedupe(df)


def constraint_violations(tx: DataFrame) -> DataFrame:
    """Rows that break at least one bronze rule, with the names of the rules broken."""
    return (tx.select("transaction_id", violations().alias("violations"))
            .where(F.size("violations") > 0)
            .distinct())


class ConstraintViolation(Exception):
    """Raised when a write in fail mode meets rows that break a rule."""
