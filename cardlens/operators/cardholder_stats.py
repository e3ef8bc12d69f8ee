"""Folding transactions into running cardholder statistics.

Each transaction updates a cardholder's approval rate and average amount by exponential smoothing,
rounded half-up at every step, so the result depends on order and has no closed form. Arithmetic is
in integers (ten-thousandths and cents), which makes the rounding exact.

The stored statistics of a cardholder and the transactions that follow form one sorted list, which is
cut into ranges of about equal size, so a busy history is spread over as many tasks as it needs. A
task that meets the stored statistics folds onwards from them. A task that begins in the middle of a
history does not know the state it continues from, but needs it for its first steps only: each step
brings any two states closer by a tenth, so after ``HEAD`` steps all possible states lie within a
dozen neighbouring numbers, and the task folds every one of these to the end. Its first steps and this
small table give the state after the segment for any state before it. A last pass over one row per
segment links them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.quality import dedupe

# Ship this module's task code with the task itself, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ["historical_approval_rate", "avg_transaction_amount", "historical_decline_count",
              "last_transaction_date"]

#: Steps after which any two states of up to 18 digits are within a dozen of each other.
HEAD = 512
#: No stored rate (ten-thousandths) or amount (cents) is beyond this.
LIMIT = 10 ** 18
#: Rows that a task collects before it passes them on.
ROWS = 10_000

STATE = "cardholder_id string, rate long, cents long, declines long, last long"
EFFECT = "struct<head:array<long>,low:long,ends:array<long>>"
SEGMENT = f"{STATE}, stored boolean, at long, transaction_id string, rate_effect {EFFECT}, cents_effect {EFFECT}"


def smoothed(state: int | None, value: int) -> int | None:
    """A tenth of the value and nine tenths of the state, rounded half-up; without a state there is none."""
    if state is None:
        return None
    x = value + 9 * state
    return (x + 5) // 10 if x >= 0 else -((5 - x) // 10)


class Effect:
    """What a run of steps does to a state that is not known yet."""

    def __init__(self, head: list[int] | None = None, low: int = 0, ends: list[int] | None = None):
        self.head = head or []
        self.low, self.ends = low, ends

    def add(self, value: int) -> None:
        if self.ends is not None:
            self.ends = [smoothed(end, value) for end in self.ends]
            return
        self.head.append(value)
        if len(self.head) == HEAD:
            self.low, high = self.on(-LIMIT), self.on(LIMIT)
            self.ends = list(range(self.low, high + 1))

    def on(self, state: int | None) -> int | None:
        """The state after the steps, from the one before them."""
        for value in self.head:
            state = smoothed(state, value)
        return state if state is None or self.ends is None else self.ends[state - self.low]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _segments(rows: Iterable[dict]) -> Iterator[dict]:
    """Fold a sorted range of statistics and transactions: one row per cardholder."""
    own = None
    for row in rows:
        if row["stored"]:
            if own is not None and own["cardholder_id"] != row["cardholder_id"]:
                yield _closed(own)
            own = row
            continue
        if own is None:  # the range begins in the middle of a history
            own = row | {"declines": 0, "rate_effect": Effect(), "cents_effect": Effect()}
        if own["cardholder_id"] != row["cardholder_id"]:
            continue  # no statistics came before: not in the dimension
        for measure in ("rate", "cents"):
            if own["stored"]:
                own[measure] = smoothed(own[measure], row[measure])
            else:
                own[f"{measure}_effect"].add(row[measure])
        own["declines"] = None if own["declines"] is None else own["declines"] + row["declines"]
        own["last"] = row["at"]
    if own is not None:
        yield _closed(own)


def _closed(segment: dict) -> dict:
    return {name: vars(value) if isinstance(value, Effect) else value for name, value in segment.items()}


def _linked(segments: Iterable[dict]) -> Iterator[dict]:
    """Link the sorted segments of each cardholder, the one with the stored statistics first."""
    own = None
    for row in segments:
        if row["stored"]:
            if own is not None and own["cardholder_id"] != row["cardholder_id"]:
                yield own
            own = row
        elif own is not None and own["cardholder_id"] == row["cardholder_id"]:
            for measure in ("rate", "cents"):
                own[measure] = Effect(**row[f"{measure}_effect"]).on(own[measure])
            own["declines"] = None if own["declines"] is None else own["declines"] + row["declines"]
            own["last"] = row["last"]
    if own is not None:
        yield own


def _folding(fold, ddl: str):
    """``fold`` as a function over Arrow batches with rows of the given schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return lambda batches: _in_batches(fold(_rows(batches)), schema)


def update_cardholder_stats(cardholders: DataFrame, tx: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cardholder statistics after folding in ``tx`` (valid, de-duplicated transactions).

    Returns one row per cardholder: the folded values, or the stored ones when the cardholder had no
    transactions. Transactions of unknown cardholders are left out. A missing rate, amount or count
    stays missing. ``partitions`` fixes the number of ranges; by default Spark sizes them.
    """
    stored = dedupe(cardholders.select("cardholder_id", *STATISTICS)).select(
        "cardholder_id", F.lit(True).alias("stored"), F.lit(None).cast("long").alias("at"),
        F.lit(None).cast("string").alias("transaction_id"),
        (F.col("historical_approval_rate") * 10000).cast("long").alias("rate"),
        (F.col("avg_transaction_amount") * 100).cast("long").alias("cents"),
        F.col("historical_decline_count").cast("long").alias("declines"),
        F.unix_micros("last_transaction_date").alias("last"))
    approved = F.coalesce(F.col("is_approved"), F.lit(False)).cast("long")
    steps = tx.select(
        "cardholder_id", F.lit(False).alias("stored"), F.unix_micros("timestamp").alias("at"), "transaction_id",
        (approved * 10000).alias("rate"), (F.col("amount") * 100).cast("long").alias("cents"),
        (1 - approved).alias("declines"), F.lit(None).cast("long").alias("last"))
    order = ["cardholder_id", F.desc("stored"), "at", "transaction_id"]
    ranges = [partitions] if partitions else []
    segments = (stored.unionByName(steps).repartitionByRange(*ranges, *order).sortWithinPartitions(*order)
                .mapInArrow(_folding(_segments, SEGMENT), SEGMENT))
    folded = (segments.repartition("cardholder_id").sortWithinPartitions(*order)
              .mapInArrow(_folding(_linked, STATE), STATE))
    return folded.select(
        "cardholder_id",
        (F.col("rate").cast("decimal(10,0)") / 10000).cast("decimal(5,4)").alias("historical_approval_rate"),
        (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("avg_transaction_amount"),
        F.col("declines").cast("int").alias("historical_decline_count"),
        F.timestamp_micros("last").alias("last_transaction_date"))


def merge_into_dimension(cardholders: DataFrame, updated: DataFrame) -> DataFrame:
    """The cardholder dimension with the folded statistics in place of the stored ones.

    Cardholders without folded statistics keep theirs.
    """
    found = updated.select("cardholder_id", F.struct(*STATISTICS).alias("folded"))
    merged = dedupe(cardholders).join(found, "cardholder_id", "left")
    return merged.select(*[F.when(F.col("folded").isNotNull(), F.col(f"folded.{c}")).otherwise(F.col(c)).alias(c)
                           if c in STATISTICS else F.col(c) for c in cardholders.columns])
