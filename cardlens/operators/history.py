"""What was known before each row: running totals per key that no single task has to hold.

A key's history is cut into minutes. One window runs over the totals of its minutes, another over the
rows within one minute; the two are added. A merchant with a third of all payments then costs one task
at most 525,600 small rows a year, and its payments spread over as many tasks as they have minutes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000


def on_axis(rows: DataFrame, at: Column) -> DataFrame:
    """Place rows on a time axis: ``at`` in microseconds and the ``minute`` it lies in."""
    return rows.withColumn("at", at).withColumn("minute", F.expr(f"at div {MINUTE_MICROS}"))


def with_earlier(rows: DataFrame, keys: list[str], **measures: tuple[Callable[..., Column], Column]) -> DataFrame:
    """Add aggregates over the rows of the same keys with a strictly smaller ``at``.

    A measure is ``F.sum`` or ``F.max`` and the column it takes. Without earlier rows a sum is 0 and a
    maximum NULL. Rows come from ``on_axis``; their keys are not NULL.
    """
    own = {name: column.alias(f"own_{name}") for name, (_, column) in measures.items()}
    rows = rows.select("*", *own.values())
    minutes = rows.groupBy(*keys, "minute").agg(*[how(f"own_{n}").alias(n) for n, (how, _) in measures.items()])
    before = Window.partitionBy(*keys).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select(*keys, "minute", *[how(n).over(before).alias(f"carried_{n}") for n, (how, _) in measures.items()])
    within = Window.partitionBy(*keys, "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def both(name: str, how: Callable[..., Column]) -> Column:
        parts = F.col(f"carried_{name}"), how(f"own_{name}").over(within)
        return F.greatest(*parts) if how is F.max else sum((F.coalesce(p, F.lit(0)) for p in parts), F.lit(0))

    return (rows.join(carried, [*keys, "minute"])
            .withColumns({n: both(n, how) for n, (how, _) in measures.items()})
            .drop(*[f"{kind}_{n}" for n in measures for kind in ("own", "carried")]))
