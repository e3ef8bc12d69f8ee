"""Reporting instants and look-back windows.

Transforms never read the clock: the reporting instant ``as_of`` is a
parameter, and look-back bounds are literals, so Catalyst folds them and the
Parquet scan receives them as pushed filters.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.codes import DEFAULT_AS_OF


def to_instant(value: datetime | str | None) -> datetime:
    """A timezone-aware UTC datetime from a datetime, ISO text or None (the default)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def rolling_bounds(as_of=None, days: float = 0, hours: float = 0) -> tuple[datetime, datetime]:
    """[as_of − span, as_of]: a rolling look-back ending at the reporting instant."""
    end = to_instant(as_of)
    return end - timedelta(days=days, hours=hours), end


def midnight_bounds(as_of=None, days_back: int = 0) -> tuple[datetime, datetime]:
    """From 00:00 UTC on the date ``days_back`` days before as_of's date, up to as_of."""
    end = to_instant(as_of)
    start = datetime(end.year, end.month, end.day, tzinfo=timezone.utc) - timedelta(days=days_back)
    return start, end


def in_window(ts: Column, start: datetime | None, end: datetime | None,
              include_start: bool = True) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((ts >= F.lit(start)) if include_start else (ts > F.lit(start)))
    if end is not None:
        cond = cond & (ts <= F.lit(end))
    return cond


def filter_window(df: DataFrame, start: datetime | None, end: datetime | None,
                  column: str = "timestamp") -> DataFrame:
    """Keep rows whose event time lies in [start, end] (open ends when None).

    On tables partitioned by ``event_date`` (the UTC date of the event time)
    the same bounds are also applied to the partition column, so whole days
    outside the window are pruned before any file is opened.
    """
    if start is None and end is None:
        return df
    cond = in_window(F.col(column), start, end)
    if column == "timestamp" and "event_date" in df.columns:
        if start is not None:
            cond = cond & (F.col("event_date") >= F.lit(start.astimezone(timezone.utc).date()))
        if end is not None:
            cond = cond & (F.col("event_date") <= F.lit(end.astimezone(timezone.utc).date()))
    return df.where(cond)


def slice_condition(start_date=None, end_date=None, geographies=None) -> Column | None:
    """Rows of a date range (UTC dates, inclusive) and a set of geographies; None if nothing is restricted.

    Dates become instants, so that the condition reaches the scan.
    """
    parts = []
    if start_date is not None:
        parts.append(F.col("timestamp") >= F.lit(datetime.combine(start_date, time(), timezone.utc)))
    if end_date is not None:
        parts.append(F.col("timestamp") < F.lit(datetime.combine(end_date + timedelta(days=1), time(), timezone.utc)))
    if geographies:
        parts.append(F.col("geography").isin(*geographies))
    return reduce(lambda a, b: a & b, parts) if parts else None


def filter_slice(df: DataFrame, start_date=None, end_date=None, geographies=None) -> DataFrame:
    """Restrict a report's input to a date range (UTC dates, inclusive) and a set of geographies."""
    cond = slice_condition(start_date, end_date, geographies)
    if cond is None:
        return df
    if "event_date" in df.columns:
        if start_date is not None:
            cond = cond & (F.col("event_date") >= F.lit(start_date))
        if end_date is not None:
            cond = cond & (F.col("event_date") <= F.lit(end_date))
    return df.where(cond)
