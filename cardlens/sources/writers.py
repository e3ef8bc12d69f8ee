"""Table writers: dimension replacement, gold publishing, clustering and export.

Parquet has no transactions, so writers never overwrite a path they read
from: rewrites go to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.quality import ConstraintViolation, dedupe, violations


#: Rows whose keys are sampled to find range bounds.
BOUNDARY_ROWS = 20_000
BROKEN = "bronze rules broken"
#: Dates for which a task keeps a file open at the same time; rows of further dates are sorted first.
OPEN_FILES = 40
#: Largest part of a joined table that a task keeps as a hash table; for larger ones both sides are sorted.
HASHED_PART = "128m"


class DuplicateKeyError(Exception):
    """Raised when a dimension would be published with a repeated key."""


def assert_unique_key(df: DataFrame, key: str) -> None:
    """Fail when any key value occurs twice (one aggregate; only offending keys reach the driver)."""
    dupes = df.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if dupes:
        raise DuplicateKeyError(f"{key} repeats: {[r[key] for r in dupes]}")


def overwrite_dimension(df: DataFrame, key: str, path: str, table: str | None = None) -> DataFrame:
    """Replace a dimension's data and schema with one row per key, after a uniqueness check."""
    one = dedupe(df)
    assert_unique_key(one, key)
    writer = one.write.mode("overwrite").option("overwriteSchema", "true").format("parquet")
    writer.save(path)
    spark = df.sparkSession
    if table:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def publish_gold(df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Overwrite a named result table; small results are written as one file."""
    df.coalesce(1).write.mode("overwrite").format("parquet").save(path)
    spark = df.sparkSession
    if table:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def write_by_date(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows into one folder per ``event_date``, each date in as few files as its size allows.

    A task keeps a file open for each of its dates, and joins to dimensions hash the dimension. Spark would
    otherwise sort the rows by date and by key, and wide rows outgrow the memory for that and are spilled.
    """
    conf = rows.sparkSession.conf
    settings = {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES,
                "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": HASHED_PART}
    before = {name: conf.get(name) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        rows.hint("rebalance", "event_date").write.mode(mode).partitionBy("event_date").parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)


def write_checked(tx: DataFrame, path: str, mode: str = "split") -> tuple[DataFrame, DataFrame]:
    """Check the bronze rules while writing transactions, in one pass: (accepted, quarantined).

    In mode "split", rows that break a rule go to a quarantine with the names of the rules. In mode
    "fail", such a row ends the write with ``ConstraintViolation``; Spark publishes a write's files only
    when all of it succeeded, so no part of it is left.
    """
    checked = tx.withColumn("violations", violations()).withColumn("event_date", F.to_date("timestamp"))
    bad = F.size("violations") > 0
    if mode == "fail":
        bad = F.when(bad, F.raise_error(F.concat(F.lit(f"{BROKEN}: "), F.array_join("violations", ", "))).cast("boolean")
                     ).otherwise(False)
    elif mode != "split":
        raise ValueError(f"unknown mode {mode}")
    try:
        (checked.withColumn("quarantined", bad).write.mode("errorifexists").partitionBy("quarantined", "event_date").parquet(path))
    except Exception as error:
        if BROKEN in str(error):
            raise ConstraintViolation("transactions break bronze constraints; nothing was written") from error
        raise
    schema = checked.withColumn("quarantined", F.lit(True)).schema
    written = tx.sparkSession.read.schema(schema).parquet(path)
    accepted = written.where(~F.col("quarantined")).drop("quarantined", "violations")
    return accepted, written.where("quarantined").drop("quarantined")


def _interleaved(df: DataFrame, keys: list[str], bits: int, total: int) -> Column:
    """Place of a row on a Z-order curve over 2 ** ``bits`` ranges of every key.

    Range bounds come from a sample of about ``BOUNDARY_ROWS`` rows; they shape files, not results.
    """
    sample = df.select(*keys).sample(min(1.0, BOUNDARY_ROWS / max(total, 1)), seed=7).collect()
    ranges = []
    for k in keys:
        values = sorted(r[k] for r in sample if r[k] is not None)
        bounds = sorted({values[len(values) * i >> bits] for i in range(1, 1 << bits)}) if values else []
        ranges.append(sum((F.when(F.col(k) >= F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0)))
    curve = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for r in ranges:
            curve = curve * 2 + F.shiftright(r, bit).bitwiseAND(1)
    return curve


def cluster_table(df: DataFrame, keys: list[str], path: str, target_rows_per_file: int = 1_000_000,
                  partitions: int | None = None) -> None:
    """Rewrite rows to a new path so that rows close in ``keys`` share files.

    With several keys, rows follow a Z-order curve, so every file covers a narrow range of each of
    them and Parquet min/max statistics let a filter on any one key skip files. Range partitioning
    on the curve and then the keys splits a hot value across files. Rows are rewritten unchanged.
    """
    total = df.count()
    if partitions is None:
        partitions = max(1, -(-total // target_rows_per_file))
    order = [F.col(k) for k in keys]
    if len(keys) > 1 and partitions > 1:
        bits = -(-(partitions - 1).bit_length() // len(keys)) + 1
        df = df.withColumn("__curve", _interleaved(df, keys, bits, total))
        order = [F.col("__curve"), *order]
    (df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).drop("__curve")
     .write.mode("errorifexists").format("parquet").save(path))


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with a header; timestamps in UTC with microseconds, NULL as empty."""
    (df.write.mode("errorifexists").option("header", True)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("nullValue", "")
     .option("emptyValue", '""').option("quoteAll", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files back as text columns, as an outside consumer would."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
