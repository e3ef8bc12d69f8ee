"""Intermediate results in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlens.session import workspace


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as a table of its own under the checkpoint folder and read it back.

    Later steps start from the files, so that a lost executor repeats none of the work before them.
    """
    spark = frame.sparkSession
    path = f"{workspace(spark, name)}/data"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
