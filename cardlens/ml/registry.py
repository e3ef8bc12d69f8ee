"""Saved models: every training run adds a version, and scoring jobs use the latest one.

A table of versions lies beside the models of each source. A version is listed once its model is
written completely, so a reader never meets half a model, and earlier versions stay as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from cardlens.session import source_workspace

VERSIONS = ("model string, path string, primary_metric string, metric_value double, "
            "importances array<struct<feature: string, importance: double>>")


def _base(spark: SparkSession, source: str) -> str:
    return source_workspace(spark, "models", source)


def latest_versions(spark: SparkSession, source: str) -> DataFrame:
    """The latest version of every model saved for this source; no rows if there is none."""
    schema = f"{VERSIONS}, saved_at timestamp"
    try:
        versions = spark.read.schema(schema).parquet(f"{_base(spark, source)}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        versions = spark.createDataFrame([], schema)
    newest = Window.partitionBy("model").orderBy(F.desc("saved_at"), "path")
    return versions.withColumn("_age", F.row_number().over(newest)).where("_age = 1").drop("_age")


def importance_report(versions: DataFrame) -> DataFrame:
    """One row per (model, feature): normalised importance, rank and the model's test metric."""
    ranked = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    return (versions.select("model", F.inline("importances"), "primary_metric", "metric_value")
            .select("model", "feature", "importance", F.row_number().over(ranked).alias("rank"),
                    "primary_metric", "metric_value"))
