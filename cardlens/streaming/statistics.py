"""Cardholder statistics that go on from run to run.

Every batch of new transactions is folded into the statistics of the cardholders it touches. Where all of
a cardholder's new transactions are later than the last one folded, the stored state is simply carried on.
Smoothing depends on order, so a late transaction triggers a replay: that cardholder's whole history is
folded again from the statistics the dimension started with.

Two tables keep what this needs: ``folded``, the transactions taken in so far, and ``statistics``, the
figures of the cardholders that each batch changed. Rows carry the number of their batch, and statistics
build on those of earlier batches only. A batch that is repeated after a failure therefore adds just the
transactions that are still missing, and comes to the same figures.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.operators.cardholder_stats import STATISTICS, update_cardholder_stats
from cardlens.operators.quality import is_valid
from cardlens.sources.writers import write_by_date
from cardlens.streaming.flows import SILVER_TRIGGER, latest_changes

FOLDED = ("transaction_id string, cardholder_id string, timestamp timestamp, is_approved boolean, "
          "amount decimal(18,2), event_date date, version long")
CHANGED = ("cardholder_id string, historical_approval_rate decimal(5,4), avg_transaction_amount decimal(18,2), "
           "historical_decline_count int, last_transaction_date timestamp, version long")


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by earlier batches; empty before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current(spark: SparkSession, base: str, before: int | None = None) -> DataFrame:
    """The latest statistics of every cardholder that had a transaction, at most as of a batch."""
    changed = _written(spark, f"{base}/statistics", CHANGED)
    if before is not None:
        changed = changed.where(F.col("version") < before)
    return latest_changes(changed, ["cardholder_id"])


def _to_fold(cardholders: DataFrame, known: DataFrame, folded: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """What a batch has to fold: the statistics to start from, and the transactions."""
    new = folded.where(F.col("version") == version)
    touched = (new.groupBy("cardholder_id").agg(F.min("timestamp").alias("first_new"))
               .join(known.select("cardholder_id", "last_transaction_date"), "cardholder_id", "left")
               .select("cardholder_id", F.coalesce(F.col("last_transaction_date") < F.col("first_new"), F.lit(False))
                       .alias("goes_on")))
    on, again = touched.where("goes_on"), touched.where(~F.col("goes_on"))
    columns = ["cardholder_id", *STATISTICS]
    start = (known.join(on, "cardholder_id", "left_semi").select(columns)
             .unionByName(cardholders.join(again, "cardholder_id", "left_semi").select(columns)))
    rows = (new.join(on, "cardholder_id", "left_semi")
            .unionByName(folded.where(F.col("version") <= version).join(again, "cardholder_id", "left_semi")))
    return start, rows


def fold_arrivals(stream: DataFrame, cardholders: DataFrame, base: str, available_now: bool = False
                  ) -> StreamingQuery:
    """Keep the statistics under ``base`` up to date with a stream of delivered transactions.

    Copies and invalid rows are left out. Transactions of a cardholder who is not in the dimension yet are
    kept, and count from the first transaction after the cardholder was added.
    """
    def fold(batch: DataFrame, version: int) -> None:
        spark = batch.sparkSession
        rows = (batch.where(is_valid()).select("transaction_id", "cardholder_id", "timestamp", "is_approved", "amount")
                .distinct().withColumn("event_date", F.to_date("timestamp")))
        dates = [r[0] for r in rows.select("event_date").distinct().collect()]
        known = _written(spark, f"{base}/folded", FOLDED).where(F.col("event_date").isin(dates))
        write_by_date(rows.join(known, ["transaction_id", "event_date"], "left_anti"), f"{base}/folded/version={version}", "append")
        folded = _written(spark, f"{base}/folded", FOLDED)
        start, steps = _to_fold(cardholders, current(spark, base, version), folded, version)
        update_cardholder_stats(start, steps).write.mode("append").parquet(f"{base}/statistics/version={version}")

    writer = stream.writeStream.option("checkpointLocation", f"{base}/_checkpoints/statistics").foreachBatch(fold)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=SILVER_TRIGGER)
    return writer.start()
