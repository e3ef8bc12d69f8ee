"""Streams: restart without repeats or gaps, and windowed gold equal to the batch computation."""

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.operators.quality import valid_transactions
from cardlens.plans.silver import decorate
from cardlens.sources.tables import read_table


def _batch_windows(silver, by, where=None):
    df = silver if where is None else silver.where(where)
    limit = df.agg(F.max("timestamp")).first()[0]
    return (df.groupBy(F.window("timestamp", "5 minutes").alias("w"), *by)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("w.end") <= F.lit(limit) - F.expr("INTERVAL 10 MINUTES"))
            .select(F.col("w.start").alias("window_start"), *by, "n"))


def test_solution_and_decline_windows_equal_batch(spark, sf):
    tx, ch, m = (read_table(spark, sf, n) for n in ("card_txns", "cardholders", "merchants"))
    silver = decorate(valid_transactions(tx), ch, m, ("recommended_solutions", "composite_risk_score"))
    sol = jobs.stream_approval_by_solution(spark, sf).select("window_start", "solution",
                                                             F.col("total_transactions").alias("n"))
    want = _batch_windows(silver.withColumn("solution", F.explode("recommended_solutions")), ["solution"])
    assert sol.exceptAll(want).count() == 0 and want.exceptAll(sol).count() == 0
    dec = jobs.stream_decline_analysis(spark, sf)
    keys = ["decline_reason_code", "decline_reason_description", "geography"]
    got = dec.select("window_start", *keys, F.col("decline_count").alias("n"))
    want = _batch_windows(silver, keys, ~F.col("is_approved"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Sets of recommendation arrays are distinct and sorted.
    for row in dec.select("recommendation_sets").collect():
        seq = [tuple(x) for x in row[0]]
        assert seq == sorted(set(seq))


def test_stream_silver_equals_batch_silver(spark, sf):
    streamed = jobs.stream_silver(spark, sf).drop("processing_timestamp")
    batch = jobs.build_silver(spark, sf).drop("processing_timestamp")
    cols = sorted(batch.columns)
    assert sorted(streamed.columns) == cols
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0


def test_stream_silver_keeps_rows_of_files_out_of_order(spark, sf):
    source = tempfile.mkdtemp(prefix="stream-shuffled-")
    for name in ("cardholders", "merchants"):
        os.symlink(os.path.join(sf, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    tx = read_table(spark, sf, "card_txns")
    tx.repartition(40, F.xxhash64("transaction_id")).write.parquet(os.path.join(source, "card_txns.parquet"))
    want = valid_transactions(tx).select("transaction_id")
    for _ in range(2):  # the second call resumes and adds nothing
        got = jobs.stream_silver(spark, source).select("transaction_id")
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_later_runs_go_on_from_where_streams_stopped(spark, sf):
    source = tempfile.mkdtemp(prefix="stream-lasting-")
    for name in ("cardholders", "merchants"):
        os.symlink(os.path.join(sf, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    tx, feed = read_table(spark, sf, "card_txns"), read_table(spark, sf, "txn_feed")
    cut = F.lit(datetime(2025, 10, 3, tzinfo=timezone.utc))
    seen = None
    for early in (True, False):
        late = F.col("ingested_at") >= cut
        tx.where(~late if early else late).write.mode("append").parquet(os.path.join(source, "card_txns.parquet"))
        half = F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == int(early)
        feed.where(half).write.mode("append").parquet(os.path.join(source, "txn_feed.parquet"))
        gold = jobs.stream_approval_by_geography(spark, source).collect()
        assert len({(r.window_start, r.geography) for r in gold}) == len(gold)
        assert seen is None or (set(seen) < set(gold))  # nothing published changed, and windows were added
        seen = gold
        live = {(r.window_start, r.geography): r.transaction_count for r in jobs.stream_live_approval(spark, source).collect()}
    want = (valid_transactions(tx).groupBy(F.window("timestamp", "1 minute").start.alias("w"), "geography").count().collect())
    assert live == {(r.w, r.geography): r["count"] for r in want}
    arrived = jobs.stream_new_transactions(spark, source)
    assert arrived.count() == tx.where(F.col("ingested_at") > F.lit(datetime(2025, 10, 1, tzinfo=timezone.utc))).count()
    again = jobs.stream_new_transactions(spark, source)
    assert again.count() == arrived.count()
    bronze = jobs.ingest_transaction_feed(spark, source)
    whole = jobs.ingest_transaction_feed(spark, sf)
    assert bronze.exceptAll(whole).count() == 0 and whole.exceptAll(bronze).count() == 0
    landed = spark.table("bronze_transactions").count()
    jobs.ingest_transaction_feed(spark, sf)
    assert spark.table("bronze_transactions").count() == landed  # the same source lands once
