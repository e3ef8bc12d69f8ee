"""Table jobs: feed typing and quarantine, round trips of every write, dimension loads."""

from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.sources.tables import CARD_TXNS_SCHEMA, TXN_FEED_SCHEMA, read_table
from cardlens.sources.writers import write_by_date

COLS = [f.name for f in CARD_TXNS_SCHEMA.fields]


def _feed_row(**overrides):
    # A made-up feed record for the test, every value as text.
    base = dict(transaction_id=" t-1 ", cardholder_id="CH0000000001", merchant_id="MER00000001",
                timestamp="2025-09-10T10:00:00.123456Z", amount="12.50", currency="USD", card_network="VISA",
                transaction_type="PURCHASE", geography="US", merchant_country="US", cardholder_country="US",
                is_approved="TRUE", decline_reason_code="", decline_reason_description=None, fraud_score="5.5",
                requires_3ds="false", threeds_authenticated="false", payment_solutions_applied="3DS",
                processing_time_ms="10.00", hour_of_day="10", day_of_week="2", day_of_month="10",
                is_weekend="false", is_cross_border="false", is_card_present="true", merchant_initiated="false",
                retry_attempt="0", original_transaction_id="", received_at="2025-09-10 10:00:05")
    base.update(overrides)
    return tuple(base[f.name] for f in TXN_FEED_SCHEMA.fields)


def test_ingest_feed_counts_each_record_once(spark, sf):
    out = jobs.ingest_transaction_feed(spark, sf)
    assert out.count() == out.select("transaction_id").distinct().count()
    assert out.columns == COLS + ["event_date"]
    assert out.where(F.col("amount") <= 0).count() == 0
    assert spark.table("bronze_transactions").distinct().count() == out.count()


def test_cluster_keeps_every_row(spark, sf):
    tx = read_table(spark, sf, "card_txns")
    out = jobs.cluster_transactions(spark, sf, target_rows_per_file=3000)
    assert out.schema == tx.schema
    assert out.exceptAll(tx).count() == 0 and tx.exceptAll(out).count() == 0


def test_filters_on_each_clustering_key_skip_files(spark, sf):
    out = jobs.cluster_transactions(spark, sf, target_rows_per_file=1000)
    for key in ("timestamp", "cardholder_id", "merchant_id"):
        files = out.groupBy(F.input_file_name()).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
        wanted = out.select(key).orderBy(key).collect()[out.count() // 3][0]
        assert len(files) > 8 and sum(f.low <= wanted <= f.high for f in files) <= 0.7 * len(files), key


def test_csv_export_round_trips(spark, sf):
    tx = read_table(spark, sf, "card_txns")
    text = jobs.export_transactions_csv(spark, sf)
    assert text.columns == COLS and text.count() == tx.count()
    typed = text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CARD_TXNS_SCHEMA.fields])
    assert typed.exceptAll(tx).count() == 0 and tx.exceptAll(typed).count() == 0


def test_dimension_loads_are_unique_and_lossless(spark, sf):
    for job, table, key in ((jobs.load_cardholders, "cardholders", "cardholder_id"),
                            (jobs.load_merchants, "merchants", "merchant_id")):
        src = read_table(spark, sf, table)
        out = job(spark, sf)
        assert out.count() == out.select(key).distinct().count()
        assert src.distinct().exceptAll(out).count() == 0 and out.exceptAll(src.distinct()).count() == 0


def test_decline_gold_publishes_three_tables(spark, sf):
    rows = {r.gold_table: r.rows for r in jobs.publish_decline_gold(spark, sf).collect()}
    assert set(rows) == {"gold_reason_distribution", "gold_decline_recommendations", "gold_issuer_performance"}
    assert all(v > 0 for v in rows.values())


def test_rows_are_written_by_date_without_a_sort(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter
    files = "spark.sql.maxConcurrentOutputFileWriters"  # Spark sorts by date only where this is 0
    during, parquet, before = [], DataFrameWriter.parquet, spark.conf.get(files)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: during.append(spark.conf.get(files)) or parquet(self, path))
    rows = spark.range(300).selectExpr("id", "date_add(DATE'2025-01-01', CAST(id % 60 AS INT)) AS event_date")
    for mode in ("errorifexists", "append"):
        write_by_date(rows, str(tmp_path / "rows"), mode)
    assert len(during) == 2 and all(int(n) > 0 for n in during)
    assert spark.conf.get(files) == before
    got = spark.read.parquet(str(tmp_path / "rows"))
    assert got.exceptAll(rows.union(rows)).count() == 0 and got.count() == 600
