"""Histories, returns, incidents, erasure and sharing on small made-up rows and on the tables."""

import os
from datetime import datetime, timedelta
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.functions.binomial import at_most
from cardlens.operators.history import on_axis, with_earlier
from cardlens.plans import privacy
from cardlens.plans.behaviour_sql import SHARED_TRANSACTIONS
from cardlens.plans.incidents import issuer_anomalies
from cardlens.sources.tables import read_path, table_path
from tests.oracle import compare, duck


def test_probability_of_few_successes_is_exact():
    cases = [(k, n, r) for n in (1, 2, 7, 40, 300) for k in {0, n // 3, n // 2, n - 1, n} for r in (0.01, 0.5, 0.87, 0.999)]
    k, n, r = (np.array(c) for c in zip(*cases))
    for found, (a, b, rate) in zip(at_most(k, n, r), cases):
        p = Fraction(rate)
        exact = float(sum(comb(b, i) * p**i * (1 - p) ** (b - i) for i in range(a + 1)))
        assert found == pytest.approx(exact, rel=1e-10)


def test_probability_holds_for_millions_of_trials():
    n = np.array([10_000_000])
    # One standard deviation below the mean, with the usual correction for whole numbers.
    assert at_most(np.array([8_999_051]), n, np.array([0.9]))[0] == pytest.approx(0.1587, abs=1e-3)
    assert at_most(np.array([8_900_000]), n, np.array([0.9]))[0] < 1e-300


def test_earlier_rows_are_strictly_earlier_across_minutes(spark):
    at = [0, 5, 5, 59_999_999, 60_000_000, 60_000_000, 600_000_000]
    rows = on_axis(spark.createDataFrame([("a", t, 1) for t in at] + [("b", 5, 9)], "k string, t long, v int"), F.col("t"))
    found = with_earlier(rows, ["k"], n=(F.sum, F.lit(1)), total=(F.sum, F.col("v")), last=(F.max, F.col("t"))).collect()
    assert sorted((r.t, r.n, r.total, r.last) for r in found if r.k == "a") == sorted(
        (t, sum(u < t for u in at), sum(u < t for u in at), max((u for u in at if u < t), default=None)) for t in at)
    assert [(r.n, r.total, r.last) for r in found if r.k == "b"] == [(0, 0, None)]


def test_an_incident_lasts_until_an_hour_without_trouble_or_transactions(spark):
    start = datetime(2025, 1, 1)
    # Hours of 40 payments: quiet ones approve all, bad ones none; hour 12 has no payments.
    bad = {8, 9, 11, 13}
    rows = [(f"{h}-{i}", start + timedelta(hours=h, minutes=i), h not in bad, "DE", " visa ")
            for h in range(15) if h != 12 for i in range(40)]
    found = issuer_anomalies(spark.createDataFrame(
        rows, "transaction_id string, timestamp timestamp, is_approved boolean, cardholder_country string, card_network string"))
    starts = {r.hour: r.incident_start for r in found.collect()}
    hour = lambda h: start + timedelta(hours=h)
    assert {h: s for h, s in starts.items() if s} == {hour(8): hour(8), hour(9): hour(8), hour(11): hour(11), hour(13): hour(13)}
    assert {r.card_network for r in found.collect()} == {"VISA"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_erasure_keeps_all_other_rows_and_a_second_run_finds_nothing(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    counts = {r.table_name: r.n for r in jobs.erase_cardholders(spark, folder).groupBy("table_name").agg(
        F.sum("erased_rows").alias("n")).collect()}
    silver = spark.table("silver_without_erased")
    base = silver.inputFiles()[0].split("/silver/")[0]
    ids = spark.read.parquet(f"{base}/requests")
    for table in privacy.CARDHOLDER_TABLES:
        before, after = (read_path(spark, table_path(root, table)) for root in (folder, base))
        assert before.schema == after.schema
        assert after.exceptAll(before).isEmpty()
        assert before.count() == after.count() + counts.get(table, 0)
        assert privacy.erased_rows(after, table, ids).isEmpty()
    assert not silver.isEmpty() and silver.join(ids, "cardholder_id", "left_semi").isEmpty()


def test_erasure_of_named_cardholders(spark, sf):
    wanted = [r[0] for r in read_path(spark, table_path(sf, "card_txns")).select("cardholder_id").where(
        "cardholder_id IS NOT NULL").distinct().orderBy("cardholder_id").limit(2).collect()]
    found = jobs.erase_cardholders(spark, sf, wanted)
    assert {r.cardholder_id for r in found.collect()} == set(wanted)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shared_transactions_match_sql_and_hide_rare_profiles(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    shared = jobs.anonymize_transactions(spark, folder)
    compare(shared.drop("person"), duck(folder), SHARED_TRANSACTIONS)
    sharing = shared.groupBy(*privacy.PROFILE).agg(F.countDistinct("person").alias("people"))
    assert sharing.where("people < 10").isEmpty()


def test_pseudonyms_depend_on_the_secret_alone(spark, sf):
    people = lambda secret: {r[0] for r in jobs.anonymize_transactions(spark, sf, secret=secret).select("person").collect()}
    first = people("one")
    assert first == people("one") and not first & people("two") and not people(None) & people(None)


def test_the_secret_is_in_no_plan(spark, sf):
    tx, ch = jobs.tables(spark, sf, "card_txns", "cardholders")
    shared = privacy.anonymize_transactions(tx, ch, secret="do-not-print")
    assert "do-not-print" not in shared._jdf.queryExecution().toString()
