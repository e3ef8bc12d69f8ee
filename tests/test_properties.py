"""Properties: exact rounding against Python decimals, and results that ignore partitioning."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.functions import rules


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=30),
       st.integers(0, 4))
def test_half_up_ratio_matches_decimal(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(rules.half_up_ratio(F.col("n"), F.col("d"), places).alias("v")).collect()]
    q = Decimal(1).scaleb(-places)
    want = []
    for n, d in pairs:
        v = (Decimal(abs(n)) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP)
        want.append(float(-v if n < 0 else v))
    assert got == want


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_reports_ignore_partitioning(spark, sf):
    names = ["approval_by_geography", "decline_reason_share", "retry_by_reason", "velocity_features",
             "update_cardholder_stats"]
    before = {n: _rows(getattr(jobs, n)(spark, sf)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: _rows(getattr(jobs, n)(spark, sf)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_shares_sum_to_one_and_probabilities_in_range(spark, sf):
    mix = jobs.reason_mix_by_geography(spark, sf).groupBy("geography").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in mix.collect())
    p = jobs.approval_probability(spark, sf).where(
        (F.col("predicted_approval_probability") < 0) | (F.col("predicted_approval_probability") > 1))
    assert p.count() == 0
    fraud_retried = jobs.retry_decision(spark, sf).join(
        jobs.classify_declines(spark, sf).where(F.col("cause_group") == "FRAUD_RELATED"), "transaction_id")
    assert fraud_retried.where(F.col("should_retry")).count() == 0


def test_approximate_reach_within_allowed_error(spark, data_dir):
    import os

    from cardlens.plans.declines_sql import DECLINE_REACH_EXACT
    from tests.oracle import duck
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        exact = {r[0]: r for r in duck(root).execute(DECLINE_REACH_EXACT).fetchall()}
        for row in jobs.decline_reach_approx(spark, root).collect():
            _, n, ch, m = exact[row.geography]
            assert row.decline_count == n
            for got, want in ((row.approx_cardholders, ch), (row.approx_merchants, m)):
                assert got <= row.decline_count
                assert abs(got - want) <= (1 if want < 20 else 0.05 * want)


def test_jobs_pin_the_session_zone(spark, sf):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = jobs.decline_daily_trend(spark, sf).collect()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == jobs.decline_daily_trend(spark, sf).collect()


def test_retry_candidate_and_link_laws(spark, sf):
    cands = jobs.expand_retry_candidates(spark, sf)
    per = cands.groupBy("original_transaction_id").count()
    assert per.where(F.col("count") != 6).count() == 0
    assert per.count() == jobs.classify_declines(spark, sf).count()
    links = jobs.link_retries(spark, sf)
    assert links.count() == links.select("transaction_id").distinct().count()
    assert links.where(F.col("retry_attempt") < 1).count() == 0
