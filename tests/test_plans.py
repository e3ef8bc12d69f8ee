"""Plan-shape checks: filters reach the scan, scans read only needed columns, rules stay in the JVM."""

import contextlib
import io

from cardlens import jobs
from cardlens.operators.quality import valid_transactions
from cardlens.plans.silver import build_silver
from cardlens.sources.tables import read_table


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lookback_filter_and_pruning_reach_the_scan(spark, sf):
    plan = _plan(jobs.approval_by_geography(spark, sf))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<transaction_id")]
    assert schemas
    for unused in ("payment_solutions_applied", "decline_reason_description", "original_transaction_id"):
        assert all(unused not in line for line in schemas)


def test_silver_rules_run_without_python(spark, sf):
    tx, ch, m = (read_table(spark, sf, n) for n in ("card_txns", "cardholders", "merchants"))
    plan = _plan(build_silver(valid_transactions(tx), ch, m))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SortAggregate" not in plan


def test_dimension_broadcast_follows_the_size_threshold(spark, sf):
    assert "BroadcastHashJoin" in _plan(jobs.approval_by_geography(spark, sf))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.approval_by_geography(spark, sf)
        plan = _plan(df)
        rows = sorted(map(tuple, df.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        if old_aqe is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old_aqe)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    assert rows == sorted(map(tuple, jobs.approval_by_geography(spark, sf).collect()))


def test_decline_filter_reaches_the_scan_of_retry_reports(spark, sf):
    for job in (jobs.retry_queue, jobs.blocked_retries):
        pushed = [line for line in _plan(job(spark, sf)).splitlines()
                  if line.startswith("PushedFilters") and "timestamp" in line]
        assert pushed and all("is_approved" in line for line in pushed)


def test_only_named_parents_are_deduplicated(spark, sf):
    jobs.tables(spark, sf)
    plan = jobs.linked(spark, sf, *jobs.week())._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_payments_follow_chains_and_branches_but_not_circles(spark):
    from cardlens.plans import monitoring
    # Links made up for the test: a chain of five, a branch, an unknown parent, and a circle with a tail.
    up = {"a": None, "b": "a", "c": "b", "d": "c", "e": "d", "f": "b", "g": "gone", "x": "y", "y": "x", "z": "x"}
    rows = spark.createDataFrame(
        [(k, v, 1_700_000_000 + 3600 * i, 10.0, k == "e", None) for i, (k, v) in enumerate(up.items())],
        "transaction_id string, original_transaction_id string, t long, amount double, is_approved boolean, "
        "decline_reason_code string").selectExpr("*", "timestamp_seconds(t) AS timestamp").drop("t")
    links = monitoring.first_attempts(spark, rows)
    found = monitoring.payment_outcomes(rows.drop("original_transaction_id"), links).collect()
    assert {r.payment_id: (r.attempts, r.finally_approved, r.hours_to_approval) for r in found} == {
        "a": (6, True, 4.0), "g": (1, False, None)}
