"""Each report against its reference SQL on the sf0.01 tables and on the odd-row tables."""

import os

import pytest

from cardlens import jobs
from cardlens.operators import cardholder_stats_sql
from cardlens.plans import (approvals_sql, behaviour_sql, business_sql, decisions_sql, declines_sql, monitoring_sql,
                            publishing_sql, questions_sql, retries_sql)
from cardlens.sources import export_sql, feed_sql
from tests.oracle import compare, duck

CASES = {}
for _module in (approvals_sql, declines_sql, retries_sql, decisions_sql, business_sql, questions_sql,
                publishing_sql, feed_sql, export_sql, cardholder_stats_sql, monitoring_sql,
                behaviour_sql):
    CASES.update(_module.REFERENCE_SQL)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    compare(getattr(jobs, name)(spark, folder), con, CASES[name])


def test_parameterised_variants_match_sql(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    con = duck(sf)
    eu_sql = questions_sql.PERIOD_METRICS.replace(
        "SELECT DISTINCT * FROM card_txns WHERE ", "SELECT DISTINCT * FROM card_txns WHERE geography = 'EU' AND ")
    compare(jobs.period_metrics(spark, sf, geography="EU"), con, eu_sql)
    code_sql = business_sql.REASON_DRILLDOWN.replace(
        "FROM w WHERE decline_count >= 100", "FROM w WHERE decline_count >= 100 AND decline_reason_code = '51'")
    compare(jobs.reason_drilldown(spark, sf, code="51"), con, code_sql)


@pytest.mark.parametrize("name", ["approval_by_geography", "decline_reason_share", "retry_overview"])
def test_sliced_reports_match_sql_over_the_slice(spark, data_dir, name):
    sf = os.path.join(data_dir, "sf0.01")
    con = duck(sf)
    con.execute("CREATE TABLE sliced AS SELECT * FROM card_txns WHERE geography IN ('EU', 'US') AND "
                "(timestamp AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2025-10-01' AND DATE '2025-10-03'")
    sliced = getattr(jobs, name)(spark, sf, dates=("2025-10-01", "2025-10-03"), geographies=["EU", "US"])
    compare(sliced, con, CASES[name].replace("FROM card_txns", "FROM sliced"))
    compare(getattr(jobs, name)(spark, sf), con, CASES[name])
