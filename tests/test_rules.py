"""Rule tests on small hand-built rows: both sides of each threshold, NULLs and unknown codes."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlens.functions import rules
from cardlens.plans import decisions
from cardlens.plans.silver import add_decisions

UTC = timezone.utc


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_half_up_ratio_exact(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (-5, 8), (2, 3), (1, 0)], "n long, d long")
    got = [r.v for r in df.select(rules.half_up_ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    assert got == [0.13, 0.38, 0.63, -0.63, 0.67, None]


def test_percent_and_avg2(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("1.000"),), (None,)], "x decimal(18,3)")
    # cents() rounds to hundredths first; the mean of 1.01 and 1.00 is 1.005, which rounds up.
    assert df.agg(rules.avg2(F.col("x")).alias("v")).first().v == 1.01
    assert one(spark, rules.percent(F.lit(2), F.lit(3)), "a int", (1,)) == 66.67
    assert one(spark, rules.percent(F.lit(5789511), F.lit(10000019)), "a int", (1,)) == 57.89


@pytest.mark.parametrize("fraud,c,m,expected", [
    (Decimal("55"), Decimal("10"), 30, 36.5),
    (Decimal("0"), Decimal("0"), 0, 0.0),
    (Decimal("100"), Decimal("100"), 100, 100.0),
    (Decimal("12.35"), Decimal("0.01"), 1, 6.38),  # 6.178 + 0.003 + 0.2 = 6.381
    (Decimal("50"), None, 30, None),
])
def test_composite_risk(spark, fraud, c, m, expected):
    row = (fraud, c, m)
    expr = rules.composite_risk_decimal(F.col("f"), F.col("c"), F.col("m")).cast("double")
    assert one(spark, expr, "f decimal(5,2), c decimal(5,2), m int", row) == expected


def _prob(spark, rate_c, rate_m, fraud, amount, applied, hour, weekend):
    schema = ("rc decimal(5,4), rm decimal(5,4), f decimal(5,2), a decimal(18,2), s string, h int, w boolean")
    expr = rules.approval_probability(F.col("rc"), F.col("rm"), F.col("f"), F.col("a"), F.col("s"),
                                      F.col("h"), F.col("w"))
    return one(spark, expr, schema, (rate_c, rate_m, fraud, amount, applied, hour, weekend))


def test_approval_probability_examples(spark):
    assert _prob(spark, Decimal("0.9"), Decimal("0.7"), Decimal("20"), Decimal("1500"), "3DS,IDPay", 23, True) == 0.75
    assert _prob(spark, Decimal("0.95"), Decimal("0.9"), Decimal("0"), Decimal("100"), "NetworkToken,Passkey",
                 12, False) == 1.0
    # Names are trimmed; Antifraud and DataShareOnly add nothing; NULL list adds nothing.
    assert _prob(spark, Decimal("0.5"), Decimal("0.5"), Decimal("0"), Decimal("10"), " 3DS , Antifraud", 12,
                 False) == 0.55
    assert _prob(spark, Decimal("0.5"), Decimal("0.5"), Decimal("0"), Decimal("10"), None, 6, False) == 0.5
    assert _prob(spark, Decimal("0.5"), Decimal("0.5"), Decimal("0"), Decimal("10"), None, 5, False) == 0.45
    assert _prob(spark, Decimal("0.1"), Decimal("0.1"), Decimal("100"), Decimal("10"), None, 12, False) == 0.0
    assert _prob(spark, None, Decimal("0.5"), Decimal("0"), Decimal("10"), None, 12, False) is None


SOL_SCHEMA = ("transaction_id string, amount decimal(18,2), fraud_score decimal(5,2), is_cross_border boolean, "
              "threeds_enrolled boolean, cardholder_risk_score decimal(5,2), merchant_risk_score int")


def _solutions(spark, rows):
    df = spark.createDataFrame(rows, SOL_SCHEMA)
    return {r.transaction_id: r.recommended_solutions
            for r in add_decisions(df, ("recommended_solutions",)).collect()}


def test_main_policy_thresholds(spark):
    got = _solutions(spark, [
        ("a", Decimal("500.00"), Decimal("40"), False, True, Decimal("50"), 50),    # every bound met exactly: nothing
        ("b", Decimal("500.01"), Decimal("10"), False, True, Decimal("50"), 50),    # 3DS by amount
        ("c", Decimal("100"), Decimal("10"), True, False, Decimal("50"), 50),      # cross-border but not enrolled
        ("d", Decimal("1200"), Decimal("41"), False, True, Decimal("10"), 30),     # all but none missing
        ("e", Decimal("10"), Decimal("10"), False, None, None, None),             # unknown dimensions
        ("f", Decimal("10"), Decimal("10"), False, True, Decimal("29.99"), 61),    # Antifraud by merchant risk
    ])
    assert got["a"] == ["DataShareOnly"]
    assert got["b"] == ["3DS"]
    assert got["c"] == ["DataShareOnly"]
    assert got["d"] == ["3DS", "Antifraud", "IDPay", "NetworkToken", "Passkey"]
    assert got["e"] == ["DataShareOnly"]
    assert got["f"] == ["Antifraud"]


def test_basic_policy_example(spark):
    df = spark.createDataFrame([("x", Decimal("100"), Decimal("10"), True, Decimal("25"), 40)],
                               "transaction_id string, amount decimal(18,2), fraud_score decimal(5,2), "
                               "requires_3ds boolean, cardholder_risk_score decimal(5,2), merchant_risk_score int")
    assert decisions.recommend_solutions_basic(df).first().recommended_payment_solution == "3DS,NetworkToken,Passkey"


def test_costed_policy_example(spark):
    df = spark.createDataFrame([("x", Decimal("1200"), "LATAM", 20.0), ("y", Decimal("10"), "US", None),
                                ("z", Decimal("10"), "US", 0.0)],
                               "transaction_id string, amount decimal(18,2), geography string, "
                               "composite_risk_score double")
    rows = {r.transaction_id: r for r in decisions.recommend_solutions_costed(df).collect()}
    x = rows["x"]
    assert (x.solutions, x.total_lift, x.total_cost, x.roi) == (
        ["3DS", "NetworkToken", "IDPay", "Antifraud"], 0.4, 0.7, 685.71)
    assert rows["y"].solutions == ["DataShareOnly"]          # NULL risk fires no risk rule
    assert rows["z"].solutions == ["NetworkToken"]           # 0 is a real risk value


def _declines(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, timestamp timestamp, decline_reason_code string, "
                                       "retry_attempt int, predicted_approval_probability double, "
                                       "is_approved boolean")


AS_OF = datetime(2025, 10, 5, 23, 59, 59, tzinfo=UTC)


def at(hours_ago: float):
    from datetime import timedelta
    return AS_OF - timedelta(hours=hours_ago)


def test_retry_decision_lines(spark):
    rows = [
        ("h23", at(23), "51", 0, 0.30, False), ("h24", at(24), "51", 0, 0.30, False),
        ("h72", at(72), "51", 0, 0.30, False), ("fraud", at(1), "59", 0, 0.9, False),
        ("expired", at(1), "54", 0, 0.9, False), ("capped", at(1), "51", 3, 0.9, False),
        ("unlikely", at(1), "51", 0, 0.2999, False), ("nullp", at(1), "05", 0, None, False),
        ("limit", at(1), "61", 0, 0.5, False), ("unknown", at(1), "96", 0, 0.5, False),
        ("nullcode", at(1), None, 0, 0.5, False),
    ]
    got = {r.transaction_id: (r.should_retry, r.recommended_delay_hours)
           for r in decisions.retry_decision(_declines(spark, rows), AS_OF).collect()}
    assert got["h23"] == (True, 24) and got["h24"] == (True, 48) and got["h72"] == (True, 24)
    assert got["fraud"] == (False, None) and got["expired"] == (False, None)
    assert got["capped"] == (False, None) and got["unlikely"] == (False, None)
    assert got["nullp"] == (True, 6)
    assert got["limit"] == (True, 24) and got["unknown"] == (True, 24) and got["nullcode"] == (True, 24)


def test_retry_advice_and_triage(spark):
    rows = [("h23", at(23), "51", 0, None, False), ("h24", at(24), "51", 0, None, False),
            ("h72", at(72), "51", 0, None, False), ("fraud", at(1), "41", 0, None, False),
            ("expired", at(1), "54", 0, None, False), ("capped", at(30), "51", 3, None, False),
            ("other", at(1), "14", 0, None, False)]
    df = _declines(spark, rows)
    adv = {r.transaction_id: (r.should_retry, r.recommended_delay_hours, r.expected_success_rate)
           for r in decisions.retry_advice(df, AS_OF).collect()}
    assert adv["h23"] == (True, 24, 0.65) and adv["h24"] == (True, 0, 0.65) and adv["h72"] == (True, 0, 0.40)
    assert adv["fraud"] == (False, None, 0.05) and adv["expired"] == (False, None, 0.10)
    assert adv["capped"] == (False, None, 0.15) and adv["other"] == (True, 24, 0.35)
    tri = {r.transaction_id: r.verdict for r in decisions.retry_triage(df, AS_OF).collect()}
    assert tri == {"h23": "WAIT", "h24": "RETRY", "h72": "RETRY", "fraud": "DO_NOT_RETRY",
                   "expired": "CONDITIONAL", "capped": "DO_NOT_RETRY", "other": "WAIT"}


def test_risk_bands_and_delay_buckets(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 19.99, 20.0, 59.99, 80.0, 100.0, None)], "r double")
    got = [r.b for r in df.select(rules.risk_band(F.col("r")).alias("b")).collect()]
    assert got == ["0-20 (Very Low)", "0-20 (Very Low)", "20-40 (Low)", "40-60 (Medium)", "80-100 (Very High)",
                   "80-100 (Very High)", "Unknown"]
    df = spark.createDataFrame([(v,) for v in (5.9, 6.0, 23.9, 24.0, 72.0)], "h double")
    got = [r.b for r in df.select(rules.delay_bucket(F.col("h")).alias("b")).collect()]
    assert got == ["0-6 hours", "6-24 hours", "6-24 hours", "24-48 hours", "72+ hours"]


def test_fraud_screen_and_aml_rules(spark):
    df = spark.createDataFrame([
        (Decimal("75"), Decimal("1001"), "LATAM", False, False, False),
        (Decimal("55"), Decimal("600"), "UK", False, False, False),
        (Decimal("10"), Decimal("10"), "XX", False, None, True),
        (Decimal("30"), Decimal("10"), "US", None, None, None)],
        "b decimal(5,2), a decimal(18,2), g string, t boolean, o boolean, s boolean")
    score = rules.fraud_screen_score(F.col("b"), F.col("a"), F.col("g"))
    out = df.select(score.alias("score"), rules.fraud_screen_verdict(score, F.col("t"), F.col("o"), F.col("s"))
                    .alias("verdict")).collect()
    assert [(r.score, r.verdict) for r in out] == [(90.0, "DECLINE"), (61.0, "REVIEW"), (13.0, "DECLINE"),
                                                   (30.0, "APPROVE")]
    df = spark.createDataFrame([(None, False, None, False, "KP", 10.0), (False, False, False, True, None, 10.0),
                                (False, False, False, False, None, 80.0), (False, False, False, False, "US", 51.0)],
                               "o boolean, u boolean, e boolean, p boolean, c string, s double")
    status = rules.aml_status(F.col("o"), F.col("u"), F.col("e"), F.col("p"),
                              rules.high_risk_jurisdiction(F.col("c")), F.col("s"))
    assert [r.v for r in df.select(status.alias("v")).collect()] == [
        "ENHANCED_DUE_DILIGENCE", "ENHANCED_DUE_DILIGENCE", "STANDARD_DUE_DILIGENCE", "STANDARD_DUE_DILIGENCE"]


def test_merchant_risk_rule(spark):
    df = spark.createDataFrame([("7995", 6, "SMALL"), ("5411", 100, "ENTERPRISE"), ("5411", 12, "MEDIUM")],
                               "mcc string, age int, size string")
    risk = rules.merchant_derived_risk(F.col("mcc"), F.col("age"), F.col("size"))
    got = df.select(risk.alias("r"), rules.implied_approval_rate(risk).alias("a")).collect()
    assert [(r.r, r.a) for r in got] == [(100, 0.5), (25, 0.775), (50, 0.65)]


def test_retry_queue_verdict_truncates(spark):
    df = spark.createDataFrame([("51", 0.5), ("51", 23.99), ("05", 6.0), ("05", 5.9), ("61", 24.0)],
                               "c string, h double")
    got = [r.v for r in df.select(rules.retry_queue_verdict(F.col("c"), F.col("h")).alias("v")).collect()]
    assert got == ["RETRY_IN_23_HOURS", "RETRY_IN_0_HOURS", "RETRY_NOW", "WAIT", "RETRY_NOW"]
