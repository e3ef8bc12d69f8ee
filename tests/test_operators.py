"""Operators on small built rows, checked against brute force and worked examples."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from cardlens.operators.cardholder_stats import update_cardholder_stats
from cardlens.operators.quality import constraint_violations, valid_transactions

UTC = timezone.utc
T0 = datetime(2025, 9, 10, 12, 0, 0, tzinfo=UTC)

CH_SCHEMA = ("cardholder_id string, historical_approval_rate decimal(5,4), avg_transaction_amount decimal(18,2), "
             "historical_decline_count int, last_transaction_date timestamp")
TX_SCHEMA = "cardholder_id string, timestamp timestamp, transaction_id string, is_approved boolean, amount decimal(18,2)"


def test_cardholder_fold_worked_example(spark):
    ch = spark.createDataFrame([("A", Decimal("0.9"), Decimal("100"), 2, None),
                                ("A", Decimal("0.9"), Decimal("100"), 2, None),   # repeated dimension row
                                ("B", None, Decimal("10"), 0, T0),                # NULL rate stays NULL
                                ("C", Decimal("0.5"), Decimal("1"), 0, T0)], CH_SCHEMA)  # no transactions
    tx = spark.createDataFrame([
        ("A", T0 + timedelta(hours=2), "t3", True, Decimal("80")),
        ("A", T0, "t1", True, Decimal("200")),
        ("A", T0 + timedelta(hours=1), "t2", False, Decimal("50")),
        ("B", T0, "t4", False, Decimal("20")),
        ("Z", T0, "t5", True, Decimal("5")),   # unknown cardholder: ignored
    ], TX_SCHEMA)
    got = {r.cardholder_id: r for r in update_cardholder_stats(ch, tx).collect()}
    assert len(got) == 3
    a = got["A"]
    assert (a.historical_approval_rate, a.avg_transaction_amount, a.historical_decline_count) == (
        Decimal("0.8371"), Decimal("101.60"), 3)
    assert a.last_transaction_date == (T0 + timedelta(hours=2)).replace(tzinfo=None)
    b = got["B"]
    assert b.historical_approval_rate is None and b.avg_transaction_amount == Decimal("11.00")
    assert b.historical_decline_count == 1
    c = got["C"]
    assert (c.historical_approval_rate, c.avg_transaction_amount, c.historical_decline_count) == (
        Decimal("0.5000"), Decimal("1.00"), 0)


def test_fold_is_order_sensitive_and_increment_consistent(spark):
    ch = spark.createDataFrame([("A", Decimal("0.5"), Decimal("50"), 0, None)], CH_SCHEMA)
    rows = [("A", T0 + timedelta(minutes=i), f"t{i:02d}", i % 3 != 0, Decimal(10 + 7 * i)) for i in range(20)]
    full = update_cardholder_stats(ch, spark.createDataFrame(rows, TX_SCHEMA)).first()
    first = update_cardholder_stats(ch, spark.createDataFrame(rows[:8], TX_SCHEMA))
    first_dim = first.select("cardholder_id", "historical_approval_rate", "avg_transaction_amount",
                             "historical_decline_count", "last_transaction_date")
    second = update_cardholder_stats(first_dim, spark.createDataFrame(rows[8:], TX_SCHEMA)).first()
    assert full == second


def _brute_velocity(rows, span):
    out = {}
    for cid, ts, tid in rows:
        out[tid] = sum(1 for c2, t2, _ in rows if c2 == cid and ts - span <= t2 < ts)
    return out


def test_valid_transactions_keeps_one_copy(spark, sf):
    from cardlens.sources.tables import read_table
    tx = read_table(spark, sf, "card_txns")
    valid = valid_transactions(tx, columns=["amount", "cardholder_id"])
    assert valid.count() == valid.select("transaction_id").distinct().count()
    bad = constraint_violations(tx)
    # Rows absent from the violations, one per id, are exactly the valid rows.
    clean = tx.join(bad, "transaction_id", "left_anti").select("transaction_id").distinct()
    assert clean.count() == valid.count()
    assert bad.where(F.size("violations") == 0).count() == 0


def test_cardholder_fold_matches_sequential_python(spark, sf):
    """The distributed fold against a plain sequential loop over the whole table."""
    from cardlens import jobs
    from cardlens.sources.tables import read_table
    ch = read_table(spark, sf, "cardholders").dropDuplicates(["cardholder_id"]).toPandas()
    tx = jobs.silver(spark, sf, columns=("cardholder_id", "amount")).toPandas()
    tx = tx.sort_values(["cardholder_id", "timestamp", "transaction_id"])
    state = {r.cardholder_id: [r.historical_approval_rate, r.avg_transaction_amount, r.historical_decline_count,
                               r.last_transaction_date] for r in ch.itertuples()}
    q4, q2 = Decimal("0.0001"), Decimal("0.01")
    from decimal import ROUND_HALF_UP
    for r in tx.itertuples():
        if r.cardholder_id not in state:
            continue
        s = state[r.cardholder_id]
        o = Decimal(1 if r.is_approved else 0)
        if s[0] is not None and s[0] == s[0]:
            s[0] = (Decimal("0.1") * o + Decimal("0.9") * Decimal(s[0])).quantize(q4, rounding=ROUND_HALF_UP)
        s[1] = (Decimal("0.1") * Decimal(r.amount) + Decimal("0.9") * Decimal(s[1])).quantize(q2, rounding=ROUND_HALF_UP)
        s[2] = s[2] + (0 if r.is_approved else 1)
        s[3] = r.timestamp
    got = {r.cardholder_id: r for r in jobs.update_cardholder_stats(spark, sf).collect()}
    assert set(got) == set(state)
    for cid, (rate, avg, n, last) in state.items():
        g = got[cid]
        if rate is None or rate != rate:
            assert g.historical_approval_rate is None
        else:
            assert g.historical_approval_rate == Decimal(rate).quantize(q4)
        assert g.avg_transaction_amount == Decimal(avg).quantize(q2) and g.historical_decline_count == n


def test_checked_writes_split_or_leave_nothing(spark, sf, tmp_path):
    import pytest as _pytest

    from cardlens.operators.quality import ConstraintViolation
    from cardlens.sources.tables import read_table
    from cardlens.sources.writers import write_checked
    tx = read_table(spark, sf, "card_txns")
    good, bad = write_checked(tx, str(tmp_path / "split"))
    assert good.count() + bad.count() == tx.count() and good.count() > 0
    assert bad.count() > 0 and bad.where(F.size("violations") == 0).count() == 0
    with _pytest.raises(ConstraintViolation):
        write_checked(tx, str(tmp_path / "fail"), "fail")
    assert not list((tmp_path / "fail").rglob("*.parquet"))
    again, none = write_checked(good.select(tx.columns), str(tmp_path / "good"), "fail")
    assert again.count() == good.count() and none.isEmpty()


def test_slice_filter_and_dimension_merge(spark, sf):
    from datetime import date

    from cardlens import jobs
    from cardlens.operators.cardholder_stats import merge_into_dimension
    from cardlens.operators.timewindow import filter_slice
    from cardlens.sources.tables import read_table
    s = jobs.silver(spark, sf, columns=("geography",))
    sliced = filter_slice(s, date(2025, 9, 10), date(2025, 9, 12), ["US", "EU"])
    assert sliced.where(~F.col("geography").isin("US", "EU")).count() == 0
    days = {r[0] for r in sliced.select(F.to_date("timestamp")).distinct().collect()}
    assert days and days <= {date(2025, 9, 10), date(2025, 9, 11), date(2025, 9, 12)}
    ch = read_table(spark, sf, "cardholders")
    merged = merge_into_dimension(ch, jobs.update_cardholder_stats(spark, sf))
    assert merged.columns == ch.columns
    assert merged.count() == ch.select("cardholder_id").distinct().count()


def test_basic_profile_batch_matches_policy(spark, sf):
    from cardlens import jobs
    from cardlens.plans.silver import build_silver_basic
    from cardlens.sources.tables import read_table
    tx = valid_transactions(read_table(spark, sf, "card_txns"))
    basic = build_silver_basic(tx, read_table(spark, sf, "cardholders"), read_table(spark, sf, "merchants"))
    got = basic.select("transaction_id", "recommended_payment_solution")
    want = jobs.recommend_solutions_basic(spark, sf)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {"card_type", "merchant_size", "watermark_time", "approval_probability"} <= set(basic.columns)


def test_one_busy_cardholder_is_folded_in_many_ranges(spark):
    """A history over many tasks gives the same figures as one walk through it."""
    ch = spark.createDataFrame([("A", Decimal("0.5"), Decimal("50"), 3, None), ("B", None, Decimal("7"), 0, None),
                                ("D", Decimal("0.25"), Decimal("9.99"), 1, T0)], CH_SCHEMA)
    # Long stretches of equal amounts keep neighbouring states apart; the others bring them together.
    rows = [("A" if i % 9 else "B", T0 + timedelta(seconds=i // 2), f"t{i:05d}", i % 1700 < 900 or i % 7 == 0,
             Decimal("31.07") if i % 4000 < 2500 else Decimal(i * 7919 % 100_003) / 100) for i in range(12_000)]
    rows += [("C", T0, f"u{i}", True, Decimal(1)) for i in range(500)]  # not in the dimension
    tx = spark.createDataFrame(rows, TX_SCHEMA)
    want = {"A": [5000, 5000, 3], "B": [None, 700, 0], "D": [2500, 999, 1]}
    for cid, _, _, ok, amount in sorted(rows, key=lambda r: r[:3]):
        if cid in want:
            rate, cents, declines = want[cid]
            want[cid] = [None if rate is None else (10000 * ok + 9 * rate + 5) // 10,
                         (int(amount * 100) + 9 * cents + 5) // 10, declines + (not ok)]
    for partitions in (1, 7, 40):  # about 1,500 and 300 rows a range: with and without a table of ends
        got = {r[0]: [None if r[1] is None else int(r[1] * 10000), int(r[2] * 100), r[3]]
               for r in update_cardholder_stats(ch, tx, partitions).collect()}
        assert got == want
    spread = update_cardholder_stats(ch, tx, 40)
    assert "rangepartitioning(cardholder_id" in spread._jdf.queryExecution().toString()
