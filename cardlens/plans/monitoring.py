"""Reports for risk and operations teams: leaks, drift, overdue screenings and whole payments."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions import codes, rules
from cardlens.ml import features as X
from cardlens.operators.timewindow import filter_slice
from cardlens.plans.screening import latest_fraud_signal
from cardlens.session import workspace

SLICE_GEOGRAPHIES = ("US", "UK", "EU", "LATAM", "APAC")
TOP_REASONS = 10


def fraud_signal_drift(valid: DataFrame, signals: DataFrame) -> DataFrame:
    """Per UTC date: the provider's latest fraud score against the landed one."""
    latest = latest_fraud_signal(signals).select(
        "transaction_id", "scored_at", F.col("fraud_score").cast("double").alias("external"))
    scored = F.col("scored_at").isNotNull()
    landed = F.when(scored, F.col("fraud_score").cast("double"))
    gap = F.col("external") - landed
    return (valid.select("transaction_id", "timestamp", "fraud_score").join(latest, "transaction_id", "left")
            .groupBy(F.to_date("timestamp").alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("transactions"), rules.count_if(scored).alias("scored_transactions"),
                 F.avg("external").alias("avg_external_score"), F.avg(landed).alias("avg_landed_score"),
                 F.avg(gap).alias("avg_difference"), F.avg(F.abs(gap)).alias("avg_abs_difference"))
            .orderBy("txn_date"))


def aml_rescreen_queue(screenings: DataFrame, cardholders: DataFrame, merchants: DataFrame, as_of: datetime,
                       max_age_days: int = 30) -> DataFrame:
    """Entities whose latest screening is too old, or more severe than the one before."""
    status = rules.aml_status(F.col("ofac_match"), F.col("un_sanctions_match"), F.col("eu_sanctions_match"),
                              F.col("pep_match"), rules.high_risk_jurisdiction(F.col("country")),
                              F.col("aml_risk_score"))
    by_date = (screenings.where(F.col("screening_date") <= F.lit(as_of))
               .groupBy("entity_id", "screening_date").agg(F.min(rules.aml_severity(status)).alias("severity")))
    # Each task passes on at most two dates of an entity.
    newest = Window.partitionBy("entity_id").orderBy(F.desc("screening_date"))
    last_two = by_date.withColumn("age", F.row_number().over(newest)).where("age <= 2")

    def at(age: int, column: str):
        return F.max(F.when(F.col("age") == age, F.col(column)))

    latest = last_two.groupBy("entity_id").agg(
        at(1, "screening_date").alias("screening_date"), at(1, "severity").alias("now"), at(2, "severity").alias("then"))
    queued = latest.withColumns({
        "overdue": F.col("screening_date") < F.lit(as_of - timedelta(days=max_age_days)),
        "worsened": F.coalesce(F.col("now") < F.col("then"), F.lit(False))}).where("overdue OR worsened")
    entities = (cardholders.select(F.col("cardholder_id").alias("entity_id"), F.lit("CARDHOLDER").alias("entity_type"))
                .unionByName(merchants.select(F.col("merchant_id").alias("entity_id"),
                                              F.lit("MERCHANT").alias("entity_type"))).distinct())
    return (queued.join(entities, "entity_id")
            .select("entity_id", "entity_type", "screening_date", rules.aml_status_name(F.col("now")).alias("aml_status"),
                    rules.aml_status_name(F.col("then")).alias("previous_status"), "overdue", "worsened")
            .orderBy("entity_type", "entity_id"))


def compromised_merchants(valid: DataFrame) -> DataFrame:
    """Share of each merchant's cards with a later fraud decline anywhere, against the overall share.

    A card has a fraud decline after some approved payment at a merchant exactly when its last fraud
    decline comes after its first approved payment there, so two instants per card are enough.
    """
    fraud = (valid.where(~F.col("is_approved") & F.col("decline_reason_code").isin(*codes.FRAUD_CODES))
             .groupBy("cardholder_id").agg(F.max("timestamp").alias("last_fraud")))
    visits = (valid.where("is_approved").groupBy("merchant_id", "cardholder_id")
              .agg(F.min("timestamp").alias("first_paid")).join(fraud, "cardholder_id", "left"))
    later = rules.count_if(F.col("last_fraud") > F.col("first_paid"))
    overall = (visits.groupBy("cardholder_id").agg(F.min("first_paid").alias("first_paid"),
                                                   F.max("last_fraud").alias("last_fraud"))
               .agg((later / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("share")))
    return (visits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards"), later.alias("later_fraud_cards"))
            .withColumn("fraud_share", F.col("later_fraud_cards") / F.col("cards"))
            .withColumn("lift", F.col("fraud_share") / F.nullif(overall.scalar(), F.lit(0.0)))
            .orderBy(F.desc("lift"), "merchant_id"))


def sliced_dashboard(valid: DataFrame, first_date, last_date, geographies=SLICE_GEOGRAPHIES) -> DataFrame:
    """Totals, dates, geographies and top decline reasons of a slice, in one pass over its rows."""
    def item(panel: str, value):
        return F.struct(F.lit(panel).alias("panel"), value.cast("string").alias("item"))

    reason = F.when(~F.col("is_approved"), item("decline_reason", F.col("decline_reason_description")))
    items = F.array_compact(F.array(item("total", F.lit("all")), item("date", F.to_date("timestamp")),
                                    item("geography", F.col("geography")), reason))
    measures = ["transaction_id", "is_approved", "amount", "processing_time_ms"]
    rows = filter_slice(valid, first_date, last_date, geographies).select(*measures, F.inline(items))
    # An empty slice still reports its total: this row counts as no transaction.
    nothing = valid.sparkSession.range(1).select(
        *[F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in measures],
        F.lit("total").alias("panel"), F.lit("all").alias("item"))
    n = F.count("transaction_id")
    place = F.row_number().over(Window.partitionBy("panel").orderBy(F.desc("transactions"), F.asc_nulls_last("item")))
    return (rows.unionByName(nothing).groupBy("panel", "item")
            .agg(n.alias("transactions"), rules.count_if(F.col("is_approved")).alias("approved_transactions"),
                 F.coalesce(rules.count_if(F.col("is_approved")) / F.nullif(n, F.lit(0)), F.lit(0.0))
                 .alias("approval_rate"),
                 F.avg(F.col("amount").cast("double")).alias("avg_amount"),
                 F.avg(F.col("processing_time_ms").cast("double")).alias("avg_processing_time_ms"))
            .withColumn("place", place).where((F.col("panel") != "decline_reason") | (F.col("place") <= TOP_REASONS))
            .orderBy("panel", "place").drop("place"))


def measured_solution_lift(valid: DataFrame) -> DataFrame:
    """Approval lift of each applied solution over comparable payments without it."""
    amount, score = F.col("amount"), F.col("fraud_score")
    group = ["geography", "transaction_type", "amount_band", "score_band"]
    rows = valid.where(F.col("payment_solutions_applied").isNotNull()).select(
        "geography", "transaction_type", F.when(amount <= 500, 0).when(amount <= 1000, 1).otherwise(2).alias("amount_band"),
        F.when(score <= 40, 0).when(score <= 50, 1).otherwise(2).alias("score_band"),
        F.when(F.col("is_approved"), 1).otherwise(0).alias("approved"),
        F.array_distinct(rules.solution_list(F.col("payment_solutions_applied"))).alias("names"))
    # A row counts once for its group as a whole (no name) and once for each of its solutions.
    counts = (rows.select(*group, "approved", F.explode(F.concat(
        F.array(F.lit(None).cast("string")), "names")).alias("solution"))
        .groupBy(*group, "solution").agg(F.count(F.lit(1)).alias("n"), F.sum("approved").alias("ok")))
    whole = Window.partitionBy(*group)
    is_whole = F.col("solution").isNull()
    cells = counts.withColumns({
        "others": F.sum(F.when(is_whole, F.col("n"))).over(whole) - F.col("n"),
        "others_ok": F.sum(F.when(is_whole, F.col("ok"))).over(whole) - F.col("ok")}).where(~is_whole)
    compared = F.sum(F.when(F.col("others") > 0, F.col("n")).otherwise(0))
    gain = F.when(F.col("others") > 0, F.col("ok") - F.col("n") * F.col("others_ok") / F.nullif("others", F.lit(0)))
    return (cells.groupBy("solution")
            .agg(F.sum("n").alias("transactions"), compared.alias("compared_transactions"),
                 (F.sum(gain) / F.nullif(compared, F.lit(0))).alias("measured_lift"))
            .withColumn("configured_lift", rules.lookup(codes.SOLUTION_LIFT, F.col("solution")).cast("double"))
            .orderBy("solution"))


def first_attempts(spark: SparkSession, valid: DataFrame) -> DataFrame:
    """Every transaction with a parent: transaction_id, up (its first attempt) and done.

    Links double in length with each pass, so a chain of n retries takes about log2(n) passes. A pass
    that completes no chain leaves only circles and what hangs on them; these stay not done.
    """
    base = workspace(spark, "payment-links")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{base}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{base}/{name}")

    named = valid.where(F.col("original_transaction_id").isNotNull()).select(
        "transaction_id", F.col("original_transaction_id").alias("up"))
    links = kept(named.join(valid.select(F.col("transaction_id").alias("up")), "up", "left_semi")
                 .select("transaction_id", "up", F.lit(False).alias("done")), "pass-0")
    left, step = links.count(), 0
    while left:
        step += 1
        above = links.select(F.col("transaction_id").alias("up"), F.col("up").alias("further"),
                             F.col("done").alias("ends"))
        moved = links.where(~F.col("done")).join(above, "up", "left").select(
            "transaction_id", F.coalesce("further", "up").alias("up"), F.coalesce("ends", F.lit(True)).alias("done"))
        links = kept(links.where("done").unionByName(moved), f"pass-{step}")
        before, left = left, links.where(~F.col("done")).count()
        if left == before:
            break
    return links


def payment_outcomes(valid: DataFrame, links: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """One row per first attempt with the outcome of its whole tree of retries, and its own ``kept`` columns."""
    rows = valid.join(links, "transaction_id", "left").where(F.coalesce("done", F.lit(True)))
    first = F.col("up").isNull()

    def own(column: str):
        return F.max(F.when(first, F.col(column)))

    hours = (F.unix_micros("approved_at") - F.unix_micros("started_at")) / F.lit(3_600_000_000.0)
    return (rows.groupBy(F.coalesce("up", "transaction_id").alias("payment_id"))
            .agg(own("timestamp").alias("started_at"), own("amount").alias("amount"),
                 own("is_approved").alias("first_approved"), own("decline_reason_code").alias("first_decline_reason_code"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.coalesce(F.bool_or("is_approved"), F.lit(False)).alias("finally_approved"),
                 F.min(F.when(F.col("is_approved"), F.col("timestamp"))).alias("approved_at"),
                 *[own(c).alias(c) for c in kept])
            .withColumn("hours_to_approval", hours))


def retry_policy_backtest(made: DataFrame, parents: DataFrame) -> DataFrame:
    """Retries and their success by policy and by whether they kept to it.

    ``made`` has the retries, ``parents`` the declined attempts with their approval probability. Each
    policy judges a decline at the moment it happened.
    """
    code, attempt, now = F.col("decline_reason_code"), F.col("retry_attempt"), F.lit(0)
    policies = {"decision": rules.retry_decision(code, attempt, F.col("predicted_approval_probability"), now),
                "advice": rules.retry_advice(code, attempt, now)}
    advised = parents.select(
        F.col("transaction_id").alias("original_transaction_id"), F.col("timestamp").alias("declined_at"),
        F.array(*[F.struct(F.lit(name).alias("policy"), p["should_retry"].alias("yes"),
                           p["recommended_delay_hours"].alias("hours")) for name, p in policies.items()]).alias("advice"))
    waited = F.unix_micros("timestamp") - F.unix_micros("declined_at")
    judged = made.join(advised, "original_transaction_id").select("is_approved", "amount", waited.alias("waited"), F.inline("advice"))
    adherence = F.when(~F.col("yes"), "against").when(F.col("waited") < F.col("hours") * F.lit(3_600_000_000), "early").otherwise("followed")
    n, won = F.count(F.lit(1)), rules.count_if(F.col("is_approved"))
    return judged.groupBy("policy", adherence.alias("adherence")).agg(
        n.alias("retries"), won.alias("successful_retries"), (won / n).alias("success_rate"),
        F.coalesce(F.sum(F.when(F.col("is_approved"), F.col("amount"))).cast("double"), F.lit(0.0)).alias("recovered_revenue")
    ).orderBy("policy", "adherence")


#: Least share of a bin in the stability index, so that empty bins have a logarithm.
LEAST_SHARE = 0.0001


def feature_drift(silver: DataFrame, since) -> DataFrame:
    """Population stability index of each approval feature between the rows until ``since`` and those after.

    Rows are first counted per feature and value. Decile borders of the earlier rows and the bins of
    all values then come from running sums over these counts, so no task holds the rows of a feature.
    """
    recent = (F.col("timestamp") > F.lit(since)).alias("is_recent")
    rows = X.approval_features(silver, recent)
    null = F.lit(None)
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("number"), null.cast("string").alias("value")) for c in X.APPROVAL_NUMERIC]
    values += [F.struct(F.lit(c).alias("feature"), null.cast("double").alias("number"), F.col(c).cast("string").alias("value"))
               for c in (*X.APPROVAL_BINARY, *X.APPROVAL_CATEGORICAL)]
    counts = rows.select("is_recent", F.inline(F.array(*values))).groupBy("feature", "number", "value").agg(
        rules.count_if(~F.col("is_recent")).alias("before"), rules.count_if(F.col("is_recent")).alias("after"))

    known = F.when(F.col("number").isNotNull(), F.col("before")).otherwise(0)
    order = Window.partitionBy("feature").orderBy("number")
    tenths = lambda n: F.floor(F.try_divide(10 * n, F.col("known")))
    summed = counts.withColumn("known", F.sum(known).over(Window.partitionBy("feature"))).withColumn("up_to", F.sum(known).over(order))
    is_cut = F.col("number").isNotNull() & (
        F.least(tenths(F.col("up_to")), F.lit(9)) > tenths(F.col("up_to") - F.col("before")))
    cuts_below = F.sum(F.when(is_cut, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    bin_ = F.when(F.col("number").isNotNull(), F.coalesce(cuts_below, F.lit(0)).cast("string")).otherwise(F.col("value"))
    bins = summed.withColumn("bin", bin_).groupBy("feature", "bin").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    every = Window.partitionBy("feature")
    share = lambda c: F.greatest(F.try_divide(F.col(c), F.sum(c).over(every)), F.lit(LEAST_SHARE))
    empty = (F.sum("before").over(every) == 0) | (F.sum("after").over(every) == 0)
    shares = bins.select("feature", empty.alias("empty"), share("before").alias("b"), share("after").alias("c"))
    psi = shares.groupBy("feature").agg(F.sum(F.when(~F.col("empty"), (F.col("c") - F.col("b")) * F.ln(F.col("c") / F.col("b")))).alias("psi"))
    names = [F.lit(c) for c in (*X.APPROVAL_NUMERIC, *X.APPROVAL_BINARY, *X.APPROVAL_CATEGORICAL)]
    features = silver.sparkSession.range(1).select(F.explode(F.array(*names)).alias("feature"))
    return features.join(psi, "feature", "left").orderBy("feature")
