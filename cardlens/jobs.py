"""Job entry points: one function per job, each taking (spark, root).

``root`` is the folder holding the raw tables (``card_txns``,
``cardholders``, ``merchants``, ``fraud_signals``, ``aml_screenings``,
``txn_feed``). A job reads only what it needs, applies look-back and validity
filters before the de-duplicating exchange, decorates the rows with only the
decisions it reports on, and returns a DataFrame. Jobs that publish tables
write under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from contextvars import ContextVar
from datetime import date, timedelta
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession

from cardlens.operators.quality import constraint_violations, valid_transactions
from cardlens.operators.retries import (PARENT_COLUMNS, is_retry, link_retries as link_retry_rows, link_to_parent,
                                        retried)
from cardlens.operators.timewindow import midnight_bounds, rolling_bounds, slice_condition, to_instant
from cardlens.plans import (approvals, behaviour, business, decisions, declines, monitoring, profiles, retries,
                            screening)
from cardlens.plans.silver import decorate, fact_columns
from cardlens.sources.tables import read_table

RISK = ("composite_risk_score",)
SOLUTIONS = ("recommended_solutions",)
PROBABILITY = ("predicted_approval_probability",)


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Typed reads of the named tables. Event times are UTC instants and every calendar
    field (dates, hours, weekdays) is a UTC one, so the session zone is pinned to UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return [read_table(spark, root, n) for n in names]


def silver(spark: SparkSession, root: str, start=None, end=None, decisions_=(), attributes=(),
           where=None, columns=None) -> DataFrame:
    """Valid, de-duplicated transactions in [start, end], decorated as requested.

    ``columns`` names the fact columns the report reads; with the inputs of
    the requested decisions they are all that is scanned and exchanged.
    ``None`` keeps every column.
    """
    tx, ch, m = tables(spark, root, "card_txns", "cardholders", "merchants")
    keep = None if columns is None else fact_columns(columns, decisions_, attributes)
    return decorate(valid_transactions(tx, start, end, columns=keep, where=_in_slice(where)), ch, m,
                    decisions_, attributes)


#: Row filter of the dashboard job that is being planned.
_slice: ContextVar[Column | None] = ContextVar("slice", default=None)


def _in_slice(where: Column | None = None) -> Column | None:
    chosen = _slice.get()
    return where if chosen is None else chosen if where is None else where & chosen


def sliceable(job):
    """Let a dashboard job take ``dates`` (first and last, both included) and ``geographies``.

    Both narrow the job's own look-back, and reach the scan with its other filters.
    """
    @wraps(job)
    def sliced(spark, root, *args, dates=None, geographies=None, **options):
        first, last = (date.fromisoformat(str(d)) for d in dates) if dates else (None, None)
        token = _slice.set(slice_condition(first, last, geographies))
        try:
            return job(spark, root, *args, **options)
        finally:
            _slice.reset(token)
    return sliced


def week(as_of=None):
    return rolling_bounds(as_of, days=approvals.WEEK)


def day(as_of=None):
    return rolling_bounds(as_of, days=approvals.DAY)


def month(as_of=None):
    return rolling_bounds(as_of, days=declines.MONTH)


# Retry columns the retry reports and retry features read.
RETRY_COLUMNS = ["original_transaction_id", "timestamp", "is_approved", "amount", "retry_attempt",
                 "cardholder_id", "merchant_id", "fraud_score", "geography", "hour_of_day", "day_of_week",
                 "is_weekend", "is_cross_border"]


def linked(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Valid retries in [start, end] joined to their valid parents (parents at any time)."""
    (tx,) = tables(spark, root, "card_txns")
    retry_rows = valid_transactions(tx, start, end, columns=RETRY_COLUMNS, where=_in_slice(is_retry()))
    return link_to_parent(retry_rows, valid_transactions(retried(tx, retry_rows), columns=list(PARENT_COLUMNS)))


# --- Approval dashboard ----------------------------------------------------

@sliceable
def approval_overview(spark, root, as_of=None):
    return approvals.approval_overview(silver(spark, root, *day(as_of), columns=('amount', 'processing_time_ms', 'fraud_score')), as_of)


@sliceable
def approval_hourly_trend(spark, root, as_of=None):
    return approvals.approval_hourly_trend(silver(spark, root, *week(as_of), columns=()), as_of)


@sliceable
def approval_by_geography(spark, root, as_of=None):
    return approvals.approval_by_geography(silver(spark, root, *week(as_of), decisions_=RISK, columns=('geography', 'amount')), as_of)


@sliceable
def approval_by_solution(spark, root, as_of=None):
    return approvals.approval_by_solution(silver(spark, root, *week(as_of), decisions_=SOLUTIONS, columns=('amount',)), as_of)


@sliceable
def approval_by_category(spark, root, as_of=None):
    return approvals.approval_by_category(
        silver(spark, root, *week(as_of), attributes=("merchant_category",), columns=('amount', 'merchant_id')), as_of)


@sliceable
def approval_by_network(spark, root, as_of=None):
    return approvals.approval_by_network(silver(spark, root, *week(as_of), columns=('card_network', 'processing_time_ms')), as_of)


@sliceable
def approval_by_type(spark, root, as_of=None):
    return approvals.approval_by_type(silver(spark, root, *week(as_of), columns=('transaction_type', 'amount')), as_of)


@sliceable
def approval_by_hour_of_day(spark, root, as_of=None):
    return approvals.approval_by_hour_of_day(silver(spark, root, *week(as_of), columns=('hour_of_day',)), as_of)


@sliceable
def high_risk_approved(spark, root, as_of=None):
    return approvals.high_risk_approved(
        silver(spark, root, *day(as_of), decisions_=RISK + SOLUTIONS, columns=('amount', 'geography', 'fraud_score')), as_of)


@sliceable
def low_risk_declined(spark, root, as_of=None):
    return approvals.low_risk_declined(
        silver(spark, root, *day(as_of), decisions_=RISK + SOLUTIONS, columns=('amount', 'geography', 'decline_reason_code', 'decline_reason_description')), as_of)


@sliceable
def approval_by_3ds(spark, root, as_of=None):
    return approvals.approval_by_3ds(silver(spark, root, *week(as_of), columns=('requires_3ds', 'amount')), as_of)


@sliceable
def approval_by_border(spark, root, as_of=None):
    return approvals.approval_by_border(silver(spark, root, *week(as_of), columns=('is_cross_border', 'fraud_score')), as_of)


@sliceable
def peak_hours(spark, root, as_of=None):
    return approvals.peak_hours(silver(spark, root, *week(as_of), columns=('hour_of_day',)), as_of)


# --- Decline dashboard -------------------------------------------------------

@sliceable
def decline_overview(spark, root, as_of=None):
    return declines.decline_overview(silver(spark, root, *week(as_of), decisions_=RISK, columns=('amount', 'cardholder_id', 'merchant_id')), as_of)


@sliceable
def decline_reason_share(spark, root, as_of=None):
    return declines.decline_reason_share(silver(spark, root, *week(as_of), decisions_=RISK, columns=('decline_reason_code', 'decline_reason_description', 'amount', 'fraud_score')), as_of)


@sliceable
def decline_daily_trend(spark, root, as_of=None):
    return declines.decline_daily_trend(silver(spark, root, *month(as_of), columns=('cardholder_id', 'amount')), as_of)


@sliceable
def decline_geography_share(spark, root, as_of=None):
    return declines.decline_geography_share(silver(spark, root, *week(as_of), columns=('geography', 'decline_reason_description', 'amount')), as_of)


@sliceable
def decline_by_category(spark, root, as_of=None):
    return declines.decline_by_category(
        silver(spark, root, *week(as_of), attributes=("merchant_category", "merchant_risk_score"), columns=('amount', 'merchant_id')), as_of)


@sliceable
def decline_by_hour_of_day(spark, root, as_of=None):
    return declines.decline_by_hour_of_day(silver(spark, root, *week(as_of), columns=('hour_of_day', 'amount', 'fraud_score')), as_of)


@sliceable
def decline_week_heatmap(spark, root, as_of=None):
    return declines.decline_week_heatmap(silver(spark, root, *week(as_of), columns=('day_of_week', 'hour_of_day')), as_of)


@sliceable
def decline_root_cause_share(spark, root, as_of=None):
    return declines.decline_root_cause_share(silver(spark, root, *week(as_of), columns=('decline_reason_code', 'amount', 'cardholder_id', 'merchant_id')), as_of)


@sliceable
def decline_by_issuer(spark, root, as_of=None):
    return declines.decline_by_issuer(silver(spark, root, *week(as_of), decisions_=RISK, columns=('cardholder_country', 'card_network', 'processing_time_ms', 'decline_reason_code')), as_of)


@sliceable
def recoverable_declines(spark, root, as_of=None):
    return declines.recoverable_declines(silver(spark, root, *week(as_of), columns=('decline_reason_code', 'decline_reason_description', 'amount')), as_of)


@sliceable
def decline_by_risk_band(spark, root, as_of=None):
    return declines.decline_by_risk_band(silver(spark, root, *week(as_of), decisions_=RISK, columns=('amount', 'decline_reason_code')), as_of)


@sliceable
def top_declining_merchants(spark, root, as_of=None):
    (m,) = tables(spark, root, "merchants")
    return declines.top_declining_merchants(silver(spark, root, *week(as_of), decisions_=RISK, columns=('merchant_id', 'amount', 'decline_reason_code')), m, as_of)


@sliceable
def top_decline_reasons(spark, root, as_of=None):
    return declines.top_decline_reasons(silver(spark, root, *week(as_of), columns=('decline_reason_description',)), as_of)


@sliceable
def decline_reach_approx(spark, root, as_of=None):
    return declines.decline_reach_approx(silver(spark, root, *week(as_of), columns=('geography', 'cardholder_id', 'merchant_id')), as_of)


# --- Retry dashboard ---------------------------------------------------------

@sliceable
def retry_overview(spark, root, as_of=None):
    return retries.retry_overview(silver(spark, root, *week(as_of), where=is_retry(), columns=('retry_attempt', 'amount')), as_of)


@sliceable
def retry_by_reason(spark, root, as_of=None):
    return retries.retry_by_reason(linked(spark, root, *week(as_of)), as_of)


@sliceable
def retry_by_attempt(spark, root, as_of=None):
    return retries.retry_by_attempt(silver(spark, root, *week(as_of), where=is_retry(), columns=('retry_attempt', 'amount')), as_of)


@sliceable
def retry_by_delay_bucket(spark, root, as_of=None):
    return retries.retry_by_delay_bucket(linked(spark, root, *week(as_of)), as_of)


@sliceable
def retry_by_geography(spark, root, as_of=None):
    return retries.retry_by_geography(silver(spark, root, *week(as_of), where=is_retry(), columns=('retry_attempt', 'amount', 'geography')), as_of)


@sliceable
def retry_daily_trend(spark, root, as_of=None):
    return retries.retry_daily_trend(silver(spark, root, *month(as_of), where=is_retry(), columns=('retry_attempt', 'amount')), as_of)


@sliceable
def retry_insufficient_funds(spark, root, as_of=None):
    return retries.retry_insufficient_funds(linked(spark, root, *week(as_of)), as_of)


@sliceable
def blocked_retries(spark, root, as_of=None):
    return retries.blocked_retries(silver(spark, root, *week(as_of), decisions_=PROBABILITY, columns=('retry_attempt', 'decline_reason_code', 'decline_reason_description', 'amount')), as_of)


@sliceable
def retry_roi(spark, root, as_of=None):
    return retries.retry_roi(silver(spark, root, *week(as_of), where=is_retry(), columns=('retry_attempt', 'amount')), as_of)


@sliceable
def retry_by_cardholder(spark, root, as_of=None):
    return retries.retry_by_cardholder(silver(spark, root, *month(as_of), where=is_retry(), columns=('retry_attempt', 'amount', 'cardholder_id')), as_of)


@sliceable
def retry_by_merchant(spark, root, as_of=None):
    (m,) = tables(spark, root, "merchants")
    return retries.retry_by_merchant(silver(spark, root, *week(as_of), where=is_retry(), columns=('retry_attempt', 'amount', 'merchant_id')), m, as_of)


@sliceable
def retry_queue(spark, root, as_of=None):
    return retries.retry_queue(silver(spark, root, *week(as_of), decisions_=PROBABILITY, columns=('retry_attempt', 'decline_reason_code', 'decline_reason_description', 'amount', 'cardholder_id', 'merchant_id')), as_of)


@sliceable
def retry_timing_curve(spark, root):
    return retries.retry_timing_curve(linked(spark, root))


def link_retries(spark, root, as_of=None):
    (tx,) = tables(spark, root, "card_txns")
    start, end = week(as_of)
    retry_rows = valid_transactions(tx, start, end, columns=RETRY_COLUMNS, where=is_retry())
    return link_retry_rows(retry_rows, valid_transactions(retried(tx, retry_rows), columns=list(PARENT_COLUMNS)))


# --- Whole-table analyses and gold tables -------------------------------------

def decline_summary(spark, root):
    return declines.decline_summary(silver(spark, root, columns=()))


def _own_gold(spark, root, name, report):
    """Replace the gold table of one report, ``gold_<name>``, and return it."""
    from cardlens.sources.writers import publish_gold
    return publish_gold(report, f"{_workspace(spark, 'gold')}/{name}", f"gold_{name}")


def reason_distribution(spark, root):
    return _own_gold(spark, root, "reason_distribution", declines.reason_distribution(silver(spark, root, decisions_=RISK, columns=('decline_reason_code', 'decline_reason_description', 'amount', 'fraud_score'))))


def reason_mix_by_geography(spark, root):
    return declines.reason_mix_by_geography(silver(spark, root, columns=('geography', 'decline_reason_code', 'decline_reason_description')))


def reason_mix_by_category(spark, root):
    return declines.reason_mix_by_category(silver(spark, root, attributes=("merchant_category",), columns=('decline_reason_code', 'decline_reason_description', 'amount')))


def root_cause_summary(spark, root):
    return declines.root_cause_summary(silver(spark, root, columns=('decline_reason_code', 'amount', 'fraud_score', 'cardholder_id', 'merchant_id')))


def decline_recommendations(spark, root):
    return _own_gold(spark, root, "decline_recommendations", declines.decline_recommendations(
        silver(spark, root, columns=('decline_reason_code',))))


def root_cause_daily_trend(spark, root):
    return declines.root_cause_daily_trend(silver(spark, root, columns=('decline_reason_code',)))


def issuer_performance(spark, root):
    return _own_gold(spark, root, "issuer_performance", declines.issuer_performance(
        silver(spark, root, columns=('cardholder_country', 'card_network', 'processing_time_ms'))))


def underperforming_issuers(spark, root):
    return declines.underperforming_issuers(silver(spark, root, columns=('cardholder_country', 'card_network', 'processing_time_ms')))


def decline_segments(spark, root):
    return declines.decline_segments(
        silver(spark, root, decisions_=RISK, attributes=("merchant_category",), columns=('decline_reason_code', 'geography', 'amount', 'fraud_score')))


def decline_today(spark, root, as_of=None):
    return declines.decline_today(silver(spark, root, columns=('amount', 'geography', 'decline_reason_description')), as_of)


# --- Per-transaction decisions -------------------------------------------------

def recommend_solutions(spark, root):
    return decisions.recommend_solutions(silver(spark, root, decisions_=SOLUTIONS, columns=()))


def recommend_solutions_basic(spark, root):
    return decisions.recommend_solutions_basic(
        silver(spark, root, attributes=("cardholder_risk_score", "merchant_risk_score"), columns=('amount', 'fraud_score', 'requires_3ds')))


def recommend_solutions_costed(spark, root):
    return decisions.recommend_solutions_costed(silver(spark, root, decisions_=RISK, columns=('amount', 'geography')))


def composite_risk(spark, root):
    return decisions.composite_risk(silver(spark, root, decisions_=RISK, columns=()))


def approval_probability(spark, root):
    return decisions.approval_probability(silver(spark, root, decisions_=PROBABILITY, columns=()))


def classify_declines(spark, root):
    return decisions.classify_declines(silver(spark, root, columns=('decline_reason_code',)))


def retry_decision(spark, root, as_of=None):
    return decisions.retry_decision(
        silver(spark, root, None, to_instant(as_of), decisions_=PROBABILITY, columns=('decline_reason_code', 'retry_attempt')), as_of)


def retry_advice(spark, root, as_of=None):
    return decisions.retry_advice(silver(spark, root, None, to_instant(as_of), columns=('decline_reason_code', 'retry_attempt')), as_of)


def retry_triage(spark, root, as_of=None):
    return decisions.retry_triage(silver(spark, root, None, to_instant(as_of), columns=('decline_reason_code', 'retry_attempt')), as_of)


def derive_transaction_fields(spark, root):
    return decisions.derive_transaction_fields(silver(spark, root, columns=('transaction_type', 'decline_reason_code')))


def expand_retry_candidates(spark, root):
    return decisions.expand_retry_candidates(silver(spark, root, columns=('retry_attempt', 'decline_reason_code')))


def solution_economics(spark, root):
    return decisions.solution_economics(silver(spark, root, columns=('payment_solutions_applied',)))


def baseline_approval(spark, root, by: str = "geography"):
    return decisions.baseline_approval(silver(spark, root, columns=('amount', 'geography', 'transaction_type', 'hour_of_day', 'is_weekend')), by)


def check_transaction_constraints(spark, root, mode="split"):
    """Write transactions to bronze and quarantine by the bronze rules; the rows that broke one.

    With ``mode="fail"`` nothing is written if any row breaks a rule.
    """
    from cardlens.sources.writers import write_checked
    (tx,) = tables(spark, root, "card_txns")
    return constraint_violations(write_checked(tx, _workspace(spark, "checked") + "/card_txns", mode)[1])


# --- Screening and profiles ----------------------------------------------------

def fraud_screen(spark, root):
    (signals,) = tables(spark, root, "fraud_signals")
    return screening.fraud_screen(silver(spark, root, columns=('amount', 'geography')), signals)


def aml_screen(spark, root):
    s, ch, m = tables(spark, root, "aml_screenings", "cardholders", "merchants")
    return screening.aml_screen(s, ch, m)


def velocity_by_merchant(spark, root):
    from cardlens.operators.velocity import velocity_features as velocity
    counts = velocity(silver(spark, root, columns=("merchant_id",)), key="merchant_id", keep_key=True)
    return counts.select("transaction_id", "merchant_id", counts["velocity_1h"].alias("merchant_velocity_1h"),
                         counts["velocity_24h"].alias("merchant_velocity_24h"))


def fraud_signal_drift(spark, root):
    (signals,) = tables(spark, root, "fraud_signals")
    return monitoring.fraud_signal_drift(silver(spark, root, columns=("fraud_score",)), signals)


def aml_rescreen_queue(spark, root, as_of=None, max_age_days: int = 30):
    s, ch, m = tables(spark, root, "aml_screenings", "cardholders", "merchants")
    return monitoring.aml_rescreen_queue(s, ch, m, to_instant(as_of), max_age_days)


def compromised_merchants(spark, root):
    return monitoring.compromised_merchants(
        silver(spark, root, columns=("merchant_id", "cardholder_id", "decline_reason_code")))


def sliced_dashboard(spark, root, first_date="2025-09-28", last_date="2025-10-05",
                     geographies=monitoring.SLICE_GEOGRAPHIES):
    """Overview of a range of dates (both included) and a set of geographies."""
    return monitoring.sliced_dashboard(
        silver(spark, root, columns=("geography", "amount", "processing_time_ms", "decline_reason_description")),
        date.fromisoformat(str(first_date)), date.fromisoformat(str(last_date)), geographies)


def measured_solution_lift(spark, root):
    return monitoring.measured_solution_lift(silver(spark, root, columns=(
        "payment_solutions_applied", "geography", "transaction_type", "amount", "fraud_score")))


def retry_policy_backtest(spark, root):
    """Success of the retries that followed each retry policy, came too early for it or went against it."""
    tx, ch, m = tables(spark, root, "card_txns", "cardholders", "merchants")
    made = valid_transactions(tx, columns=["original_transaction_id", "timestamp", "is_approved", "amount"], where=is_retry())
    facts = fact_columns(("decline_reason_code", "retry_attempt"), PROBABILITY)
    parents = valid_transactions(retried(tx, made), columns=facts, where=~tx["is_approved"])
    return monitoring.retry_policy_backtest(made, decorate(parents, ch, m, PROBABILITY))


def feature_drift(spark, root, as_of=None):
    """How far each input of the approval model moved from the week before last to the last week."""
    from cardlens.ml import features as X
    start, end = rolling_bounds(as_of, days=14)
    rows = silver(spark, root, start, end, decisions_=RISK, attributes=X.APPROVAL_ATTRIBUTES, columns=X.APPROVAL_FACT_COLUMNS)
    middle = rolling_bounds(as_of, days=7)[0]
    return monitoring.feature_drift(rows.where(rows["timestamp"] > start), middle)


def payment_outcomes(spark, root):
    """Every payment followed through its whole tree of retries."""
    links = monitoring.first_attempts(spark, silver(spark, root, columns=("original_transaction_id",)))
    return monitoring.payment_outcomes(silver(spark, root, columns=("amount", "decline_reason_code")), links)


def churn_after_decline(spark, root, as_of=None, horizon_days: float = 14):
    """How many cardholders paid again after a declined payment, against those after an approved one."""
    links = monitoring.first_attempts(spark, silver(spark, root, columns=("original_transaction_id",)))
    payments = monitoring.payment_outcomes(
        silver(spark, root, columns=("amount", "decline_reason_code", "cardholder_id")), links, kept=("cardholder_id",))
    return behaviour.churn_after_decline(payments, to_instant(as_of), timedelta(days=horizon_days))


def issuer_anomalies(spark, root, threshold: float = 0.001):
    """Hours in which an issuer country and card network approved improbably little, and since when."""
    from cardlens.plans.incidents import issuer_anomalies as anomalies
    return anomalies(silver(spark, root, columns=("cardholder_country", "card_network")), threshold)


def merchant_risk_profile(spark, root):
    (m,) = tables(spark, root, "merchants")
    return screening.merchant_risk_profile(m)


def data_quality_report(spark, root):
    return profiles.data_quality_report(*tables(spark, root, "card_txns", "cardholders", "merchants"))


def cardholder_profile(spark, root):
    return profiles.cardholder_profile(*tables(spark, root, "cardholders"))


def merchant_profile(spark, root):
    return profiles.merchant_profile(*tables(spark, root, "merchants"))


# --- Business KPIs -------------------------------------------------------------

def kpi_overview(spark, root, as_of=None):
    return business.kpi_overview(silver(spark, root, *midnight_bounds(as_of, 7), columns=('amount', 'processing_time_ms')), as_of)


def kpi_daily_trend(spark, root, as_of=None):
    return business.kpi_daily_trend(silver(spark, root, *midnight_bounds(as_of, 30), columns=()), as_of)


def kpi_geography(spark, root, as_of=None):
    return business.kpi_geography(silver(spark, root, *midnight_bounds(as_of, 7), columns=('geography',)), as_of)


def period_metrics(spark, root, as_of=None, period_days: float = 7, geography=None):
    mid, end = rolling_bounds(as_of, days=period_days)
    return business.period_metrics(silver(spark, root, mid - (end - mid), end, columns=('amount', 'geography', 'payment_solutions_applied')), as_of, period_days, geography)


def reason_drilldown(spark, root, code=None, min_count: int = 100):
    return business.reason_drilldown(silver(spark, root, columns=('decline_reason_code', 'geography', 'amount')), code, min_count)


def recovery_potential(spark, root):
    return business.recovery_potential(silver(spark, root, columns=('decline_reason_code', 'decline_reason_description', 'amount')))


def retry_impact(spark, root, as_of=None):
    return business.retry_impact(silver(spark, root, *midnight_bounds(as_of, 1), columns=('decline_reason_code', 'amount')), as_of)


def uplift_by_segment(spark, root, by: str = "geography", as_of=None):
    return business.uplift_by_segment(silver(spark, root, *month(as_of), columns=('amount', 'geography')), by, as_of)


def roi_by_segment(spark, root, by: str = "geography", as_of=None):
    return business.roi_by_segment(silver(spark, root, *month(as_of), columns=('amount', 'geography')), by, as_of)


def uplift_what_if(spark, root, as_of=None, uplift: float = 0.05):
    return business.uplift_what_if(silver(spark, root, *month(as_of), columns=('amount',)), as_of, uplift)


def threshold_alerts(spark, root):
    return business.threshold_alerts(silver(spark, root, columns=('processing_time_ms', 'decline_reason_code')))


# --- Per-cardholder features ------------------------------------------------------

def velocity_features(spark, root):
    from cardlens.operators.velocity import velocity_features as velocity
    return velocity(silver(spark, root, columns=("cardholder_id",)))


def history_features(spark, root):
    """Fill the feature store with what was known just before each transaction.

    Published as ``transaction_history_features``.
    """
    from cardlens.sources.tables import register_table
    path = _workspace(spark, "features") + "/transaction_history"
    behaviour.history_features(silver(spark, root, columns=("cardholder_id", "merchant_id", "amount"))).write.parquet(path)
    register_table(spark, "transaction_history_features", path)
    return spark.read.parquet(path)


def update_cardholder_stats(spark, root):
    """Fold the transactions that arrived since the last run into the cardholder dimension.

    Publishes the merged dimension as ``cardholders_current`` and returns its statistics.
    """
    from cardlens.operators.cardholder_stats import STATISTICS, merge_into_dimension
    from cardlens.sources.writers import overwrite_dimension
    from cardlens.streaming import flows, statistics
    base = _source_workspace(spark, "cardholder-stats", root)
    (ch,) = tables(spark, root, "cardholders")
    statistics.fold_arrivals(flows.stream_table(spark, root, "card_txns", max_files_per_trigger=None), ch, base,
                             available_now=True).awaitTermination()
    merged = merge_into_dimension(ch, statistics.current(spark, base))
    return overwrite_dimension(merged, "cardholder_id", _workspace(spark, "dim") + "/cardholders_current",
                               "cardholders_current").select("cardholder_id", *STATISTICS)


# --- Table jobs: silver, gold, dimensions, layout --------------------------------

def _workspace(spark, name):
    from cardlens.session import workspace
    return workspace(spark, name)


def _source_workspace(spark, name, source):
    from cardlens.session import source_workspace
    return source_workspace(spark, name, source)


def build_silver(spark, root):
    """Batch build of silver, written partitioned by event date, read back."""
    from cardlens.plans.silver import build_silver as build
    from cardlens.sources.writers import write_by_date
    tx, ch, m = tables(spark, root, "card_txns", "cardholders", "merchants")
    path = _workspace(spark, "silver") + "/silver"
    write_by_date(build(valid_transactions(tx), ch, m), path)
    return spark.read.parquet(path)


def publish_decline_gold(spark, root):
    """Overwrite the three decline gold tables; returns each table's name and row count."""
    from pyspark.sql import functions as F
    from cardlens.sources.writers import publish_gold
    s = silver(spark, root, decisions_=RISK, columns=(
        "decline_reason_code", "decline_reason_description", "amount", "fraud_score",
        "cardholder_country", "card_network", "processing_time_ms"))
    base = _workspace(spark, "gold")
    written = {
        "gold_reason_distribution": publish_gold(declines.reason_distribution(s), f"{base}/reason_distribution",
                                                 "gold_reason_distribution"),
        "gold_decline_recommendations": publish_gold(declines.decline_recommendations(s),
                                                     f"{base}/decline_recommendations",
                                                     "gold_decline_recommendations"),
        "gold_issuer_performance": publish_gold(declines.issuer_performance(s), f"{base}/issuer_performance",
                                                "gold_issuer_performance"),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("gold_table"), "rows")
             for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("gold_table")


def load_cardholders(spark, root):
    from cardlens.sources.writers import overwrite_dimension
    (ch,) = tables(spark, root, "cardholders")
    return overwrite_dimension(ch, "cardholder_id", _workspace(spark, "dim") + "/cardholders", "dim_cardholders")


def load_merchants(spark, root):
    from cardlens.sources.writers import overwrite_dimension
    (m,) = tables(spark, root, "merchants")
    return overwrite_dimension(m, "merchant_id", _workspace(spark, "dim") + "/merchants", "dim_merchants")


def cluster_transactions(spark, root, target_rows_per_file: int = 1_000_000):
    from cardlens.sources.tables import CARD_TXNS_SCHEMA, read_path
    from cardlens.sources.writers import cluster_table
    (tx,) = tables(spark, root, "card_txns")
    path = _workspace(spark, "clustered") + "/card_txns"
    cluster_table(tx, ["timestamp", "cardholder_id", "merchant_id"], path, target_rows_per_file)
    return read_path(spark, path, CARD_TXNS_SCHEMA)


def cluster_dimensions(spark, root, target_rows_per_file: int = 1_000_000):
    """Rewrite both dimensions clustered by id; returns the rows stored under each id."""
    from pyspark.sql import functions as F
    from cardlens.sources.writers import cluster_table
    base, found = _workspace(spark, "clustered"), None
    for name, key in (("cardholders", "cardholder_id"), ("merchants", "merchant_id")):
        (rows,) = tables(spark, root, name)
        cluster_table(rows, [key], f"{base}/{name}", target_rows_per_file)
        ids = spark.read.schema(rows.schema).parquet(f"{base}/{name}").groupBy(F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("stored_rows")).select(F.lit(name).alias("table_name"), "id", "stored_rows")
        found = ids if found is None else found.unionByName(ids)
    return found


def anonymize_transactions(spark, root, least: int = 10, secret: str | None = None):
    """Write transactions for sharing outside: pseudonyms, and profiles that ``least`` cardholders share."""
    from cardlens.plans import privacy
    (ch,) = tables(spark, root, "cardholders")
    rows = silver(spark, root, columns=("cardholder_id", *privacy.SHARED_COLUMNS))
    path = _workspace(spark, "shared") + "/transactions"
    privacy.anonymize_transactions(rows, ch, least, secret).write.parquet(path)
    return spark.read.parquet(path)


def erase_cardholders(spark, root, cardholder_ids: list[str] | None = None):
    """Remove cardholders, by default the inactive ones, from every table that names them.

    The tables are written anew, together in a new folder, and silver is built from them. The result
    lists what was removed. The source stays as it is; the owner deletes it once the new folder serves.
    """
    from pyspark.sql import functions as F
    from cardlens.plans import privacy
    from cardlens.plans.silver import build_silver as build
    from cardlens.sources.tables import read_path, register_table, table_path
    from cardlens.sources.writers import write_by_date
    base = _workspace(spark, "without-erased")
    ch, m = tables(spark, root, "cardholders", "merchants")
    asked = (ch.where(~F.col("is_active")).select("cardholder_id") if cardholder_ids is None
             else spark.createDataFrame([(i,) for i in cardholder_ids], "cardholder_id string"))
    asked.distinct().write.parquet(f"{base}/requests")
    erased = spark.read.parquet(f"{base}/requests")
    for name in privacy.CARDHOLDER_TABLES:
        rows = read_path(spark, table_path(root, name))
        privacy.without_cardholders(rows, name, erased).write.parquet(table_path(base, name))
        privacy.erased_rows(rows, name, erased).write.mode("append").parquet(f"{base}/erased")
    tx, ch = tables(spark, base, "card_txns", "cardholders")
    write_by_date(build(valid_transactions(tx), ch, m), f"{base}/silver")
    register_table(spark, "silver_without_erased", f"{base}/silver")
    return spark.read.parquet(f"{base}/erased").orderBy("table_name", "cardholder_id")


def export_transactions_csv(spark, root):
    from cardlens.sources.writers import export_csv, read_csv_text
    (tx,) = tables(spark, root, "card_txns")
    path = _workspace(spark, "export") + "/card_txns_csv"
    export_csv(tx, path)
    return read_csv_text(spark, path)


def ingest_transaction_feed(spark, root):
    """Type the feed as a checkpointed stream into bronze (by event date) and quarantine.

    Both tables belong to the source; a later call appends only what arrived since.
    """
    from cardlens.streaming import flows
    from cardlens.sources.feed import accepted, rejected, type_feed
    from cardlens.sources.tables import CARD_TXNS_SCHEMA, read_path, register_table
    base = _source_workspace(spark, "ingest", root)
    feed = flows.stream_table(spark, root, "txn_feed")
    typed = type_feed(feed)
    for q in (
        flows.start(accepted(typed), f"{base}/bronze", f"{base}/_checkpoints/bronze",
                    flows.SILVER_TRIGGER, True, partition_by=["event_date"]),
        flows.start(rejected(typed), f"{base}/quarantine", f"{base}/_checkpoints/quarantine",
                    flows.SILVER_TRIGGER, True),
    ):
        q.awaitTermination()
    register_table(spark, "bronze_transactions", f"{base}/bronze")
    cols = [f.name for f in CARD_TXNS_SCHEMA.fields]
    return spark.read.parquet(f"{base}/bronze").select(*cols, "event_date").distinct()


def _silver_stream_to(spark, root, basic=False):
    """Bring the silver table of this source up to date and return its path.

    Folder and checkpoint belong to the source, so every later call, and every gold stream, goes on
    from where the last one stopped.
    """
    from cardlens.streaming import flows
    base = _source_workspace(spark, "silver-basic" if basic else "silver", root)
    ch, m = tables(spark, root, "cardholders", "merchants")
    build = flows.silver_basic_rows if basic else flows.silver_rows
    arrivals = flows.stream_table(spark, root, "card_txns", max_files_per_trigger=None)
    flows.append_each_once(arrivals, lambda tx: build(tx, ch, m), f"{base}/silver",
                           f"{base}/_checkpoints/silver", flows.SILVER_TRIGGER, True).awaitTermination()
    return f"{base}/silver"


def stream_silver(spark, root):
    return spark.read.parquet(_silver_stream_to(spark, root))


def stream_silver_basic(spark, root):
    return spark.read.parquet(_silver_stream_to(spark, root, basic=True))


def stream_new_transactions(spark, root, since="2025-10-01T00:00:00+00:00"):
    from cardlens.streaming import flows
    from cardlens.sources.tables import CARD_TXNS_SCHEMA
    base = _source_workspace(spark, "stream-new", f"{root} {since}")
    q = flows.start(flows.new_arrivals(flows.stream_table(spark, root, "card_txns"), since),
                    f"{base}/out", f"{base}/_checkpoints/out", flows.SILVER_TRIGGER, True)
    q.awaitTermination()
    return spark.read.schema(CARD_TXNS_SCHEMA).parquet(f"{base}/out")


def _gold_stream(spark, root, name, build, basic=False, trigger=None):
    from cardlens.streaming import flows
    base = _source_workspace(spark, f"stream-{name}", root)
    silver_path = _silver_stream_to(spark, root, basic=basic)
    source = flows.stream_source(spark, silver_path, spark.read.parquet(silver_path).schema,
                                 max_files_per_trigger=None)
    q = flows.start(build(source), f"{base}/{name}", f"{base}/_checkpoints/{name}",
                    trigger or flows.GOLD_TRIGGER, True)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/{name}")


def stream_approval_by_geography(spark, root):
    from cardlens.streaming import flows
    return _gold_stream(spark, root, "approval_by_geography", flows.approval_by_geography_windows
                        ).orderBy("window_start", "geography")


def stream_approval_by_solution(spark, root):
    from cardlens.streaming import flows
    return _gold_stream(spark, root, "approval_by_solution", flows.approval_by_solution_windows
                        ).orderBy("window_start", "solution")


def stream_decline_analysis(spark, root):
    from cardlens.streaming import flows
    return _gold_stream(spark, root, "decline_analysis", flows.decline_analysis_windows).orderBy(
        "window_start", "decline_reason_code", "decline_reason_description", "geography")


def stream_approval_latency(spark, root):
    from cardlens.streaming import flows
    return _gold_stream(spark, root, "approval_latency", flows.approval_latency_windows, basic=True,
                        trigger=flows.BASIC_GOLD_TRIGGER).orderBy("window_start", "geography")


def stream_decline_reach(spark, root):
    from cardlens.streaming import flows
    return _gold_stream(spark, root, "decline_reach", flows.decline_reach_windows, basic=True,
                        trigger=flows.BASIC_GOLD_TRIGGER).orderBy(
        "window_start", "decline_reason_code", "decline_reason_description")


def stream_live_approval(spark, root):
    from cardlens.streaming import flows
    base = _source_workspace(spark, "stream-live", root)
    silver_path = _silver_stream_to(spark, root)
    source = flows.stream_source(spark, silver_path, spark.read.parquet(silver_path).schema,
                                 max_files_per_trigger=None)
    flows.append_changes(flows.live_approval(source), f"{base}/live", f"{base}/_checkpoints/live", True).awaitTermination()
    return flows.latest_changes(spark.read.parquet(f"{base}/live"), ["window_start", "geography"]).orderBy(
        "window_start", "geography")


def restate_late_windows(spark, root):
    """Correct figures of 5-minute windows that late transactions missed, in a table beside the published ones."""
    from cardlens.sources.writers import publish_gold
    from cardlens.streaming import flows
    tx, ch, m = tables(spark, root, "card_txns", "cardholders", "merchants")
    rows = valid_transactions(tx, columns=fact_columns(("geography", "ingested_at"), PROBABILITY))
    corrected = flows.corrected_geography_windows(decorate(flows.touched_by_late_rows(rows), ch, m, PROBABILITY))
    return publish_gold(corrected.orderBy("window_start", "geography"),
                        f"{_source_workspace(spark, 'late-windows', root)}/corrections", "gold_geography_corrections")


# --- Models ----------------------------------------------------------------------

def _approval_rows(spark, root, start=None, end=None):
    from cardlens.ml import features as X
    s = silver(spark, root, start, end, decisions_=RISK, attributes=X.APPROVAL_ATTRIBUTES,
               columns=X.APPROVAL_FACT_COLUMNS)
    return X.approval_features(s)


def approval_features(spark, root, as_of=None):
    return _approval_rows(spark, root, *midnight_bounds(as_of, 7))


def _retry_rows(spark, root):
    from cardlens.ml import features as X
    from cardlens.operators import enrich as E
    ch, m = tables(spark, root, "cardholders", "merchants")
    wanted = {"cardholder_risk_score", "merchant_risk_score", "cardholder_approval_rate",
              "merchant_approval_rate", "account_age_months"}
    return X.retry_features(E.enrich(linked(spark, root), ch, m, wanted))


def retry_features(spark, root):
    return _retry_rows(spark, root)


def _trained_approval(spark, root, as_of=None):
    from cardlens.ml import training as T
    return T.train_approval(_approval_rows(spark, root, *midnight_bounds(as_of, 7)))


def train_approval_model(spark, root, as_of=None):
    from cardlens.ml.registry import save_model
    from cardlens.ml import training as T
    tm = _trained_approval(spark, root, as_of)
    save_model(spark, root, "approval", tm)
    return T.metrics_frame(spark, tm.metrics)


def train_routing_model(spark, root, as_of=None):
    from pyspark.sql import functions as F
    from cardlens.ml.registry import save_model
    from cardlens.ml import features as X, training as T
    rows = X.solution_success(_approval_rows(spark, root, *midnight_bounds(as_of, 7)))
    tm = T.train_routing(rows)
    save_model(spark, root, "routing", tm)
    return tm.test.select("transaction_id", F.col("score").alias("routing_score"),
                          T.solutions_from_score(F.col("score")).alias("recommended_solutions"))


def train_risk_model(spark, root, as_of=None):
    from cardlens.ml.registry import save_model
    from cardlens.ml import training as T
    tm = T.train_risk(_approval_rows(spark, root, *midnight_bounds(as_of, 7)))
    save_model(spark, root, "risk", tm)
    return T.metrics_frame(spark, tm.metrics)


def train_retry_model(spark, root):
    from cardlens.ml.registry import save_model
    from cardlens.ml import training as T
    tm = T.train_retry(_retry_rows(spark, root))
    save_model(spark, root, "retry", tm)
    return T.metrics_frame(spark, tm.metrics)


def train_fraud_model(spark, root):
    """Train the fraud model; returns its ranking quality and how its alarms would have done."""
    from cardlens.ml.registry import save_model
    from cardlens.ml import training as T
    tm = T.train_fraud(_fraud_rows(spark, root))
    save_model(spark, root, "fraud", tm)
    return T.metrics_frame(spark, tm.metrics)


def _fraud_rows(spark, root):
    from cardlens.ml import features as X
    rows = silver(spark, root, attributes=("cardholder_avg_amount",), columns=X.FRAUD_FACT_COLUMNS)
    return X.fraud_features(rows, velocity_features(spark, root))


def _saved_approval_model(spark, root, as_of=None):
    """The approval model saved last for this source; trained first if there is none."""
    from cardlens.ml.registry import load_model
    return load_model(spark, root, "approval", lambda: _trained_approval(spark, root, as_of))


def score_approval(spark, root, as_of=None):
    from pyspark.sql import functions as F
    from cardlens.ml import training as T
    model = _saved_approval_model(spark, root, as_of)
    return T.score(model, _approval_rows(spark, root), "approval_score").select(
        "transaction_id", F.col("approval_score"))


def model_impact(spark, root, as_of=None):
    from pyspark.sql import functions as F
    from cardlens.functions import rules
    from cardlens.ml import training as T
    model = _saved_approval_model(spark, root, as_of)
    scored = T.score(model, _approval_rows(spark, root), "approval_score")
    gain = F.lit(0.15) * rules.count_if(F.col("approval_score") > 0.8) / F.count(F.lit(1))
    agg = scored.agg(F.avg(F.col("target_approved").cast("double")).alias("baseline_rate"),
                     gain.alias("gain"))
    extra = F.floor(F.col("gain") * 1_000_000).cast("long")
    return agg.select("baseline_rate", "gain", (F.col("baseline_rate") + F.col("gain")).alias("new_rate"),
                      extra.alias("extra_approvals"), (extra * 100.0).alias("extra_revenue"))


def model_report(spark, root, as_of=None):
    """Feature importances and test metric of the saved models; missing ones are trained first."""
    from cardlens.ml import features as X, registry, training as T
    from concurrent.futures import ThreadPoolExecutor
    rows = _approval_rows(spark, root, *midnight_bounds(as_of, 7))
    fits = {
        "approval": lambda: T.train_approval(rows),
        "routing": lambda: T.train_routing(X.solution_success(rows)),
        "risk": lambda: T.train_risk(rows),
        "retry": lambda: T.train_retry(_retry_rows(spark, root)),
    }
    saved = {r["model"] for r in registry.latest_versions(spark, root).select("model").collect()}
    missing = [name for name in fits if name not in saved]
    if missing:
        # The fits are independent Spark jobs; driver threads let them share the cluster.
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            trained = list(pool.map(lambda name: fits[name](), missing))
        for name, model in zip(missing, trained):
            registry.save_model(spark, root, name, model)
    return registry.importance_report(registry.latest_versions(spark, root)).orderBy("model", "rank")


def score_retries(spark, root, as_of=None):
    from pyspark.sql import functions as F
    from cardlens.functions import rules
    from cardlens.ml import features as X, training as T
    from cardlens.ml.registry import load_model
    from cardlens.operators import enrich as E
    model = load_model(spark, root, "retry", lambda: T.train_retry(_retry_rows(spark, root)))
    start, end = midnight_bounds(as_of, 1)
    ch, m = tables(spark, root, "cardholders", "merchants")
    (tx,) = tables(spark, root, "card_txns")
    declined = valid_transactions(tx, start, end, where=~F.col("is_approved"))
    wanted = {"cardholder_risk_score", "merchant_risk_score", "cardholder_approval_rate",
              "merchant_approval_rate", "account_age_months"}
    enriched = E.enrich(declined, ch, m, wanted)
    candidates = X.retry_candidates_24h(enriched)
    scored = T.score(model, candidates, "retry_success_probability")
    keyed = declined.select("transaction_id", "timestamp", "decline_reason_code").join(
        scored.select("transaction_id", "retry_attempt", "retry_success_probability"), "transaction_id")
    h = rules.whole_hours_between(F.col("timestamp"), F.lit(end))
    out = rules.retry_decision(F.col("decline_reason_code"), F.col("retry_attempt") - 1,
                               F.col("retry_success_probability"), h)
    return keyed.select("transaction_id", "retry_success_probability",
                        out["should_retry"].alias("should_retry"),
                        out["recommended_delay_hours"].alias("recommended_delay_hours"))


def stream_score_approval(spark, root, as_of=None):
    """Score transactions with the saved approval model as they reach streaming silver, each once."""
    from cardlens.ml import features as X, training as T
    from cardlens.streaming import flows
    model = _saved_approval_model(spark, root, as_of)
    base = _source_workspace(spark, "stream-score", root)
    silver_path = _silver_stream_to(spark, root)
    source = flows.stream_source(spark, silver_path, spark.read.parquet(silver_path).schema, max_files_per_trigger=None)
    scored = T.score(model, X.approval_features(source), "approval_score").select("transaction_id", "approval_score")
    q = flows.start(scored, f"{base}/scores", f"{base}/_checkpoints/scores", flows.SILVER_TRIGGER, True)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/scores")


# --- Dashboards ---------------------------------------------------------------------

# Refresh interval (minutes) of each dashboard.
DASHBOARD_SCHEDULE = {"approvals": 5, "declines": 5, "retries": 10}


def dashboard_refresh(spark, root, as_of=None):
    """Refresh the three dashboards from one silver snapshot.

    Silver is built once (valid, de-duplicated, fully decorated), written
    partitioned by event date, and every report reads that snapshot, so the
    look-back filters prune partitions and no report repeats the joins.
    Each report is published under the gold folder; returns one row per
    report with its dashboard, refresh interval and row count.
    """
    from pyspark.sql import functions as F
    from cardlens.plans.silver import build_silver as build
    from cardlens.sources.writers import publish_gold, write_by_date
    tx, ch, m = tables(spark, root, "card_txns", "cardholders", "merchants")
    base = _workspace(spark, "dashboards")
    write_by_date(build(valid_transactions(tx), ch, m), f"{base}/silver")
    snap = spark.read.parquet(f"{base}/silver")
    parents = snap.select("transaction_id", "timestamp", "decline_reason_code", "decline_reason_description",
                          "hour_of_day", "day_of_week", "day_of_month", "is_weekend")
    link = link_to_parent(snap.where(is_retry()), parents)
    reports = {
        "approvals": {n: getattr(approvals, n)(snap, as_of) for n in (
            "approval_overview", "approval_hourly_trend", "approval_by_geography", "approval_by_solution",
            "approval_by_category", "approval_by_network", "approval_by_type", "approval_by_hour_of_day",
            "high_risk_approved", "low_risk_declined", "approval_by_3ds", "approval_by_border")},
        "declines": {n: getattr(declines, n)(snap, as_of) for n in (
            "decline_overview", "decline_reason_share", "decline_daily_trend", "decline_geography_share",
            "decline_by_category", "decline_by_hour_of_day", "decline_week_heatmap",
            "decline_root_cause_share", "decline_by_issuer", "recoverable_declines",
            "decline_by_risk_band")},
        "retries": {n: getattr(retries, n)(snap, as_of) for n in (
            "retry_overview", "retry_by_attempt", "retry_by_geography", "retry_daily_trend",
            "blocked_retries", "retry_roi", "retry_by_cardholder", "retry_queue")},
    }
    reports["declines"]["top_declining_merchants"] = declines.top_declining_merchants(snap, m, as_of)
    reports["retries"]["retry_by_merchant"] = retries.retry_by_merchant(snap, m, as_of)
    for n in ("retry_by_reason", "retry_by_delay_bucket", "retry_insufficient_funds"):
        reports["retries"][n] = getattr(retries, n)(link, as_of)
    # The reports are independent Spark jobs over one snapshot; submitting them from a few driver
    # threads lets the scheduler run them side by side instead of one after another.
    from concurrent.futures import ThreadPoolExecutor
    tasks = [(board, name, df) for board, items in reports.items() for name, df in items.items()]

    def publish(task):
        board, name, df = task
        written = publish_gold(df, f"{base}/gold/{board}/{name}")
        return written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(board).alias("dashboard"), F.lit(name).alias("report"),
            F.lit(DASHBOARD_SCHEDULE[board]).alias("refresh_minutes"), "rows")

    with ThreadPoolExecutor(max_workers=12) as pool:
        parts = list(pool.map(publish, tasks))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("dashboard", "report")


# --- Business questions ------------------------------------------------------------

def current_approval_rate(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.current_approval_rate(silver(spark, root, *day(as_of), columns=(
        "amount", "processing_time_ms", "fraud_score")), as_of)


def approval_daily_pct(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.approval_daily_pct(silver(spark, root, *month(as_of), columns=()), as_of)


def transactions_today(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.transactions_today(silver(spark, root, *midnight_bounds(as_of, 0), columns=()), as_of)


def insufficient_funds_summary(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.insufficient_funds_summary(
        silver(spark, root, *week(as_of), columns=("decline_reason_code", "amount")), as_of)


def decline_rate_by_geography(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.decline_rate_by_geography(silver(spark, root, *week(as_of), columns=("geography",)), as_of)


def best_solution(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.best_solution(silver(spark, root, *week(as_of), decisions_=SOLUTIONS,
                                          columns=("amount",)), as_of)


def high_value_approved(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.high_value_approved(silver(spark, root, *day(as_of), decisions_=RISK + SOLUTIONS,
                                                columns=("amount", "geography")), as_of)


def approval_3ds_brief(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.approval_3ds_brief(silver(spark, root, *week(as_of), columns=("requires_3ds", "amount")),
                                        as_of)


def retry_success_rate(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.retry_success_rate(silver(spark, root, *week(as_of), where=is_retry(), columns=(
        "retry_attempt", "amount")), as_of)


def retry_recovered_revenue(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.retry_recovered_revenue(silver(spark, root, *week(as_of), where=is_retry(), columns=(
        "retry_attempt", "amount")), as_of)


def best_retry_reasons(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.best_retry_reasons(linked(spark, root, *week(as_of)), as_of)


def ticket_by_category(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.ticket_by_category(silver(spark, root, *week(as_of), attributes=("merchant_category",),
                                               columns=("amount", "merchant_id")), as_of)


def border_brief(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.border_brief(silver(spark, root, *week(as_of), columns=("is_cross_border", "fraud_score")),
                                  as_of)


def high_risk_approved_brief(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.high_risk_approved_brief(silver(spark, root, *day(as_of), decisions_=RISK + SOLUTIONS,
                                                     columns=("amount", "geography", "fraud_score")), as_of)


def risk_by_geography(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.risk_by_geography(silver(spark, root, *week(as_of), decisions_=RISK,
                                              columns=("geography",)), as_of)


def low_risk_declined_brief(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.low_risk_declined_brief(silver(spark, root, *day(as_of), decisions_=RISK + SOLUTIONS, columns=(
        "amount", "geography", "decline_reason_code", "decline_reason_description")), as_of)


def decline_cost_by_category(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.decline_cost_by_category(silver(spark, root, *week(as_of), attributes=("merchant_category",),
                                                     columns=("amount",)), as_of)


def kpi_top_reasons(spark, root, as_of=None):
    from cardlens.plans import questions
    return questions.kpi_top_reasons(silver(spark, root, *midnight_bounds(as_of, 7),
                                            columns=("decline_reason_description",)), as_of)


def reason_by_hour(spark, root):
    from cardlens.plans import questions
    return questions.reason_by_hour(silver(spark, root, columns=(
        "hour_of_day", "decline_reason_code", "decline_reason_description")))


def reason_hour_pivot(spark, root):
    from cardlens.plans import questions
    return questions.reason_hour_pivot(silver(spark, root, columns=("hour_of_day", "decline_reason_description")))


def daily_decline_rate(spark, root):
    return declines.daily_decline_rate(silver(spark, root, columns=()))
