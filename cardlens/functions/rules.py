"""Column expressions for the checkout, risk, decline and retry rules.

Every function here takes and returns ``Column`` objects, so the rules run
inside Spark's generated code on the executors; no Python runs per row.
Money, scores and rates stay decimal while they are combined, so thresholds
and rounding behave exactly; results are exposed as doubles where the
published tables ask for them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions import codes


def dec(value: str | float) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def literal_map(mapping: dict) -> Column:
    """A literal MapType column from a Python dict (kept in insertion order)."""
    items = []
    for key, value in mapping.items():
        items.append(F.lit(key))
        items.append(dec(value) if isinstance(value, float) else F.lit(value))
    return F.create_map(*items)


def lookup(mapping: dict, key: Column, default=None) -> Column:
    """Map lookup with a default for unknown and NULL keys."""
    found = F.try_element_at(literal_map(mapping), key)
    if default is None:
        return found
    return F.coalesce(found, dec(default) if isinstance(default, float) else F.lit(default))


def clamp(value: Column, low, high) -> Column:
    """Clamp to [low, high]; NULL stays NULL (least/greatest would skip it)."""
    return F.when(value.isNull(), F.lit(None)).otherwise(
        F.greatest(F.least(value, dec(high) if isinstance(high, float) else F.lit(high)),
                   dec(low) if isinstance(low, float) else F.lit(low)))


# ---------------------------------------------------------------------------
# Exact half-up rounding of ratios of integers.
# ---------------------------------------------------------------------------

def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """round_half_up(num / den, places) for integral num and positive den.

    Computed in integers, (2|n|·10^p + d) div 2d, so the result does not
    depend on floating point and matches any other exact engine. NULL when
    den is NULL or 0.
    """
    scale = 10 ** places
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    total = F.abs(num) * (2 * scale) + den
    # Without the remainder the quotient is whole, and the division cannot round it up.
    q = F.floor((total - total % (den * 2)) / (den * 2))
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 × part / whole, rounded half-up (NULL when whole is 0)."""
    return half_up_ratio(part.cast("long") * 100, whole.cast("long"), places)


def cents(value: Column) -> Column:
    """A two-place amount or score as an exact integer number of hundredths."""
    return F.round(value.cast("decimal(38,2)") * 100, 0).cast("decimal(38,0)")


def avg2(value: Column) -> Column:
    """Aggregate: mean of a two-place value over non-NULL rows, half-up to 2 places."""
    c = cents(value)
    return half_up_ratio(F.sum(c), F.count(c) * 100, 2)


def mean(value: Column) -> Column:
    """Aggregate: unrounded mean as a double (NULLs skipped)."""
    return F.avg(value.cast("double"))


def round_half_up(value: Column, places: int) -> Column:
    """Half-up rounding of a decimal expression, returned as a double."""
    return F.round(value.cast("decimal(38,10)"), places).cast("double")


# ---------------------------------------------------------------------------
# Normalisation and flags.
# ---------------------------------------------------------------------------

def normalized_network(network: Column | None = None) -> Column:
    """Card network trimmed and upper-cased ('visa ' becomes 'VISA')."""
    return F.upper(F.trim(F.col("card_network") if network is None else network))


def solution_list(applied: Column) -> Column:
    """A comma list of solution names as an array of trimmed, non-empty names."""
    names = F.transform(F.split(applied, ","), lambda x: F.trim(x))
    return F.filter(names, lambda x: x != F.lit(""))


def count_if(condition: Column) -> Column:
    """Aggregate: number of rows where the condition is true (0 when none)."""
    return F.coalesce(F.sum(F.when(condition, 1).otherwise(0)), F.lit(0)).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (fractions dropped)."""
    return F.unix_timestamp(ts)


def whole_hours_between(start: Column, end: Column) -> Column:
    """(whole seconds of end − whole seconds of start) / 3600, unrounded."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(3600.0)


# ---------------------------------------------------------------------------
# Risk and approval.
# ---------------------------------------------------------------------------

def composite_risk_decimal(fraud: Column, cardholder_risk: Column, merchant_risk: Column) -> Column:
    """0.5·fraud + 0.3·cardholder risk + 0.2·merchant risk, half-up to 2 places."""
    raw = (fraud.cast("decimal(10,4)") * dec("0.5")
           + cardholder_risk.cast("decimal(10,4)") * dec("0.3")
           + merchant_risk.cast("decimal(10,4)") * dec("0.2"))
    return F.round(raw, 2).cast("decimal(10,2)")


def approval_probability(cardholder_rate: Column, merchant_rate: Column, fraud: Column,
                         amount: Column, applied: Column, hour: Column, weekend: Column) -> Column:
    """Additive approval estimate from rates, fraud, amount, applied solutions and timing."""
    names = solution_list(applied)
    lift = dec("0")
    for name, value in codes.APPLIED_SOLUTION_LIFT.items():
        lift = lift + F.when(F.coalesce(F.array_contains(names, name), F.lit(False)),
                             dec(value)).otherwise(dec("0"))
    p = ((cardholder_rate.cast("decimal(10,6)") + merchant_rate.cast("decimal(10,6)")) / 2
         - dec("0.005") * fraud.cast("decimal(10,4)")
         - F.when(amount > 1000, dec("0.05")).otherwise(dec("0"))
         + lift
         - F.when((hour < 6) | (hour > 22), dec("0.05")).otherwise(dec("0"))
         - F.when(F.coalesce(weekend, F.lit(False)), dec("0.02")).otherwise(dec("0")))
    return clamp(p.cast("decimal(20,8)"), 0, 1).cast("double")


def baseline_prior(amount: Column, geography: Column, txn_type: Column, hour: Column,
                   weekend: Column) -> Column:
    """Prior approval probability from amount, geography, type and timing."""
    p = (dec("0.85")
         - F.when(amount > 1000, dec("0.05")).otherwise(dec("0"))
         + lookup(codes.PRIOR_GEOGRAPHY_TERMS, geography, 0.0)
         + lookup(codes.PRIOR_TYPE_TERMS, txn_type, 0.0)
         - F.when((hour < 6) | (hour > 22), dec("0.05")).otherwise(dec("0"))
         - F.when(F.coalesce(weekend, F.lit(False)), dec("0.02")).otherwise(dec("0")))
    return clamp(p, 0, 1).cast("double")


def risk_band(risk: Column) -> Column:
    """Composite-risk band label; NULL risk is 'Unknown'."""
    expr = F.when(risk.isNull(), F.lit(codes.UNKNOWN_RISK_BAND))
    for bound, label in codes.RISK_BANDS:
        expr = expr.when(risk < bound, F.lit(label)) if bound is not None else expr.otherwise(F.lit(label))
    return expr


def risk_band_order(risk: Column) -> Column:
    """Ordinal of the risk band (Unknown last)."""
    expr = F.when(risk.isNull(), F.lit(len(codes.RISK_BANDS)))
    for i, (bound, _) in enumerate(codes.RISK_BANDS):
        expr = expr.when(risk < bound, F.lit(i)) if bound is not None else expr.otherwise(F.lit(i))
    return expr


# ---------------------------------------------------------------------------
# Checkout solution policies.
# ---------------------------------------------------------------------------

def _ordered_solutions(rules: list[tuple[str, Column]]) -> Column:
    picked = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return F.when(F.size(picked) == 0, F.array(F.lit(codes.FALLBACK_SOLUTION))).otherwise(picked)


def recommend_solutions(amount: Column, fraud: Column, cardholder_risk: Column,
                        merchant_risk: Column, cross_border: Column, enrolled: Column) -> Column:
    """Main checkout policy: ordered array of recommended solutions."""
    return _ordered_solutions([
        ("3DS", ((amount > 500) | (fraud > 50) | cross_border) & enrolled),
        ("Antifraud", (fraud > 40) | (merchant_risk > 60)),
        ("IDPay", amount > 1000),
        ("NetworkToken", (cardholder_risk < 30) & (merchant_risk < 40)),
        ("Passkey", (cardholder_risk < 20) & (amount > 500)),
    ])


def recommend_solutions_basic(amount: Column, fraud: Column, requires_3ds: Column,
                              cardholder_risk: Column, merchant_risk: Column) -> Column:
    """Alternate basic policy: comma-separated solution list."""
    return F.concat_ws(",", _ordered_solutions([
        ("3DS", requires_3ds | (amount > 500) | (fraud > 50)),
        ("Antifraud", fraud > 40),
        ("IDPay", amount > 1000),
        ("NetworkToken", (cardholder_risk < 50) & (merchant_risk < 50)),
        ("Passkey", (cardholder_risk < 30) & (fraud < 20)),
    ]))


def recommend_solutions_costed(amount: Column, geography: Column, risk: Column) -> Column:
    """Advisor policy: ordered array of solutions from amount, geography and risk."""
    return _ordered_solutions([
        ("3DS", (amount > 500) | (risk > 50)),
        ("NetworkToken", risk < 30),
        ("IDPay", amount > 1000),
        ("Antifraud", geography.isin("LATAM", "APAC")),
    ])


def sum_over_solutions(solutions: Column, table: dict) -> Column:
    """Exact sum of a per-solution figure over an array of solution names."""
    values = literal_map({k: float(v) for k, v in table.items()})
    return F.aggregate(solutions, dec("0").cast("decimal(12,4)"),
                       lambda acc, x: (acc + F.coalesce(F.try_element_at(values, x), dec("0")))
                       .cast("decimal(12,4)"))


# ---------------------------------------------------------------------------
# Decline taxonomy.
# ---------------------------------------------------------------------------

def reason_description(code: Column) -> Column:
    return lookup(codes.REASON_DESCRIPTIONS, code)


def root_cause(code: Column) -> Column:
    return lookup(codes.ROOT_CAUSES, code, "OTHER")


def cause_group(code: Column) -> Column:
    return lookup(codes.CAUSE_GROUPS, code, "OTHER")


def recovery_rate(group: Column) -> Column:
    return lookup(codes.GROUP_RECOVERY_RATES, group).cast("double")


def recoverability(group: Column) -> Column:
    return lookup(codes.GROUP_RECOVERABILITY, group)


def group_action(group: Column) -> Column:
    """Whether to retry a decline of this cause group, and how many such declines recover."""
    rate = F.round(recovery_rate(group) * 100).cast("int").cast("string")
    return F.when(group.isin(*codes.FINAL_GROUPS), "No retry").otherwise(
        F.concat(F.lit("Retry, "), rate, F.lit("% expected to recover")))


def reason_action(code: Column) -> Column:
    return group_action(cause_group(code))


# ---------------------------------------------------------------------------
# Retry policies. h is hours since the decline.
# ---------------------------------------------------------------------------

def retry_decision(code: Column, attempt: Column, p: Column, h: Column) -> dict[str, Column]:
    """Probability-gated retry policy: should_retry, delay (NULL for no), reason."""
    fraud = code.isin(*codes.FRAUD_CODES)
    expired = code == codes.EXPIRED_CODE
    capped = attempt >= 3
    unlikely = p < 0.30
    funds = code == codes.INSUFFICIENT_FUNDS_CODE
    lines = [
        (fraud, False, None, "Fraud-related decline; never retried"),
        (expired, False, None, "Expired card; update the card instead"),
        (capped, False, None, "Retry limit reached"),
        (unlikely, False, None, "Approval probability below 0.30"),
        (funds & (h < 24), True, 24, "Insufficient funds; retry after 24 hours"),
        (funds & (h < 72), True, 48, "Insufficient funds; retry after 48 hours"),
        (code.isin(*codes.LIMIT_CODES), True, 24, "Limit exceeded; retry after 24 hours"),
        (code.isin(*codes.ISSUER_CODES), True, 6, "Issuer decline; retry after 6 hours"),
    ]
    return _first_match(lines, (True, 24, "Standard retry after 24 hours"))


def retry_advice(code: Column, attempt: Column, h: Column) -> dict[str, Column]:
    """Advisor retry policy with an expected success rate (no probability gate)."""
    funds = code == codes.INSUFFICIENT_FUNDS_CODE
    lines = [
        (code.isin(*codes.FRAUD_CODES), False, None, 0.05),
        (code == codes.EXPIRED_CODE, False, None, 0.10),
        (attempt >= 3, False, None, 0.15),
        (funds & (h < 24), True, 24, 0.65),
        (funds & (h < 72), True, 0, 0.65),
        (funds, True, 0, 0.40),
        (code.isin(*codes.LIMIT_CODES), True, 24, 0.55),
        (code.isin(*codes.ISSUER_CODES), True, 24, 0.35),
    ]
    out = _first_match(lines, (True, 24, 0.35))
    out["expected_success_rate"] = out.pop("reason").cast("double")
    return out


def _first_match(lines, default) -> dict[str, Column]:
    retry = delay = third = None
    for cond, yes, hours, extra in lines:
        cond = F.coalesce(cond, F.lit(False))
        retry = (F.when(cond, F.lit(yes)) if retry is None else retry.when(cond, F.lit(yes)))
        delay = (F.when(cond, F.lit(hours).cast("int")) if delay is None
                 else delay.when(cond, F.lit(hours).cast("int")))
        value = dec(extra) if isinstance(extra, float) else F.lit(extra)
        third = F.when(cond, value) if third is None else third.when(cond, value)
    d_yes, d_hours, d_extra = default
    return {
        "should_retry": retry.otherwise(F.lit(d_yes)),
        "recommended_delay_hours": delay.otherwise(F.lit(d_hours).cast("int")),
        "reason": third.otherwise(dec(d_extra) if isinstance(d_extra, float) else F.lit(d_extra)),
    }


def retry_triage(code: Column, attempt: Column, h: Column) -> Column:
    """Four-way verdict: DO_NOT_RETRY, CONDITIONAL, RETRY or WAIT."""
    return (F.when(F.coalesce(cause_group(code) == "FRAUD_RELATED", F.lit(False)), "DO_NOT_RETRY")
            .when(F.coalesce(code == codes.EXPIRED_CODE, F.lit(False)), "CONDITIONAL")
            .when(attempt >= 3, "DO_NOT_RETRY")
            .when(F.coalesce((code == codes.INSUFFICIENT_FUNDS_CODE) & (h >= 24), F.lit(False)), "RETRY")
            .otherwise("WAIT"))


def retry_queue_verdict(code: Column, h: Column) -> Column:
    """When to retry a queued decline: RETRY_NOW, RETRY_IN_n_HOURS or WAIT."""
    funds = code == codes.INSUFFICIENT_FUNDS_CODE
    return (F.when(funds & (h >= 24), F.lit("RETRY_NOW"))
            .when(funds, F.concat(F.lit("RETRY_IN_"),
                                  F.floor(F.lit(24) - h).cast("long").cast("string"),
                                  F.lit("_HOURS")))
            .when(code.isin(*codes.LIMIT_CODES) & (h >= 24), F.lit("RETRY_NOW"))
            .when(code.isin(*codes.ISSUER_CODES) & (h >= 6), F.lit("RETRY_NOW"))
            .otherwise(F.lit("WAIT")))


def prior_success_rate(code: Column, delay_hours: Column) -> Column:
    """Prior retry success rate for a decline retried after a delay."""
    return (F.when(F.coalesce((code == codes.INSUFFICIENT_FUNDS_CODE) & (delay_hours >= 24), F.lit(False)), 0.65)
            .when(F.coalesce(code.isin(*codes.FRAUD_CODES), F.lit(False)), 0.05)
            .when(F.coalesce(code == codes.EXPIRED_CODE, F.lit(False)), 0.10)
            .otherwise(0.35).cast("double"))


def delay_bucket(hours: Column) -> Column:
    expr = None
    for bound, label in codes.DELAY_BUCKETS:
        if bound is None:
            expr = expr.otherwise(F.lit(label))
        else:
            expr = F.when(hours < bound, F.lit(label)) if expr is None else expr.when(hours < bound, F.lit(label))
    return expr


def delay_bucket_order(hours: Column) -> Column:
    expr = None
    for i, (bound, _) in enumerate(codes.DELAY_BUCKETS):
        if bound is None:
            expr = expr.otherwise(F.lit(i))
        else:
            expr = F.when(hours < bound, F.lit(i)) if expr is None else expr.when(hours < bound, F.lit(i))
    return expr


# ---------------------------------------------------------------------------
# Screening.
# ---------------------------------------------------------------------------

def fraud_screen_score(base: Column, amount: Column, geography: Column) -> Column:
    amount_points = F.when(amount > 1000, 10).when(amount > 500, 5).otherwise(0)
    geo_points = lookup(codes.SCREEN_GEOGRAPHY_POINTS, geography, codes.SCREEN_DEFAULT_GEOGRAPHY_POINTS)
    return F.least(base.cast("decimal(10,2)") + amount_points + geo_points, dec("100")).cast("double")


def fraud_screen_verdict(score: Column, card_testing: Column, takeover: Column, synthetic: Column) -> Column:
    flagged = (F.coalesce(card_testing, F.lit(False)) | F.coalesce(takeover, F.lit(False))
               | F.coalesce(synthetic, F.lit(False)))
    return (F.when(score.isNull(), F.lit(None))
            .when((score > 80) | flagged, "DECLINE")
            .when(score > 60, "REVIEW")
            .when(score > 40, "CHALLENGE")
            .otherwise("APPROVE"))


def high_risk_jurisdiction(country: Column) -> Column:
    return F.coalesce(country.isin(*codes.HIGH_RISK_COUNTRIES), F.lit(False))


def aml_status(ofac: Column, un: Column, eu: Column, pep: Column, jurisdiction: Column,
               score: Column) -> Column:
    def t(c):
        return F.coalesce(c, F.lit(False))
    return (F.when(t(ofac) | t(un) | t(eu), "BLOCKED")
            .when(t(pep) | t(jurisdiction) | t(score > 80), "ENHANCED_DUE_DILIGENCE")
            .when(t(score > 50), "STANDARD_DUE_DILIGENCE")
            .otherwise("CLEAR"))


def aml_severity(status: Column) -> Column:
    """0 for the most severe status, larger for milder ones."""
    expr = None
    for i, name in enumerate(codes.AML_STATUS_ORDER):
        expr = F.when(status == name, i) if expr is None else expr.when(status == name, i)
    return expr


def aml_status_name(severity: Column) -> Column:
    """The status named by a severity from ``aml_severity``."""
    return lookup({i: name for i, name in enumerate(codes.AML_STATUS_ORDER)}, severity)


def merchant_derived_risk(mcc: Column, age_months: Column, size: Column) -> Column:
    score = (F.lit(50)
             + F.when(F.coalesce(mcc.isin(*codes.HIGH_RISK_MCCS), F.lit(False)), 30).otherwise(0)
             + F.when(age_months < 12, 15).when(age_months > 60, -10).otherwise(0)
             + F.when(size == "ENTERPRISE", -15).when(size == "SMALL", 10).otherwise(0))
    return clamp(score, 0, 100).cast("int")


def implied_approval_rate(risk: Column) -> Column:
    rate = dec("0.90") - risk.cast("decimal(10,4)") / 200
    return F.round(clamp(rate, 0.50, 0.99), 4).cast("double")
