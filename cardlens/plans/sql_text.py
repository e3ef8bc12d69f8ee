"""Text fragments shared by the reference SQL of the reports.

The reference SQL states, in plain DuckDB SQL over the raw tables registered
as views under their own names, what each report returns. Tests run it next
to the Spark job and compare. Half-up rounding is spelled as exact integer
arithmetic so that both engines agree to the last digit.
"""

AS_OF = "TIMESTAMPTZ '2025-10-05 23:59:59+00'"

# Valid transactions, one per transaction_id (repeats are identical copies).
VALID_TX = ("tx AS (SELECT DISTINCT * FROM card_txns WHERE amount > 0 "
            "AND fraud_score BETWEEN 0 AND 100 AND cardholder_id IS NOT NULL)")

# Cardholder and merchant attributes used by the decision columns.
DIMENSIONS = ("ch AS (SELECT DISTINCT cardholder_id, risk_score AS c_risk, historical_approval_rate AS c_rate, "
              "threeds_enrolled FROM cardholders), "
              "mer AS (SELECT DISTINCT merchant_id, risk_score AS m_risk, approval_rate AS m_rate, "
              "category AS merchant_category FROM merchants)")

# Valid transactions with the composite risk score (2 places, NULL when an input is NULL).
RISK_TX = (VALID_TX + ", " + DIMENSIONS + ", rtx AS (SELECT tx.*, ch.c_risk, ch.c_rate, ch.threeds_enrolled, "
           "mer.m_risk, mer.m_rate, mer.merchant_category, "
           "round(0.5 * tx.fraud_score + 0.3 * ch.c_risk + 0.2 * mer.m_risk, 2) AS risk "
           "FROM tx LEFT JOIN ch USING (cardholder_id) LEFT JOIN mer USING (merchant_id))")

# The main checkout policy as an ordered list.
SOLUTIONS = ("CASE WHEN len(list_filter([CASE WHEN (amount > 500 OR fraud_score > 50 OR is_cross_border) "
             "AND threeds_enrolled THEN '3DS' END, CASE WHEN fraud_score > 40 OR m_risk > 60 THEN 'Antifraud' END, "
             "CASE WHEN amount > 1000 THEN 'IDPay' END, CASE WHEN c_risk < 30 AND m_risk < 40 THEN 'NetworkToken' END, "
             "CASE WHEN c_risk < 20 AND amount > 500 THEN 'Passkey' END], lambda x: x IS NOT NULL)) = 0 "
             "THEN ['DataShareOnly'] ELSE list_filter([CASE WHEN (amount > 500 OR fraud_score > 50 OR is_cross_border) "
             "AND threeds_enrolled THEN '3DS' END, CASE WHEN fraud_score > 40 OR m_risk > 60 THEN 'Antifraud' END, "
             "CASE WHEN amount > 1000 THEN 'IDPay' END, CASE WHEN c_risk < 30 AND m_risk < 40 THEN 'NetworkToken' END, "
             "CASE WHEN c_risk < 20 AND amount > 500 THEN 'Passkey' END], lambda x: x IS NOT NULL) END")


def lookback(days: int = 0, hours: int = 0) -> str:
    """Predicate: timestamp in [as_of − span, as_of]."""
    return (f"timestamp BETWEEN {AS_OF} - INTERVAL {days} DAY - INTERVAL {hours} HOUR AND {AS_OF}")


def pct(part: str, whole: str) -> str:
    """100 × part / whole, half-up to 2 places."""
    return (f"CASE WHEN ({whole}) > 0 THEN ((20000 * CAST({part} AS HUGEINT) + ({whole})) "
            f"// (2 * CAST({whole} AS HUGEINT))) / 100.0::DOUBLE END")


def avg2(value: str) -> str:
    """Mean of a two-place value over non-NULL rows, half-up to 2 places."""
    return (f"((2 * CAST(sum({value}) * 100 AS HUGEINT) + count({value})) "
            f"// (2 * CAST(count({value}) AS HUGEINT))) / 100.0::DOUBLE")


def utc(column: str = "timestamp") -> str:
    """The UTC wall-clock time of an instant."""
    return f"({column} AT TIME ZONE 'UTC')"

# Rule-based approval probability, in exact decimals, clamped to [0, 1].
_LIST = "list_transform(string_split(payment_solutions_applied, ','), lambda x: trim(x))"
APPROVAL_PROBABILITY = (
    "CASE WHEN c_rate IS NULL OR m_rate IS NULL THEN NULL ELSE CAST(greatest(0.0, least(1.0, "
    "(CAST(c_rate AS DECIMAL(18,8)) + CAST(m_rate AS DECIMAL(18,8))) * 0.5 "
    "- 0.005 * fraud_score - CASE WHEN amount > 1000 THEN 0.05 ELSE 0 END "
    f"+ CASE WHEN coalesce(list_contains({_LIST}, '3DS'), false) THEN 0.05 ELSE 0 END "
    f"+ CASE WHEN coalesce(list_contains({_LIST}, 'NetworkToken'), false) THEN 0.15 ELSE 0 END "
    f"+ CASE WHEN coalesce(list_contains({_LIST}, 'IDPay'), false) THEN 0.12 ELSE 0 END "
    f"+ CASE WHEN coalesce(list_contains({_LIST}, 'Passkey'), false) THEN 0.20 ELSE 0 END "
    "- CASE WHEN hour_of_day < 6 OR hour_of_day > 22 THEN 0.05 ELSE 0 END "
    "- CASE WHEN is_weekend THEN 0.02 ELSE 0 END)) AS DOUBLE) END")


def whole_seconds(column: str = "timestamp") -> str:
    return f"(epoch_us({column}) // 1000000)"


def half_up_div(num: str, den: int, places: int) -> str:
    """round_half_up(num / den, places) for an integer expression num."""
    s = 10 ** places
    return (f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) * {s} + {den}) // {2 * den} "
            f"ELSE -((2 * (-({num})) * {s} + {den}) // {2 * den}) END) / {float(s)}::DOUBLE")

# Advice on a decline by its cause group, as a template over the group's column.
ADVICE = ("CASE {g} WHEN 'INSUFFICIENT_FUNDS' THEN 'Retry, 65% expected to recover' WHEN 'EXPIRED_CARD' THEN 'No retry' "
          "WHEN 'LIMIT_EXCEEDED' THEN 'Retry, 55% expected to recover' WHEN 'FRAUD_RELATED' THEN 'No retry' "
          "WHEN 'ISSUER_RESTRICTION' THEN 'Retry, 35% expected to recover' ELSE 'Retry, 25% expected to recover' END")
CAUSE_GROUP = ("CASE WHEN decline_reason_code = '51' THEN 'INSUFFICIENT_FUNDS' "
               "WHEN decline_reason_code IN ('05', '57', '62') THEN 'ISSUER_RESTRICTION' "
               "WHEN decline_reason_code IN ('41', '43', '59', '63') THEN 'FRAUD_RELATED' "
               "WHEN decline_reason_code = '54' THEN 'EXPIRED_CARD' "
               "WHEN decline_reason_code IN ('61', '65') THEN 'LIMIT_EXCEEDED' ELSE 'OTHER' END")
