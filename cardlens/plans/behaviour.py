"""What cardholders and merchants did before a payment, and whether cardholders came back after it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import rules
from cardlens.operators.history import on_axis, with_earlier

HOUR_MICROS = 3_600_000_000


def history_features(valid: DataFrame) -> DataFrame:
    """Per transaction, what was known of its cardholder and merchant just before it.

    Only transactions with a smaller timestamp count, so a model trained on these never sees the future.
    """
    one, approved = F.lit(1), F.when(F.col("is_approved"), 1).otherwise(0)
    rows = with_earlier(on_axis(valid, F.unix_micros("timestamp")), ["cardholder_id", "merchant_id"],
                        card_merchant_transactions=(F.sum, one))
    # Of several first payments at one instant, one stands for the newly met merchant.
    together = Window.partitionBy("cardholder_id", "merchant_id", "minute", "at").orderBy("transaction_id")
    met = (F.col("card_merchant_transactions") == 0) & (F.row_number().over(together) == 1)
    rows = with_earlier(rows.withColumn("met", met.cast("int")), ["cardholder_id"], card_transactions=(F.sum, one),
                        card_approved=(F.sum, approved), card_amount=(F.sum, F.col("amount")),
                        card_merchants=(F.sum, F.col("met")), card_last=(F.max, F.col("at")))
    rows = with_earlier(rows, ["merchant_id"], merchant_transactions=(F.sum, one), merchant_approved=(F.sum, approved))
    return rows.select(
        "transaction_id", "card_transactions",
        F.try_divide("card_approved", "card_transactions").alias("card_approval_rate"),
        F.try_divide(F.col("card_amount").cast("double"), F.col("card_transactions")).alias("card_avg_amount"),
        "card_merchants", ((F.col("at") - F.col("card_last")) / F.lit(HOUR_MICROS)).alias("hours_since_last"),
        "card_merchant_transactions", "merchant_transactions",
        F.try_divide("merchant_approved", "merchant_transactions").alias("merchant_approval_rate"))


def churn_after_decline(payments: DataFrame, as_of: datetime, horizon: timedelta = timedelta(days=14)) -> DataFrame:
    """Share of payments whose cardholder started another one within the horizon, by outcome and decline reason.

    ``payments`` has one row per payment with all its retries. Payments too recent for a whole horizon
    until ``as_of`` are not counted, but may be the return after an earlier one.
    """
    # On a reversed axis the latest earlier start is the next one.
    rows = with_earlier(on_axis(payments, -F.unix_micros("started_at")), ["cardholder_id"], following=(F.max, F.col("at")))
    outcome = F.when(F.col("first_approved"), "approved").when(F.col("finally_approved"), "recovered").otherwise("lost")
    reason = F.when(~F.col("first_approved"), F.col("first_decline_reason_code"))
    returned = F.col("at") - F.col("following") <= F.lit(horizon // timedelta(microseconds=1))
    return (rows.where(F.col("started_at") <= F.lit(as_of - horizon))
            .groupBy(outcome.alias("outcome"), reason.alias("decline_reason_code"))
            .agg(F.count(F.lit(1)).alias("payments"), rules.count_if(returned).alias("returned_payments"))
            .withColumn("return_rate", F.col("returned_payments") / F.col("payments"))
            .orderBy("outcome", "decline_reason_code"))
