"""Hours in which an issuer country and card network approved improbably little."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import rules
from cardlens.functions.binomial import chance_of_at_most

WEEK_HOURS = 168


def issuer_anomalies(valid: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Each clock hour of an issuer country and card network against the pair's own preceding week.

    ``chance`` is the probability of so few approvals at the week's rate. Transactions are counted per
    hour first, so the windows run over hours, however busy a pair is.
    """
    pair = ["issuer_country", "card_network"]
    hours = valid.groupBy(
        F.col("cardholder_country").alias("issuer_country"), F.upper(F.trim("card_network")).alias("card_network"),
        F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), rules.count_if(F.col("is_approved")).alias("approved_transactions"))
    in_order = Window.partitionBy(*pair).orderBy("number")
    week = in_order.rangeBetween(-WEEK_HOURS, -1)

    def before(column: str):
        return F.coalesce(F.sum(column).over(week), F.lit(0))

    judged = (hours.withColumn("number", F.expr("unix_seconds(hour) div 3600"))
              .withColumn("expected_rate", (before("approved_transactions") + 1) / (before("transactions") + 2))
              .withColumn("chance", chance_of_at_most("approved_transactions", "transactions", "expected_rate"))
              .withColumn("anomalous", F.col("chance") < threshold))
    goes_on = F.lag("anomalous").over(in_order) & (F.lag("number").over(in_order) == F.col("number") - 1)
    starts = F.when(F.col("anomalous") & ~F.coalesce(goes_on, F.lit(False)), F.col("hour"))
    started = F.last("start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (judged.withColumn("start", starts)
            .withColumn("incident_start", F.when(F.col("anomalous"), started)).drop("number", "start"))
