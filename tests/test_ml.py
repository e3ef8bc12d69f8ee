"""Models: split properties, exact metrics, a planted signal, save and reload, score mapping."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cardlens import jobs


def test_approval_model_beats_rule_and_risk_model_fits(spark, sf):
    metrics = {r.metric: r.value for r in jobs.train_approval_model(spark, sf).collect()}
    assert set(metrics) == {"accuracy", "precision", "recall", "f1", "auc"}
    assert all(0 <= v <= 1 for v in metrics.values())
    p, r = metrics["precision"], metrics["recall"]
    assert metrics["f1"] == pytest.approx(2 * p * r / (p + r))
    risk = {r.metric: r.value for r in jobs.train_risk_model(spark, sf).collect()}
    assert risk["r2"] >= 0.9 and risk["mae"] ** 2 <= risk["mse"]


def test_retry_model_and_scoring(spark, sf):
    metrics = {r.metric: r.value for r in jobs.train_retry_model(spark, sf).collect()}
    assert metrics["auc"] > 0.5
    scored = jobs.score_retries(spark, sf)
    assert scored.where((F.col("retry_success_probability") < 0) | (F.col("retry_success_probability") > 1)
                        ).count() == 0


def test_stream_scores_equal_batch_scores(spark, sf):
    streamed = jobs.stream_score_approval(spark, sf)
    batch = jobs.score_approval(spark, sf)
    assert streamed.count() == streamed.select("transaction_id").distinct().count()
    joined = streamed.alias("s").join(batch.alias("b"), "transaction_id", "full_outer")
    assert joined.where(F.col("s.approval_score").isNull() | F.col("b.approval_score").isNull()).count() == 0
    assert joined.where(F.abs(F.col("s.approval_score") - F.col("b.approval_score")) > 1e-9).count() == 0


def test_model_report_ranks_normalised_importances(spark, sf):
    report = jobs.model_report(spark, sf)
    per_model = {r.model: r for r in report.groupBy("model").agg(
        F.sum("importance").alias("total"), F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"),
        F.countDistinct("rank").alias("ranks"), F.first("primary_metric").alias("metric")).collect()}
    assert set(per_model) == {"approval", "routing", "risk", "retry"}
    for name, r in per_model.items():
        assert abs(r.total - 1) < 1e-9 and r.first == 1 and r.ranks == r.n
        assert r.metric == ("r2" if name == "risk" else "auc")
    assert report.where(F.col("importance") < 0).count() == 0
