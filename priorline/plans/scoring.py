"""Ranked evaluation of the production scorecard's logged scores.

The scored table pairs each anchor's outcome with the score logged for that
same advance. Every metric here reads it; none sorts it in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.functions.timefn import month_start
from priorline.operators.metrics import (
    average_precision as ap_metric,
    classification_report as report_metric,
    confusion_counts as confusion_metric,
    precision_at_k as pak_metric,
    precision_at_k_by_bins,
    score_bin,
    top_ranked,
)
from priorline.plans.anchors import build_anchors
from priorline.sources.tables import LendingInputs, load_inputs

# Scores above this predict repayment.
THRESHOLD = 0.5


def build_scored(inputs: LendingInputs, anchors: DataFrame | None = None) -> DataFrame:
    """Anchors with a non-NULL logged score for the anchor advance.

    Keeps ``underwritten_at`` for per-month evaluations.
    """
    anchors = build_anchors(inputs) if anchors is None else anchors
    scores = inputs.decision_scores.where(F.col("score").isNotNull()).select("advance_id", "score", "model_version")
    return anchors.join(scores, "advance_id", "inner").select(
        "user_id", "advance_id", "label", "score", "model_version", "underwritten_at"
    )


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return build_scored(load_inputs(spark, root))


def with_prediction(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return scored.withColumn("prediction", F.when(F.col("score") > threshold, F.lit(1)).otherwise(F.lit(0)))


def scored_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Each anchor's outcome with the scorecard score logged for its advance."""
    return _scored(spark, root).drop("underwritten_at")


def precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Precision among the top 10%, 15%, ..., 90% of users by logged score."""
    return pak_metric(_scored(spark, root))


def approx_precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Precision at the cutoffs from a score histogram; only cutoff bins are ranked."""
    return precision_at_k_by_bins(_scored(spark, root))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-wise average precision of the logged scores."""
    return ap_metric(_scored(spark, root))


def approx_average_precision(spark: SparkSession, root: str, bins: int = 1_000_000) -> DataFrame:
    """Average precision with scores grouped into equal-width bins of [0, 1].

    The per-bin table has at most ``bins`` rows whatever the data size; scores
    with two decimals land in distinct bins, so they give the exact value.
    """
    scored = _scored(spark, root).withColumn("score", score_bin("score", bins))
    return ap_metric(scored)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support at the 0.5 threshold."""
    return report_metric(with_prediction(_scored(spark, root)))


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """tp, fp, fn, tn and n of the logged scores at the 0.5 threshold."""
    return confusion_metric(with_prediction(_scored(spark, root)))


def top_ranked_users(spark: SparkSession, root: str, k_percent: float = 10) -> DataFrame:
    """Users an approval policy at the top ``k_percent`` cutoff would accept."""
    return top_ranked(_scored(spark, root), k_percent)


def precision_at_k_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Precision at the top-k cutoffs within each month of decisions."""
    scored = _scored(spark, root).withColumn("month", month_start("underwritten_at"))
    return pak_metric(scored, group_cols=["month"])


def normalised_version(column: str = "model_version") -> F.Column:
    return F.lower(F.trim(F.col(column)))


def average_precision_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Average precision per scorecard version, case and spaces ignored."""
    scored = _scored(spark, root).withColumn("model_version", normalised_version())
    return ap_metric(scored, group_cols=["model_version"])


def score_calibration_by_decile(spark: SparkSession, root: str) -> DataFrame:
    """Mean logged score against the observed repayment rate per score decile.

    Deciles follow the ranking of the other evaluations (score descending,
    then user id): decile d holds ranks r with ``floor((r - 1) * 10 / n) = d - 1``,
    so decile 1 is the safest tenth. Well-calibrated scores have a mean score
    close to the repaid rate in every decile.
    """
    from priorline.operators.ranking import rank_within_groups

    ranked = rank_within_groups(_scored(spark, root), [], [F.col("score").desc(), F.col("user_id").asc()], "_r", "_n")
    decile = (F.expr("(_r - 1) * 10 div _n") + 1).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("repaid_rate"),
    )
