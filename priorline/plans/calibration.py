"""Logged scores turned into repayment rates, learned from known outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.plans.repeats import pending_advances
from priorline.plans.scoring import build_scored, normalised_version
from priorline.sources.tables import load_inputs


def calibrate(known: DataFrame, scores: DataFrame, group: str) -> DataFrame:
    """Add ``fit_rows`` and ``calibrated_score`` to ``scores``.

    Each ``group`` has its own map: the never-decreasing function of ``score``
    closest to the 0/1 ``label`` of its known rows, linear between neighbouring
    scores and constant beyond the ends. A group without known rows gets NULL.
    Groups are fitted one after another, so there should be few.
    """
    rates = known.groupBy(group, "score").agg(F.avg("label").alias("rate"), F.count("*").cast("double").alias("weight")).checkpoint()
    sizes = {row[group]: int(row["n"]) for row in rates.groupBy(group).agg(F.sum("weight").alias("n")).collect()}
    learner = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="calibrated_score")
    found = [scores.where(~F.col(group).isin(list(sizes))).selectExpr("*", "0L AS fit_rows", "CAST(NULL AS DOUBLE) AS calibrated_score")]
    for name, rows in sorted(sizes.items()):
        own = scores.where(F.col(group) == name).withColumn("fit_rows", F.lit(rows).cast("bigint"))
        found.append(learner.fit(rates.where(F.col(group) == name)).transform(own))
    return reduce(DataFrame.unionByName, found)


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """The repayment rate that each pending advance's logged score stands for."""
    inputs = load_inputs(spark, root)
    pending = pending_advances(inputs).select("advance_id")
    logged = inputs.decision_scores.where("score IS NOT NULL").select("advance_id", normalised_version().alias("model_version"), "score")
    known = build_scored(inputs).withColumn("model_version", normalised_version())
    return calibrate(known, logged.join(pending, "advance_id"), "model_version").select(
        "advance_id", "model_version", "score", "fit_rows", "calibrated_score"
    )
