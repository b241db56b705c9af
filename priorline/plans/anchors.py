"""Anchors: each borrower's first labelled advance and its decision time.

The decision time (``underwritten_at``) of the anchor is the cutoff for every
feature of that user. Only labelled advances can be anchors, so an earlier
advance without an outcome is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.functions.timefn import month_start
from priorline.operators.topone import first_per_key
from priorline.sources.tables import LendingInputs, label_as_int, load_inputs


def distinct_outcomes(labels: DataFrame) -> DataFrame:
    """One outcome per advance id; repeated deliveries are exact copies."""
    return labels.groupBy("advance_id").agg(
        F.max(F.col("repaid_full_30d").cast("boolean")).alias("repaid_full_30d")
    )


def build_labelled_advances(inputs: LendingInputs) -> DataFrame:
    outcomes = distinct_outcomes(inputs.advance_labels.select("advance_id", "repaid_full_30d"))
    advances = inputs.advances.where(F.col("user_id").isNotNull() & F.col("underwritten_at").isNotNull()).select(
        F.col("request_id").alias("advance_id"), "user_id", "underwritten_at", "disbursed_at"
    )
    return outcomes.join(advances, "advance_id", "inner").select(
        "advance_id", "user_id", "underwritten_at", "disbursed_at", "repaid_full_30d"
    )


def build_anchors(inputs: LendingInputs) -> DataFrame:
    """One row per user: the earliest labelled advance, lowest id on ties.

    Picked with ``min(struct(underwritten_at, advance_id, ...))`` per user, a
    map-side combinable aggregate, instead of a ranking window.
    """
    picked = first_per_key(
        build_labelled_advances(inputs), ["user_id"], ["underwritten_at", "advance_id"], ["repaid_full_30d"]
    )
    return picked.select(
        "user_id", "advance_id", "underwritten_at", label_as_int("repaid_full_30d").alias("label")
    )


def labelled_advances(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes attached to their advance, kept when borrower and cutoff are known."""
    return build_labelled_advances(load_inputs(spark, root))


def first_labelled_advance(spark: SparkSession, root: str) -> DataFrame:
    """Each user's anchor: first labelled advance, its cutoff and 0/1 label."""
    return build_anchors(load_inputs(spark, root))


def anchor_ties(spark: SparkSession, root: str) -> DataFrame:
    """Users whose anchor instant is shared by several labelled advances."""
    labelled = build_labelled_advances(load_inputs(spark, root))
    per_instant = labelled.groupBy("user_id", "underwritten_at").agg(
        F.count(F.lit(1)).alias("tied_advances"), F.min("advance_id").alias("chosen_advance_id")
    )
    first = first_per_key(per_instant, ["user_id"], ["underwritten_at"], ["tied_advances", "chosen_advance_id"])
    return first.where(F.col("tied_advances") >= 2).select(
        "user_id", "underwritten_at", F.col("tied_advances").cast("bigint"), "chosen_advance_id"
    )


def dropped_label_rows(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rows that cannot become training rows, with the reason."""
    inputs = load_inputs(spark, root)
    ids = inputs.advance_labels.select("advance_id").where(F.col("advance_id").isNotNull()).distinct()
    advances = inputs.advances.select(
        F.col("request_id").alias("advance_id"), "user_id", "underwritten_at", F.lit(True).alias("_found")
    )
    joined = ids.join(advances, "advance_id", "left")
    reason = (
        F.when(F.col("_found").isNull(), F.lit("no_advance"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("underwritten_at").isNull(), F.lit("no_cutoff"))
    )
    return joined.select("advance_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def label_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of advances with an outcome, per month of decision."""
    inputs = load_inputs(spark, root)
    outcomes = (
        distinct_outcomes(inputs.advance_labels.select("advance_id", "repaid_full_30d"))
        .withColumnRenamed("advance_id", "request_id")
        .withColumn("_labelled", F.lit(1))
    )
    advances = inputs.advances.where(F.col("underwritten_at").isNotNull()).select(
        "request_id", month_start("underwritten_at").alias("month")
    )
    joined = advances.join(outcomes, "request_id", "left")
    grouped = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("advances"),
        F.count("_labelled").alias("labelled"),
        F.count(F.when(F.col("repaid_full_30d"), F.lit(1))).alias("repaid"),
    )
    return grouped.select(
        "month",
        F.col("advances").cast("bigint"),
        F.col("labelled").cast("bigint"),
        (F.col("labelled") / F.col("advances")).cast("double").alias("labelled_share"),
        F.col("repaid").cast("bigint"),
    )
