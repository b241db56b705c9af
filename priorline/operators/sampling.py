"""Repeatable splits: a stratified holdout and cross-validation folds.

Membership comes from ranking rows by an MD5 hash of a seed and the key, so it
is the same on every run and independent of partitioning and row order. Sizes
come from exact integer quotas; sampling by fraction would only hit them
approximately.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priorline.operators.ranking import rank_within_groups


def seeded_hash(key: str, salt: str) -> F.Column:
    return F.md5(F.concat(F.lit(salt), F.col(key).cast("string")))


def class_quotas(df: DataFrame, label: str, test_fraction: Fraction) -> DataFrame:
    """Test rows per class: ``t = ceil(fraction * n)`` shared by largest remainder.

    Class c gets ``floor(t * n_c / n)``; leftover rows go to the classes with
    the larger fractional parts (the larger class on equal parts). The result
    has one row per class, so it is as small as the label's domain.
    """
    num, den = test_fraction.numerator, test_fraction.denominator
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    all_rows = Window.partitionBy()
    with_n = counts.withColumn("n", F.sum("n_c").over(all_rows))
    t = F.expr(f"(n * {num} + {den - 1}) div {den}")
    staged = with_n.withColumn("_t", t).withColumn("_base", F.expr("(_t * n_c) div n")).withColumn(
        "_rem", F.expr("pmod(_t * n_c, n)")
    )
    staged = staged.withColumn("_left", F.col("_t") - F.sum("_base").over(all_rows))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col("n_c").desc(), F.col(label).asc())
    staged = staged.withColumn("_order", F.row_number().over(order))
    quota = F.col("_base") + F.when(F.col("_order") <= F.col("_left"), F.lit(1)).otherwise(F.lit(0))
    return staged.select(label, "n_c", quota.cast("bigint").alias("test_quota"))


def stratified_split(
    df: DataFrame,
    key: str = "user_id",
    label: str = "label",
    test_fraction: float | Fraction = Fraction(1, 5),
    seed: int = 42,
) -> DataFrame:
    """Adds ``split`` = 'test' or 'train', keeping each class's share."""
    fraction = Fraction(test_fraction).limit_denominator(1_000_000)
    quotas = class_quotas(df, label, fraction)
    hashed = df.withColumn("_h", seeded_hash(key, f"{seed}:"))
    ranked = rank_within_groups(hashed, [label], [F.col("_h").asc(), F.col(key).asc()], "_rank", "_n")
    # One row per class value, bounded by the label's domain.
    joined = ranked.join(F.broadcast(quotas.select(label, "test_quota")), label)
    split = F.when(F.col("_rank") <= F.col("test_quota"), F.lit("test")).otherwise(F.lit("train"))
    out = joined.withColumn("split", split).drop("_h", "_rank", "_n", "test_quota")
    return out.select(*df.columns, "split")


def assign_folds(df: DataFrame, key: str = "user_id", folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..folds-1: shuffled, sizes differ by at most one."""
    hashed = df.withColumn("_h", seeded_hash(key, f"fold:{seed}:"))
    ranked = rank_within_groups(hashed, [], [F.col("_h").asc(), F.col(key).asc()], "_rank", "_n")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int")).drop("_h", "_rank", "_n")
