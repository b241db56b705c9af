"""Distributed positions and running totals in a total order.

A window ordered over the whole table runs in one task. Instead the rows are
range-partitioned and sorted by Spark (a distributed sort), each row gets its
position inside its partition from ``monotonically_increasing_id`` (partition
index in the upper bits, position in the lower 33 bits), and a table with one
row per partition, which is bounded by the partition count, supplies the
offsets. Running totals work the same way with a window partitioned by the
range partition, so no task ever sees more than one partition's rows.

The sorted, id-tagged rows are checkpointed to the shared work folder once:
every later use reads the same positions, the lineage is cut, and a lost
executor does not re-run the sort. Orders must be total (end with a unique
key) for positions to be repeatable across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priorline.session import work_dir

_MID = "_mid"
_PART = "_part"
_LOW_BITS = (1 << 33) - 1
_GROUP = "_group"


def _ordered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    work_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn(_MID, F.monotonically_increasing_id())
    return ordered.withColumn(_PART, F.shiftright(F.col(_MID), 33)).checkpoint(eager=True)


def _partition_offsets(counts: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Exclusive prefix sums over the per-partition totals (a small table)."""
    w = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        _PART,
        *group_cols,
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_offset") for c in value_cols],
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", size_col: str | None = None) -> DataFrame:
    """Adds the 1-based position of each row in ``order``, and with ``size_col`` the number of all rows."""
    ordered = _ordered(df, order)
    counts = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = _partition_offsets(counts, ["_rows"])
    if size_col:
        totals = counts.withColumn(size_col, F.sum("_rows").over(Window.partitionBy())).drop("_rows")
        offsets = offsets.join(F.broadcast(totals), _PART)
    ranked = ordered.join(F.broadcast(offsets), _PART)
    position = F.col("_rows_offset") + F.col(_MID).bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return ranked.withColumn(rank_col, position.cast("bigint")).drop(_MID, _PART, "_rows_offset")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    size_col: str = "group_rows",
) -> DataFrame:
    """1-based position within each group plus the group's row count.

    One distributed sort on (group, order); a group's first position comes from
    a grouped aggregate, so a large group is never handled by one task.
    """
    groups = list(group_cols)
    if not groups:
        return global_rank(df, list(order), rank_col, size_col)
    ranked = global_rank(df, [*[F.col(g).asc_nulls_first() for g in groups], *order], "_grank")
    starts = ranked.groupBy(*groups).agg(F.min("_grank").alias("_start"), F.count(F.lit(1)).alias(size_col))
    out = _null_safe_join(ranked, starts, groups)
    return out.withColumn(rank_col, (F.col("_grank") - F.col("_start") + 1).cast("bigint")).drop("_grank", "_start")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
    suffix: str = "_cum",
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` per group in ``order``."""
    groups = list(group_cols)
    work = df
    if not groups:
        work = df.withColumn(_GROUP, F.lit(0))
        groups = [_GROUP]
    ordered = _ordered(work, [*[F.col(g).asc_nulls_first() for g in groups], *order])
    totals = ordered.groupBy(_PART, *groups).agg(*[F.sum(c).alias(c) for c in value_cols])
    offsets = _partition_offsets(totals, value_cols, groups)
    within = Window.partitionBy(_PART, *groups).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
    summed = ordered.select("*", *[F.sum(c).over(within).alias(f"_{c}_within") for c in value_cols])
    joined = _null_safe_join(summed, offsets, [_PART, *groups])
    out = joined.select(
        *[c for c in work.columns],
        *[(F.col(f"_{c}_within") + F.col(f"{c}_offset")).alias(f"{c}{suffix}") for c in value_cols],
    )
    return out.drop(_GROUP) if not group_cols else out
