"""One whole row per key, chosen by an explicit order, as a partial aggregate.

``min(struct(...))`` and ``max(struct(...))`` compare field by field, so they
pick the first or last row in that order. Unlike a ranking window, they
combine map-side before the shuffle, so one key with very many rows still
ends up as a handful of partial results. NULL fields sort lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PICK = "_pick"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], agg: str) -> DataFrame:
    fields = ", ".join(f"`{c}`" for c in [*order, *carry])
    picked = df.groupBy(*keys).agg(F.expr(f"{agg}(struct({fields}))").alias(PICK))
    return picked.selectExpr(*[f"`{k}`" for k in keys], *[f"{PICK}.`{c}` AS `{c}`" for c in [*order, *carry]])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The row with the smallest ``order`` tuple per key (NULLs first)."""
    return _pick(df, keys, order, carry, "min")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The row with the largest ``order`` tuple per key (NULLs rank last)."""
    return _pick(df, keys, order, carry, "max")
