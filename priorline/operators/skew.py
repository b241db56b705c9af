"""Joins that stay balanced when one key holds a large share of the rows.

An event table joined to a lookup that has one row per key (the anchors) is a
shuffle join on the key. If a single key holds a third of all events, the task
that owns that key receives a third of the data. Here the heaviest keys are
found first with a partial aggregate; there are at most total rows / threshold of
them, so the list stays small. Each hot key is spread over several
salt values: its events pick a salt by row hash and its single lookup row is
replicated once per salt. Cold keys keep salt 0, so the join stays one
sort-merge join on ``(key, salt)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more events than this is split over several tasks.
DEFAULT_MAX_ROWS_PER_KEY = 2_000_000

SALT = "_salt"
SALTS = "_salts"


def hot_keys(
    events: DataFrame,
    key: str,
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
) -> DataFrame:
    """All keys with more than ``max_rows_per_key`` events.

    Returns ``(key, _salts)``, where ``_salts`` is the number of tasks the
    key's events are spread over.
    """
    counts = events.where(f"`{key}` IS NOT NULL").groupBy(key).agg(F.expr("count(1) AS _rows"))
    return counts.where(f"_rows > {int(max_rows_per_key)}").selectExpr(
        f"`{key}`", f"CAST(ceil(_rows / {int(max_rows_per_key)}) AS INT) AS {SALTS}"
    )


def salted_lookup_join(
    events: DataFrame,
    lookup: DataFrame,
    key: str,
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join of ``events`` with ``lookup`` (unique on ``key``), skew-safe.

    NULL keys match nothing. The result has the columns of both sides, the key
    once. ``hot`` is a precomputed result of :func:`hot_keys`; a stream, which
    cannot count its own future, passes one computed from the stored history.
    """
    if hot is None:
        hot = hot_keys(events, key, max_rows_per_key)
    hot = F.broadcast(hot)
    event_cols = [f"`{c}`" for c in events.columns]
    row_hash = f"xxhash64({', '.join(event_cols)})"
    salted_events = events.join(hot, key, "left").selectExpr(
        *event_cols,
        f"CASE WHEN {SALTS} IS NULL THEN 0 ELSE CAST(pmod({row_hash}, {SALTS}) AS INT) END AS {SALT}",
    )
    salted_lookup = lookup.join(hot, key, "left").selectExpr(
        *[f"`{c}`" for c in lookup.columns],
        f"explode(CASE WHEN {SALTS} IS NULL THEN array(0) ELSE sequence(0, {SALTS} - 1) END) AS {SALT}",
    )
    return salted_events.join(salted_lookup, [key, SALT], "inner").drop(SALT)
