"""Point-in-time joins: events of each key strictly before that key's cutoff.

The anchors hold one row per key with a cutoff time. An event counts only
when its time is strictly earlier than the cutoff; an event at the cutoff
instant, or with a NULL time, never counts. There is no lower bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from priorline.functions.timefn import whole_days_sql
from priorline.operators.skew import DEFAULT_MAX_ROWS_PER_KEY, salted_lookup_join

CUTOFF = "cutoff"


def events_with_cutoff(
    events: DataFrame,
    anchors: DataFrame,
    key: str = "user_id",
    cutoff: str = "underwritten_at",
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Every event of an anchored key, with the key's cutoff as ``cutoff``."""
    lookup = anchors.selectExpr(f"`{key}`", f"`{cutoff}` AS {CUTOFF}")
    return salted_lookup_join(events, lookup, key, max_rows_per_key=max_rows_per_key)


def prior_events(
    events: DataFrame,
    anchors: DataFrame,
    time_col: str,
    key: str = "user_id",
    cutoff: str = "underwritten_at",
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Events strictly before their key's cutoff, with ``days_before``.

    ``days_before`` is the whole number of elapsed 24-hour periods from the
    event to the cutoff. Aggregates carry the latest time they used, and
    :func:`checked_cutoff` compares it with the cutoff once more.
    """
    joined = events_with_cutoff(events, anchors, key, cutoff, max_rows_per_key)
    return joined.where(f"`{time_col}` < {CUTOFF}").selectExpr("*", f"{whole_days_sql(time_col, CUTOFF)} AS days_before")


def checked_cutoff(latest: list[str], cutoff: str = "underwritten_at") -> str:
    """SQL for the cutoff that fails the job if an event that was used is not earlier.

    ``latest`` names columns with the latest event time behind each feature.
    """
    late = " OR ".join(f"`{c}` >= `{cutoff}`" for c in latest)
    return (
        f"CASE WHEN {late} THEN CAST(raise_error('leakage: an event at or after its cutoff reached the features') "
        f"AS TIMESTAMP_NTZ) ELSE `{cutoff}` END"
    )
