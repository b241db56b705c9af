"""Bounded, repeatable samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``max_rows`` rows, those with the smallest hashes of their key.

    Pass narrow rows and join the texts afterwards; the bound makes a broadcast
    of the sample safe.
    """
    return rows.orderBy(F.xxhash64(key), key).limit(max_rows)
