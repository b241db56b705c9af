"""Incremental versions of the feature and evaluation jobs (Structured Streaming).

Histories are read as file streams. Anchors are a static table materialised
once per run. Per-user state lives in Spark's state store; each micro-batch's
updated rows go to a changelog table keyed by batch id, written idempotently,
so a restart from the checkpoint neither loses nor repeats rows. The current
table is the latest changelog row per user.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Plain SQL for the final table of a streaming job without a batch twin."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text().strip()
