"""The lending jobs. Each public query function takes ``(spark, root)``, where
``root`` is the folder holding the input tables, and returns a DataFrame.

Reference SQL for a query, used by the test suite as an independent check, is
kept beside the code as ``sql/<query>.sql``. It is plain SQL over views named
after the input tables; shared common-table expressions live in
``sql/_<part>.sql`` and are spliced in where a statement says ``{{part}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_PART = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a query, with shared parts spliced in."""
    text = _read(name)
    return _PART.sub(lambda m: _read(f"_{m.group(1)}").strip(), text).strip()


def reference_sql_names() -> list[str]:
    """Queries that have a reference SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
