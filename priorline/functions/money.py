"""Money expressions: free-form amount text, NaN handling and signed flows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that it fails every comparison and is never counted."""
    col = _as_col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def clean_money(text, precision: int = 18, scale: int = 2) -> Column:
    """Read free-form money text as an exact decimal, NULL when unreadable.

    Only digits and dots are kept; every other character, signs included, is
    dropped. NULL when nothing remains, when more than one dot remains, or when
    the value needs more than ``scale`` decimals or more than
    ``precision - scale`` integer digits. ``'$1,234.50'`` gives 1234.50 and
    ``'-5'`` gives 5.00. A floating-point column is read by value, since its
    text may be in scientific notation.
    """
    col = _as_col(text)
    by_value = col.try_cast("decimal(38,6)").cast("string")
    written = F.when(F.typeof(col).isin("double", "float"), by_value).otherwise(col.cast("string"))
    kept = F.regexp_replace(written, r"[^0-9.]", "")
    whole = F.regexp_replace(F.split_part(kept, F.lit("."), F.lit(1)), "^0+", "")
    fraction = F.regexp_replace(F.split_part(kept, F.lit("."), F.lit(2)), "0+$", "")
    readable = (
        kept.rlike(r"^[0-9]*\.?[0-9]*$")
        & kept.rlike("[0-9]")
        & (F.length(whole) <= precision - scale)
        & (F.length(fraction) <= scale)
    )
    return F.when(readable, kept.cast(f"decimal({precision},{scale})"))


def inflow(amount) -> Column:
    """Money in: the magnitude of a negative amount, else 0 (NULL gives 0)."""
    if isinstance(amount, str):
        return F.expr(f"CAST(CASE WHEN `{amount}` < 0 THEN -`{amount}` ELSE 0 END AS DECIMAL(18,2))")
    a = _as_col(amount)
    return F.when(a < 0, -a).otherwise(F.lit(0)).cast("decimal(18,2)")


def outflow(amount) -> Column:
    """Money out: a positive amount, else 0 (NULL gives 0)."""
    if isinstance(amount, str):
        return F.expr(f"CAST(CASE WHEN `{amount}` > 0 THEN `{amount}` ELSE 0 END AS DECIMAL(18,2))")
    a = _as_col(amount)
    return F.when(a > 0, a).otherwise(F.lit(0)).cast("decimal(18,2)")
