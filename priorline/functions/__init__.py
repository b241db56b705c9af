"""Column expressions shared by the jobs. All of them stay inside the JVM."""

from priorline.functions.money import clean_money, inflow, nan_to_null, outflow
from priorline.functions.ratios import EPSILON, smoothed_ratio
from priorline.functions.timefn import iso_timestamp, is_iso_timestamp, month_start, whole_days

__all__ = [
    "EPSILON",
    "clean_money",
    "inflow",
    "is_iso_timestamp",
    "iso_timestamp",
    "month_start",
    "nan_to_null",
    "outflow",
    "smoothed_ratio",
    "whole_days",
]
