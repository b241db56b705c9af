"""Running totals before many cutoffs, features per advance, and refits as of earlier dates."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from priorline.plans import comparisons, features


def test_feature_sets_leave_out_a_source_with_its_ratios():
    assert [len(columns) for columns in comparisons.FEATURE_SETS.values()] == [16, 13, 12, 7, 17]
    assert "balance_ratio" not in comparisons.FEATURE_SETS["no_balances"]
