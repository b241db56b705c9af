"""Calibration of logged scores against a plain search for the best rising steps."""

from __future__ import annotations

import random

import numpy as np
import pytest

from priorline.plans.calibration import calibrate, calibrated_scores
from tests.conftest import data_root


def _rising(scores, labels):
    """Distinct scores with the best never-decreasing values: max over starts of min over ends of the mean between."""
    xs = sorted(set(scores))
    sums = [sum(y for s, y in zip(scores, labels) if s == x) for x in xs]
    sizes = [scores.count(x) for x in xs]
    return xs, [
        max(min(sum(sums[a : b + 1]) / sum(sizes[a : b + 1]) for b in range(i, len(xs))) for a in range(i + 1)) for i in range(len(xs))
    ]


def test_maps_rise_and_are_linear_between_scores(spark):
    rng = random.Random(3)
    known = [("b", rng.randrange(15) / 20 + 0.1, rng.randrange(2)) for _ in range(120)]
    known += [("a", 0.2, 1), ("a", 0.4, 0), ("a", 0.6, 1)]
    asked = [(name, x / 50) for name in ("a", "b", "none") for x in range(51)]
    spark_known = spark.createDataFrame(known, "version string, score double, label int")
    got = calibrate(spark_known, spark.createDataFrame(asked, "version string, score double"), "version").collect()
    assert len(got) == len(asked)
    for r in got:
        own = [(s, y) for name, s, y in known if name == r["version"]]
        assert r["fit_rows"] == len(own)
        if own:
            assert r["calibrated_score"] == pytest.approx(np.interp(r["score"], *_rising(*map(list, zip(*own)))))
        else:
            assert r["calibrated_score"] is None
    assert {r["calibrated_score"] for r in got if r["version"] == "a" and r["score"] == 0.5} == {0.75}


def test_pending_advances_get_a_rate(spark):
    rows = calibrated_scores(spark, data_root("sf0.001")).collect()
    assert rows and all(0 <= r["calibrated_score"] <= 1 for r in rows if r["fit_rows"])
    assert len({r["advance_id"] for r in rows}) == len(rows)
