"""Input validation and the accuracy promises of the approximate jobs."""

from __future__ import annotations

import pytest

from priorline.plans import audits, scoring
from priorline.plans.features import FEATURE_COLUMNS, FeatureBuilder
from priorline.sources.tables import load_inputs


def test_dataset_size_shows_a_repeated_feature_row(spark, root, tmp_path):
    filled = FeatureBuilder(load_inputs(spark, root)).filled()
    path = str(tmp_path / "features")
    filled.unionByName(filled.orderBy("user_id").limit(1)).write.parquet(path)
    sound = audits.dataset_size(spark, root).first()
    assert audits.dataset_size(spark, root, path).first()["anchor_users"] == sound["anchor_users"] + 1


def test_approximate_coverage_is_close(spark, root):
    exact = {r["source"]: r for r in audits.history_coverage(spark, root).collect()}
    approx = {r["source"]: r for r in audits.approx_history_coverage(spark, root).collect()}
    for source, row in exact.items():
        assert approx[source]["prior_rows"] == row["prior_rows"]
        assert abs(approx[source]["prior_users"] - row["prior_users"]) <= 0.05 * row["prior_users"]


def test_approximate_quantiles_are_actual_values_near_their_rank(spark, root):
    filled = FeatureBuilder(load_inputs(spark, root)).filled()
    n = filled.count()
    rows = audits.approx_feature_quantiles(spark, root).collect()
    assert len(rows) == 80
    for r in rows:
        values = sorted(x[0] for x in filled.select(r["feature"]).collect())
        below = sum(1 for v in values if v < r["value"])
        at_or_below = sum(1 for v in values if v <= r["value"])
        assert r["value"] in values
        target = r["quantile"] * n
        assert below + 1 - (0.01 * n + 1) <= target <= at_or_below + (0.01 * n + 1)
    assert {r["feature"] for r in rows} == set(FEATURE_COLUMNS)


def test_approximate_average_precision_is_within_one_percent(spark, root):
    exact = scoring.average_precision(spark, root).collect()[0]
    approx = scoring.approx_average_precision(spark, root).collect()[0]
    assert approx["n_rows"] == exact["n_rows"]
    assert approx["average_precision"] == pytest.approx(exact["average_precision"], rel=0.01)


def test_calibration_deciles_cover_every_scored_user(spark, root):
    deciles = scoring.score_calibration_by_decile(spark, root).collect()
    scored = scoring.scored_anchors(spark, root).count()
    assert sorted(r["decile"] for r in deciles) == list(range(1, 11))
    assert sum(r["rows"] for r in deciles) == scored
