"""Model jobs on the smallest sample tables with a narrow, fast search space."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from priorline.model.gbt import fit, score, split_importance
from priorline.model.params import ParamSet, draw_trials, newest_params
from priorline.model.search import cross_validate, search
from priorline.plans import modelling
from priorline.plans.features import FEATURE_COLUMNS
from tests.conftest import data_root

SMALL = ParamSet(n_estimators=5, learning_rate=0.1, num_leaves=8, max_depth=3, subsample=1.0,
                 colsample_bytree=1.0, reg_alpha=1e-8, reg_lambda=1e-8)
SPACE = {
    "n_estimators": (3, 6, 3),
    "learning_rate": (0.05, 0.1),
    "num_leaves": (4, 8),
    "max_depth": (2, 3),
    "subsample": (0.8, 1.0),
    "colsample_bytree": (0.8, 1.0),
    "reg_alpha": (1e-8, 1.0),
    "reg_lambda": (1e-8, 1.0),
}


@pytest.fixture(scope="module")
def run(spark):
    return modelling.ModelRun(modelling.load_inputs(spark, data_root("sf0.001")))


def test_split_is_disjoint_complete_and_sized(run):
    split = run.split.collect()
    n = len(split)
    test = [r for r in split if r["split"] == "test"]
    assert len({r["user_id"] for r in split}) == n
    assert len(test) == -(-n // 5)


def test_a_repeated_feature_row_shows_in_the_split(spark):
    run = modelling.ModelRun(modelling.load_inputs(spark, data_root("sf0.001")))
    n = run.filled.count()
    run.filled = run.filled.unionByName(run.filled.orderBy("user_id").limit(1))
    assert run.split.count() == n + 1
    assert run.split.where("split = 'test'").count() == -(-(n + 1) // 5)


def test_fit_scores_only_test_rows(spark, run):
    model, path = fit(spark, run.train, SMALL)
    scores = score(model, run.test)
    rows = scores.collect()
    assert len(rows) == run.test.count()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert not ({r["user_id"] for r in rows} & {r["user_id"] for r in run.train.collect()})


def test_refits_agree_whatever_the_shuffle_partitions(spark):
    params = replace(SMALL, subsample=0.8)
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("4", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        run = modelling.ModelRun(modelling.load_inputs(spark, data_root("sf0.001")))
        model, _ = fit(spark, run.train, params, reuse=False)
        found.append({r["user_id"]: r["score"] for r in score(model, run.test).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_split_importance_covers_every_feature(spark, run):
    _, path = fit(spark, run.train, SMALL)
    imp = split_importance(spark, path).collect()
    assert sorted(r["feature"] for r in imp) == sorted(FEATURE_COLUMNS)
    assert sorted(r["rank"] for r in imp) == list(range(1, 17))
    if sum(r["split_count"] for r in imp):
        assert sum(r["gain_share"] for r in imp) == pytest.approx(1.0)


def test_cross_validation_uses_every_train_row(spark, run):
    cv = cross_validate(spark, run.train_folds, SMALL).collect()
    train_rows = run.train.count()
    assert [r["fold"] for r in cv] == [0, 1, 2, 3, 4]
    assert all(r["fit_rows"] + r["valid_rows"] == train_rows for r in cv)
    assert all(0.0 <= r["average_precision"] <= 1.0 for r in cv)


def test_search_is_seeded_and_marks_one_best(spark, run, tmp_path):
    assert draw_trials(3, space=SPACE) == draw_trials(3, space=SPACE)
    trials = search(spark, run.train_folds, n_trials=2, space=SPACE).collect()
    assert [t["trial"] for t in trials] == [1, 2]
    assert sum(t["is_best"] for t in trials) == 1
    saved = modelling.save_params(spark, spark.createDataFrame(trials), str(tmp_path / "best"))
    set_id, params = newest_params(saved)
    best = [t for t in trials if t["is_best"]][0]
    assert params.n_estimators == best["n_estimators"] and set_id == 1
    assert run.saved_params(str(tmp_path / "best")) == (1, params)


def test_holdout_summary_columns(spark, run):
    scores = score(fit(spark, run.train, SMALL)[0], run.test)
    row = modelling.holdout_summary(scores).collect()[0]
    assert row["n_test"] == run.test.count()
    assert row["base_rate"] == pytest.approx(row["n_test_positive"] / row["n_test"])
    assert [c for c in row.asDict() if c.startswith("p_at_")] == [f"p_at_{k}" for k in range(10, 95, 5)]


def test_design_matrix_round_trips_the_feature_table(spark):
    from priorline.plans.features import FEATURE_COLUMNS, FeatureBuilder, to_design_matrix

    filled = FeatureBuilder(modelling.load_inputs(spark, data_root("sf0.001"))).filled()
    design = {r["user_id"]: (r["label"], r["features"]) for r in to_design_matrix(filled).collect()}
    for row in filled.collect():
        label, vector = design[row["user_id"]]
        assert label == row["label"]
        assert vector == [float(row[c]) for c in FEATURE_COLUMNS]


def test_held_out_ranking_beats_the_base_rate(spark):
    from priorline.operators.metrics import average_precision

    run = modelling.ModelRun(modelling.load_inputs(spark, data_root("sf0.01")))
    params = ParamSet(n_estimators=20, learning_rate=0.1, num_leaves=8, max_depth=3, subsample=1.0,
                      colsample_bytree=1.0, reg_alpha=1e-8, reg_lambda=1e-8)
    scores = score(fit(spark, run.train, params)[0], run.test)
    ap = average_precision(scores).collect()[0]
    base = scores.where("label = 1").count() / scores.count()
    assert ap["average_precision"] > base


def test_reports_of_a_fitted_model(spark, run, tmp_path):
    from priorline.operators.metrics import classification_report

    scores = score(fit(spark, run.train, SMALL)[0], run.test)
    report = {r["row_label"]: r for r in classification_report(scores).collect()}
    quotas = {r["label"]: r["rows"] for r in run.split.where("split = 'test'").groupBy("label").count()
              .withColumnRenamed("count", "rows").collect()}
    for label, rows in quotas.items():
        assert report[str(label)]["support"] == rows
    assert report["accuracy"]["support"] == sum(quotas.values())
    summary = modelling._report_run(spark, run, SMALL, F.lit(7).alias("param_set_id"),
                                    str(tmp_path / "report")).collect()[0]
    assert summary["param_set_id"] == 7 and summary["n_test"] == sum(quotas.values())
    assert spark.read.parquet(str(tmp_path / "report" / "feature_importance")).count() == 16
    assert spark.read.parquet(str(tmp_path / "report" / "classification_report")).count() == 5
