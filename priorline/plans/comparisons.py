"""Refits of the repayment model: with other features, and as of earlier dates."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.functions.money import clean_money
from priorline.model.gbt import fit, model_input, score
from priorline.operators.metrics import average_precision, precision_at_k
from priorline.plans.features import (
    APPLICATION_FEATURES, BALANCE_FEATURES, CASHFLOW_FEATURES, FEATURE_COLUMNS, RATIO_DEFINITIONS, fill_features, to_design_matrix,
)
from priorline.plans.modelling import ModelRun, fixed_order
from priorline.session import side_by_side
from priorline.sources.tables import load_inputs


def without(source: tuple[str, ...]) -> tuple[str, ...]:
    """The features that use no column of a source, neither directly nor in a ratio."""
    used = set(source) | {name for name, parts in RATIO_DEFINITIONS.items() if any(c in part for c in source for part in parts)}
    return tuple(c for c in FEATURE_COLUMNS if c not in used)


FEATURE_SETS = {
    "all": FEATURE_COLUMNS,
    "no_applications": without(APPLICATION_FEATURES),
    "no_balances": without(BALANCE_FEATURES),
    "no_transactions": without(CASHFLOW_FEATURES),
    "with_amount": (*FEATURE_COLUMNS, "amount"),
}


def feature_set_comparison(spark: SparkSession, root: str, feature_sets: dict[str, tuple[str, ...]] = FEATURE_SETS) -> DataFrame:
    """Held-out average precision of the model fitted on each set of features, and its change from ``all``.

    A set may name the sixteen features and any further numeric column of the
    advances; money text is read as a number, and missing values become 0.
    """
    run = ModelRun(load_inputs(spark, root))
    params = run.saved_params()[1]
    extra = sorted({c for columns in feature_sets.values() for c in columns} - set(FEATURE_COLUMNS))
    more = run.inputs.advances.select(F.col("request_id").alias("advance_id"), *[clean_money(c).cast("double").alias(c) for c in extra])
    filled = fill_features(run.filled.join(more, "advance_id", "left"), (*FEATURE_COLUMNS, *extra)).checkpoint()
    whole = run.rows

    def scored(name: str, columns: tuple[str, ...]) -> DataFrame:
        rows = whole if columns == FEATURE_COLUMNS else run.split_rows(filled, columns)
        model, _ = fit(spark, rows.where("split = 'train'").drop("split"), params, run.seed, features=columns)
        found = score(model, rows.where("split = 'test'").drop("split"))
        return found.select(F.lit(name).alias("feature_set"), F.lit(len(columns)).alias("features"), "label", "score")

    scores = side_by_side(spark, [partial(scored, *each) for each in feature_sets.items()])
    found = average_precision(reduce(DataFrame.unionByName, scores), group_cols=["feature_set", "features"])
    return found.selectExpr(
        "feature_set", "features", "n_rows AS test_rows", "average_precision",
        "average_precision - max(if(feature_set = 'all', average_precision, NULL)) OVER () AS change",
    )


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each quarter's users ranked by a model that was fitted on the outcomes known when the quarter began."""
    run = ModelRun(load_inputs(spark, root))
    params = run.saved_params()[1]
    arrived = run.inputs.advance_labels.groupBy("advance_id").agg(F.min("labelled_at").alias("labelled_at"))
    quarter = F.expr("CAST(trunc(CAST(underwritten_at AS DATE), 'QUARTER') AS DATE)")
    dated = run.filled.join(arrived, "advance_id").withColumn("quarter", quarter)
    design = to_design_matrix(dated, keys=["user_id", "label", "underwritten_at", "labelled_at", "quarter"])
    rows = fixed_order(design, run.features.anchors.count()).checkpoint()
    quarters = [start for (start,) in rows.select("quarter").distinct().orderBy("quarter").collect()]

    def tested_on(start: date) -> tuple[tuple, DataFrame | None]:
        past = rows.where(F.greatest("underwritten_at", "labelled_at") < F.lit(start).cast("timestamp_ntz"))
        size = past.agg(F.count("*").alias("n"), F.countDistinct("label").alias("labels")).first()
        known = (start, size["n"], size["labels"] == 2)
        if size["labels"] != 2:
            return known, None
        model, _ = fit(spark, model_input(past), params, run.seed)
        return known, score(model, rows.where(F.col("quarter") == F.lit(start))).select("quarter", "user_id", "label", "score")

    # The latest quarters have the most rows to fit, so they start first.
    found = side_by_side(spark, [partial(tested_on, start) for start in reversed(quarters)])
    fitted, scores = [known for known, _ in found], [scored for _, scored in found if scored is not None]
    tested = rows.groupBy("quarter").agg(F.count("*").alias("test_rows"), F.sum("label").alias("test_positives"))
    known = spark.createDataFrame(fitted, "quarter date, fit_rows bigint, usable boolean").join(tested, "quarter")
    none = spark.createDataFrame([], "quarter date, user_id bigint, label int, score double")
    scored = reduce(DataFrame.unionByName, scores, none).checkpoint()
    ranked = average_precision(scored, group_cols=["quarter"]).select("quarter", "average_precision")
    top = precision_at_k(scored, k_percents=[10], group_cols=["quarter"]).selectExpr("quarter", "precision AS p_at_10")
    return known.join(ranked, "quarter", "left").join(top, "quarter", "left").selectExpr(
        "quarter", "fit_rows", "test_rows", "test_positives", "test_positives / test_rows AS base_rate", "average_precision", "p_at_10"
    )
