"""Cross-validated scoring of parameter sets and a seeded random search.

All fits of a search (one for each trial and fold) are tasks of one Spark job
over the same broadcast, binned training rows. A training table too large for
a task is fitted by the distributed trainer instead, a few folds at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import astuple
from functools import partial

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.model import trees
from priorline.model.gbt import base_log_odds, bin_matrix, fingerprint, fit, packed, score
from priorline.model.params import PARAM_NAMES, SEARCH_SPACE, SEED, ParamSet, draw_trials
from priorline.operators.metrics import average_precision
from priorline.session import AT_ONCE, side_by_side, store_dir

FOLDS = 5
FOLD_SCHEMA = "trial int, fold int, fit_rows bigint, valid_rows bigint, average_precision double"


def fold_scores(spark: SparkSession, train: DataFrame, sets: list[ParamSet], folds: int, seed: int, task_rows: int = trees.TASK_ROWS) -> DataFrame:
    """Rows fitted, rows scored and average precision of every parameter set (numbered from 1) in every fold."""
    tasks = [(trial, fold) for trial in range(1, len(sets) + 1) for fold in range(folds)]
    width = train.select(F.max(F.size("features"))).first()[0] or 0
    if train.count() > task_rows:
        names = [str(i) for i in range(width)]
        # Fits side by side share the cores, so each gets fewer and larger partitions.
        parts = -(-spark.sparkContext.defaultParallelism // min(len(tasks), AT_ONCE))

        def one(trial: int, fold: int) -> tuple:
            outside = train.where(F.col("fold") != fold).drop("fold")
            model, _ = fit(spark, outside.coalesce(parts), sets[trial - 1], seed, features=names, task_rows=task_rows)
            metric = average_precision(score(model, train.where(F.col("fold") == fold).drop("fold"))).first()
            return trial, fold, outside.count(), metric["n_rows"], metric["average_precision"]

        return spark.createDataFrame(side_by_side(spark, [partial(one, *task) for task in tasks]), FOLD_SCHEMA)
    edges = trees.bin_edges(train, width)
    shared = spark.sparkContext.broadcast(packed(train, edges))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = shared.value
        bins, labels, fold_of = bin_matrix(rows["bins"], width), rows["label"].to_numpy(), rows["fold"].to_numpy()
        for batch in batches:
            for trial, fold in batch.itertuples(index=False):
                fitted = fold_of != fold
                held = trees.TaskRows(bins, labels, base_log_odds(labels[fitted].sum(), fitted.sum()), fitted)
                trees.boost(held, sets[trial - 1], width, seed)
                metric = trees.average_precision_of(held.log_odds[~fitted], labels[~fitted])
                yield pd.DataFrame([(trial, fold, fitted.sum(), (~fitted).sum(), metric)], columns=[c.split()[0] for c in FOLD_SCHEMA.split(", ")])

    # The longest fits start first, each in its own task.
    tasks.sort(key=lambda task: -sets[task[0] - 1].n_estimators)
    spread = spark.sparkContext.parallelize(tasks, max(1, len(tasks))).toDF("trial int, fold int")
    return spread.mapInPandas(scored, FOLD_SCHEMA)


def cross_validate(spark: SparkSession, train: DataFrame, params: ParamSet, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Per fold: rows fitted, rows scored and the fold's average precision.

    ``train`` holds model input rows with a ``fold`` column in 0..folds-1.
    """
    return fold_scores(spark, train, [params], folds, seed).drop("trial").orderBy("fold")


def search(
    spark: SparkSession, train: DataFrame, n_trials: int = 150, folds: int = FOLDS, seed: int = SEED, space: dict = SEARCH_SPACE
) -> DataFrame:
    """One row per trial: the drawn parameters, mean CV average precision and
    ``is_best`` for the highest mean (the lowest trial number on ties).

    ``space`` narrows the ranges drawn from (same keys as ``SEARCH_SPACE``). The
    table is kept in the model store, where the same search on the same rows
    finds it again.
    """
    about = json.dumps([n_trials, folds, seed, space, trees.BINS, fingerprint(train)], sort_keys=True)
    path = f"{store_dir(spark)}/searches/{hashlib.sha256(about.encode()).hexdigest()[:24]}"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    trials = draw_trials(n_trials, seed, space)
    found = fold_scores(spark, train, trials, folds, seed).toPandas().sort_values(["trial", "fold"])
    means = found.groupby("trial")["average_precision"].mean().to_numpy()
    best = int(np.argmax(means)) if n_trials else -1
    rows = [(i + 1, *astuple(p), float(means[i]), i == best) for i, p in enumerate(trials)]
    types = ["int" if isinstance(low, int) else "double" for low in (SEARCH_SPACE[name][0] for name in PARAM_NAMES)]
    drawn = ", ".join(f"{name} {kind}" for name, kind in zip(PARAM_NAMES, types))
    table = spark.createDataFrame(rows, f"trial int, {drawn}, mean_cv_average_precision double, is_best boolean")
    table.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
