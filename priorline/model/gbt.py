"""Fitting, saving, scoring and explaining the boosted-tree classifier.

The training table is the design matrix: key, label and one array of features.
A table of up to ``TASK_ROWS`` rows is binned, broadcast (about 20 bytes a row)
and fitted in one task for each model; a larger one is fitted by Spark jobs over
its partitions. A fitted model is saved under the shared work folder at a path
derived from its parameters, feature names and a fingerprint of the training
rows, so later jobs on the same data load it instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from priorline.model import trees
from priorline.model.params import SEED, ParamSet
from priorline.plans.features import FEATURE_COLUMNS
from priorline.session import store_dir, work_dir

THRESHOLD = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: the log-odds that every row starts from, and its trees over plain feature values."""

    base: float
    trees: tuple[tuple[trees.Tree, np.ndarray], ...]  # each with the threshold of every node

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        out = np.full(len(features), self.base)
        for tree, thresholds in self.trees:
            out += tree.value[tree.leaf_of(features, thresholds)]
        return out


def model_input(design: DataFrame) -> DataFrame:
    """The design matrix with the columns that a fit reads."""
    return design.selectExpr("user_id", "int(label) AS label", "features")


def base_log_odds(positives: float, rows: int) -> float:
    """Log-odds of the share of label 1; finite even when one label is missing."""
    share = min(max(positives / max(1, rows), 1e-6), 1 - 1e-6)
    return math.log(share / (1 - share))


def fingerprint(train: DataFrame) -> str:
    """Order-independent digest of the training rows (one aggregate job)."""
    row = train.agg(F.count("*").alias("n"), F.expr("sum(CAST(xxhash64(user_id, label, features) AS DECIMAL(38, 0)))").alias("h")).first()
    return f"{row['n']}-{row['h']}"


def model_path(spark: SparkSession, train: DataFrame, params: ParamSet, seed: int = SEED, features: Sequence[str] = FEATURE_COLUMNS) -> str:
    about = {"p": params.as_dict(), "seed": seed, "data": fingerprint(train), "features": list(features), "bins": trees.BINS}
    return f"{store_dir(spark)}/models/trees-{hashlib.sha256(json.dumps(about, sort_keys=True).encode()).hexdigest()[:24]}"


def packed(rows: DataFrame, edges: list[np.ndarray]) -> pd.DataFrame:
    """Bins (as bytes), label and any fold of at most ``TASK_ROWS`` rows, for a broadcast."""
    return _binned(rows, edges).toPandas()


def _binned(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    others = [c for c in rows.columns if c in ("label", "fold")]

    @F.pandas_udf("binary")
    def bins(features: pd.Series) -> pd.Series:
        if not len(features):
            return pd.Series([], dtype=object)
        return pd.Series([row.tobytes() for row in trees.to_bins(np.array(features.tolist(), float), edges)])

    return rows.select(*others, bins("features").alias("bins"))


def bin_matrix(bins: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(bins), np.uint8).reshape(-1, width)


def _partition_rows(train: DataFrame, edges: list[np.ndarray], base: float) -> RDD:
    """One ``TaskRows`` for each partition that has rows."""

    def held(rows: Iterator[Row]) -> Iterator[trees.TaskRows]:
        labels, bins = bytearray(), bytearray()
        for row in rows:
            labels += row["labels"]
            bins += row["bins"]
        if labels:
            yield trees.TaskRows(np.frombuffer(bins, np.uint8).reshape(len(labels), -1), np.frombuffer(labels, np.uint8), base)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"bins": [b"".join(rows["bins"])], "labels": [rows["label"].to_numpy(np.uint8).tobytes()]})

    return _binned(train, edges).mapInPandas(pack, "bins binary, labels binary").rdd.mapPartitions(held)


def fit_table(spark: SparkSession, train: DataFrame, params: ParamSet, seed: int, features: Sequence[str], task_rows: int) -> tuple[DataFrame, float]:
    """The fitted trees as one row per node, and the log-odds that every row starts from."""
    names, width = list(features), len(features)
    size = train.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("positives")).first()
    base = base_log_odds(size["positives"], size["n"])
    edges = trees.bin_edges(train, width)
    if size["n"] > task_rows:
        work_dir(spark)
        rows = trees.SparkRows(_partition_rows(train, edges, base))
        found = trees.tree_table(trees.boost(rows, params, width, seed), edges, names)
        rows.release()
        return spark.createDataFrame(found.astype(object).where(found.notna(), None), trees.TREE_SCHEMA), base
    shared = spark.sparkContext.broadcast(packed(train, edges))

    def fitted(_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = shared.value
        held = trees.TaskRows(bin_matrix(rows["bins"], width), rows["label"].to_numpy(), base)
        yield trees.tree_table(trees.boost(held, params, width, seed) if len(rows) else [], edges, names)

    return spark.range(1, numPartitions=1).mapInPandas(fitted, trees.TREE_SCHEMA), base


def load_model(spark: SparkSession, path: str, features: Sequence[str] = FEATURE_COLUMNS) -> BoostedTrees:
    """A saved model; its size depends on its parameters alone."""
    base = spark.read.parquet(f"{path}/base").first()["base"]
    nodes = spark.read.parquet(f"{path}/trees").orderBy("tree", "node").toPandas()
    number = {name: i for i, name in enumerate(features)}
    found = []
    for _, t in nodes.groupby("tree"):
        left, right = (t[c].fillna(-1).to_numpy(np.int64) for c in ("left_child", "right_child"))
        feature = t["feature"].map(number).fillna(0).to_numpy(np.int64)
        value, gain, none = t["value"].fillna(0).to_numpy(), t["gain"].fillna(0).to_numpy(), np.zeros(len(t), np.int64)
        tree = trees.Tree(feature, none, left, right, gain, value, t["rows"].to_numpy(), t["depth"].to_numpy())
        found.append((tree, t["threshold"].fillna(0).to_numpy()))
    return BoostedTrees(base, tuple(found))


def fit(
    spark: SparkSession, train: DataFrame, params: ParamSet, seed: int = SEED, reuse: bool = True,
    features: Sequence[str] = FEATURE_COLUMNS, task_rows: int = trees.TASK_ROWS,
) -> tuple[BoostedTrees, str]:
    """Fit on ``train`` (model input rows) or load the same fit saved earlier.

    Returns ``(model, path)``. Test rows must not be in ``train``.
    """
    path = model_path(spark, train, params, seed, features)
    if reuse:
        try:
            return load_model(spark, path, features), path
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    table, base = fit_table(spark, train, params, seed, features, task_rows)
    table.coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
    # Written last: a model without it counts as not fitted.
    spark.createDataFrame([(base,)], "base double").coalesce(1).write.mode("overwrite").parquet(f"{path}/base")
    return load_model(spark, path, features), path


def score(model: BoostedTrees, rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows without their features, with score = probability of label 1 and prediction at the threshold."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(features: pd.Series) -> pd.Series:
        if not len(features):
            return pd.Series([], dtype=float)
        return pd.Series(1 / (1 + np.exp(-shared.value.log_odds(np.array(features.tolist(), float)))))

    scored = rows.withColumn("score", probability.asNondeterministic()("features")).drop("features")
    return scored.withColumn("prediction", F.expr(f"int(score > {threshold})"))


def split_importance(spark: SparkSession, path: str, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Split count and split-gain share per feature from a saved model.

    Unused features get 0; ranks order by count, then name.
    """
    splits = spark.read.parquet(f"{path}/trees").where("feature IS NOT NULL")
    used = splits.groupBy("feature").agg(F.count("*").alias("split_count"), F.sum("gain").alias("_gain"))
    names = spark.createDataFrame([(name,) for name in features], "feature string")
    joined = names.join(used, "feature", "left").fillna(0, ["split_count"]).fillna(0.0, ["_gain"])
    rank = Window.orderBy(F.desc("split_count"), "feature")
    total = F.sum("_gain").over(Window.partitionBy())
    return joined.select(
        "feature",
        F.col("split_count").cast("bigint"),
        F.when(total > 0, F.col("_gain") / total).otherwise(F.lit(0.0)).alias("gain_share"),
        F.row_number().over(rank).cast("int").alias("rank"),
    )
