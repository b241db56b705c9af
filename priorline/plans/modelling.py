"""Training-data split, model fit, holdout scoring and the end-to-end runs.

The filled feature table is split once (stratified, seeded) and checkpointed
with its model vectors, so every fit reads the same materialised rows. Test
rows never reach a fit or the parameter search.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.model.explain import explain
from priorline.model.gbt import fit, model_input, score, split_importance
from priorline.model.params import PARAM_NAMES, SEARCH_SPACE, SEED, ParamSet, newest_params
from priorline.model.search import FOLDS, cross_validate, search
from priorline.operators.metrics import (
    K_PERCENTS,
    average_precision,
    classification_report,
    precision_at_k,
)
from priorline.operators.sampling import assign_folds, stratified_split as split_rows
from priorline.plans.features import FEATURE_COLUMNS, FeatureBuilder, to_design_matrix
from priorline.plans.scoring import build_scored
from priorline.session import new_output_path, work_dir
from priorline.sources.tables import LendingInputs, load_inputs

ROWS_PER_TRAINING_PARTITION = 300_000
ROWS_PER_EXPLAINING_PARTITION = 10_000


def fixed_order(rows: DataFrame, n: int) -> DataFrame:
    """Rows placed by user id in a number of partitions that depends on the row count only."""
    return rows.repartition(n // ROWS_PER_TRAINING_PARTITION + 1, "user_id").sortWithinPartitions("user_id")


class ModelRun:
    """Features, split, folds and fitted models for one set of inputs."""

    def __init__(self, inputs: LendingInputs, seed: int = SEED):
        self.inputs = inputs
        self.spark = inputs.spark
        self.seed = seed
        self.features = FeatureBuilder(inputs)

    @cached_property
    def filled(self) -> DataFrame:
        """The feature table, written once: the split and the model input both read it."""
        work_dir(self.spark)
        return self.features.filled().checkpoint()

    @cached_property
    def split(self) -> DataFrame:
        return split_rows(self.filled.select("user_id", "label"), seed=self.seed)

    @cached_property
    def rows(self) -> DataFrame:
        """Model input rows with their split, materialised once.

        The checkpoint cuts the lineage (features, joins, ranking) so a lost
        executor recomputes nothing upstream, and sizes the partitions for the
        many small jobs of a boosted-tree fit. Partitions and row order depend
        on the rows alone, so a fit gives the same model on any cluster.
        """
        return self.split_rows(self.filled, FEATURE_COLUMNS)

    def split_rows(self, filled: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Model input of the named features; ``filled`` has the users of the feature table."""
        work_dir(self.spark)
        joined = model_input(to_design_matrix(filled, columns)).join(self.split.select("user_id", "split"), "user_id")
        return fixed_order(joined, self.split.count()).checkpoint(eager=True)

    @cached_property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train").drop("split")

    @cached_property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test").drop("split")

    @cached_property
    def train_folds(self) -> DataFrame:
        return fixed_order(assign_folds(self.train, folds=FOLDS, seed=self.seed), self.split.count()).checkpoint(eager=True)

    def saved_params(self, table: str | None = None) -> tuple[int, ParamSet]:
        """The newest set of the ``saved_params`` input, or of a parameter
        table written by :func:`hyperparameter_search` when ``table`` is given."""
        saved = self.inputs.saved_params if table is None else self.spark.read.parquet(table)
        return newest_params(saved)

    def fit(self, params: ParamSet):
        return fit(self.spark, self.train, params, self.seed)

    def test_scores(self, params: ParamSet) -> DataFrame:
        model, _ = self.fit(params)
        return score(model, self.test)


def holdout_summary(scores: DataFrame) -> DataFrame:
    """One row: test size, positives, base rate, AP, accuracy and p_at_k."""
    counts = scores.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).cast("bigint").alias("n_test_positive"),
        F.avg(F.when(F.col("prediction") == F.col("label"), F.lit(1.0)).otherwise(F.lit(0.0))).alias("accuracy"),
    ).withColumn(
        "base_rate", F.when(F.col("n_test") > 0, F.col("n_test_positive") / F.col("n_test")).cast("double")
    )
    ap = average_precision(scores).select("average_precision")
    pak = precision_at_k(scores)
    wide = pak.groupBy().pivot("k_percent", list(K_PERCENTS)).agg(F.first("precision"))
    wide = wide.select(*[F.col(str(k)).cast("double").alias(f"p_at_{k}") for k in K_PERCENTS])
    one = F.lit(1).alias("_one")
    joined = counts.select("*", one).join(ap.select("*", one), "_one").join(wide.select("*", one), "_one")
    return joined.select(
        "n_test",
        "n_test_positive",
        "base_rate",
        "average_precision",
        F.coalesce(F.col("accuracy"), F.lit(0.0)).alias("accuracy"),
        *[f"p_at_{k}" for k in K_PERCENTS],
    )


def _run(spark: SparkSession, root: str) -> ModelRun:
    return ModelRun(load_inputs(spark, root))


# Query functions --------------------------------------------------------------


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Anchor users split 80/20 into train and test, keeping the class mix."""
    return _run(spark, root).split


def fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Training users in five shuffled folds of near-equal size."""
    run = _run(spark, root)
    train = run.split.where(F.col("split") == "train").select("user_id", "label")
    return assign_folds(train, folds=FOLDS, seed=run.seed).select("user_id", "label", "fold")


def split_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per split and class."""
    return _run(spark, root).split.groupBy("split", "label").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def fit_repayment_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training users with the newest saved set; the model is saved
    for scoring and its location returned with its size."""
    run = _run(spark, root)
    set_id, params = run.saved_params()
    model, path = run.fit(params)
    depth = max((int(tree.depth.max()) for tree, _ in model.trees), default=0)
    row = [(set_id, len(model.trees), depth, run.train.count(), path)]
    return spark.createDataFrame(
        row, "param_set_id bigint, trees int, max_depth int, train_rows bigint, model_path string"
    )


def repayment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test users scored by the model fitted on training users."""
    run = _run(spark, root)
    return run.test_scores(run.saved_params()[1])


def score_explanations(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature raised or lowered every test user's score, strongest reason against them first."""
    run = _run(spark, root)
    model, _ = run.fit(run.saved_params()[1])
    # An explanation takes far longer than a score, so the rows go to many more tasks.
    return explain(model, run.test.repartition(run.split.count() // ROWS_PER_EXPLAINING_PARTITION + 1, "user_id"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split count, gain share and rank of each feature in the fitted model."""
    run = _run(spark, root)
    _, path = run.fit(run.saved_params()[1])
    return split_importance(spark, path)


def repayment_model_trees(spark: SparkSession, root: str) -> DataFrame:
    """The nodes of the fitted trees, to audit the model or to score with it elsewhere."""
    run = _run(spark, root)
    return spark.read.parquet(f"{run.fit(run.saved_params()[1])[1]}/trees")


def cross_validation(spark: SparkSession, root: str, params: ParamSet | None = None) -> DataFrame:
    """Five-fold cross-validated average precision of one parameter set."""
    run = _run(spark, root)
    chosen = params or run.saved_params()[1]
    return cross_validate(spark, run.train_folds, chosen, FOLDS, run.seed)


def save_params(spark: SparkSession, trials: DataFrame, path: str) -> DataFrame:
    """Write the best trial as a one-row table in the saved-parameter layout."""
    best = trials.where(F.col("is_best")).select(
        F.lit(1).cast("bigint").alias("param_set_id"),
        F.localtimestamp().cast("timestamp_ntz").alias("saved_at"),
        *PARAM_NAMES,
    )
    best.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def hyperparameter_search(
    spark: SparkSession,
    root: str,
    n_trials: int = 150,
    params_path: str | None = None,
    space: dict = SEARCH_SPACE,
) -> DataFrame:
    """Seeded random search, each trial scored by five-fold CV on training users.

    The best set is written to ``params_path`` (default: a fresh folder under
    the shared work folder) so a later run can skip the search.
    """
    run = _run(spark, root)
    trials = search(spark, run.train_folds, n_trials=n_trials, folds=FOLDS, seed=run.seed, space=space)
    save_params(spark, trials, params_path or new_output_path(spark, "best_params"))
    return trials


def holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """Size, base rate, AP, accuracy and precision at the cutoffs on test users."""
    run = _run(spark, root)
    return holdout_summary(run.test_scores(run.saved_params()[1]))


def holdout_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the test predictions."""
    run = _run(spark, root)
    return classification_report(run.test_scores(run.saved_params()[1]))


def _report_run(spark: SparkSession, run: ModelRun, params: ParamSet, lead: F.Column, report_path: str | None):
    """Fit, score and report; the per-class report and importances are written
    beside the summary under ``report_path``."""
    model, path = run.fit(params)
    scores = score(model, run.test).cache()
    base = report_path or new_output_path(spark, "run_report")
    classification_report(scores).write.mode("errorifexists").parquet(f"{base}/classification_report")
    split_importance(spark, path).write.mode("errorifexists").parquet(f"{base}/feature_importance")
    summary = holdout_summary(scores)
    return summary.select(lead, *summary.columns)


def repayment_run_saved(
    spark: SparkSession, root: str, report_path: str | None = None, params_table: str | None = None
) -> DataFrame:
    """The whole run from saved parameters: no search, fit with the newest set.

    ``params_table`` points at the best-parameter table of an earlier search;
    by default the ``saved_params`` input table is used.
    """
    run = _run(spark, root)
    set_id, params = run.saved_params(params_table)
    return _report_run(spark, run, params, F.lit(set_id).cast("bigint").alias("param_set_id"), report_path)


def repayment_run_tuned(
    spark: SparkSession,
    root: str,
    n_trials: int = 150,
    report_path: str | None = None,
    space: dict = SEARCH_SPACE,
) -> DataFrame:
    """The whole run with a parameter search; the best trial is refitted on all
    training users and reported."""
    run = _run(spark, root)
    trials = search(spark, run.train_folds, n_trials=n_trials, folds=FOLDS, seed=run.seed, space=space)
    base = report_path or new_output_path(spark, "run_report")
    save_params(spark, trials, f"{base}/best_params")
    best = trials.where(F.col("is_best")).collect()[0]
    params = ParamSet(**{name: best[name] for name in PARAM_NAMES})
    return _report_run(spark, run, params, F.lit(int(best["trial"])).cast("int").alias("best_trial"), base)


def model_vs_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model against the production scorecard on the same test users."""
    run = _run(spark, root)
    model_scores = run.test_scores(run.saved_params()[1]).select("user_id", "label", F.col("score").alias("_model"))
    logged = build_scored(run.inputs, run.features.anchors).select("user_id", F.col("score").alias("_card"))
    both = model_scores.join(logged, "user_id").cache()
    model_view = both.select("user_id", "label", F.col("_model").alias("score"))
    card_view = both.select("user_id", "label", F.col("_card").alias("score"))
    one = F.lit(1).alias("_one")
    m_ap = average_precision(model_view).select(F.col("n_rows").alias("compared_rows"),
                                                F.col("average_precision").alias("model_average_precision"), one)
    c_ap = average_precision(card_view).select(F.col("average_precision").alias("scorecard_average_precision"), one)
    m_p = precision_at_k(model_view, k_percents=[10]).select(F.col("precision").alias("model_p_at_10"), one)
    c_p = precision_at_k(card_view, k_percents=[10]).select(F.col("precision").alias("scorecard_p_at_10"), one)
    return (
        m_ap.join(c_ap, "_one").join(m_p, "_one").join(c_p, "_one")
        .select("compared_rows", "model_average_precision", "scorecard_average_precision",
                "model_p_at_10", "scorecard_p_at_10")
    )
