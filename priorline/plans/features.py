"""Point-in-time features: sixteen columns per anchor from earlier history.

Three independent branches read the anchors' key and cutoff: applications,
balance snapshots and bank transactions (both shards). Each branch keeps the
events strictly before the cutoff, reduces them to one row per user with a
map-side combinable aggregate, and the reduced rows are left-joined to the
anchors. Raw histories are never joined to each other, which would multiply
rows. Ratios are derived before missing values are filled with 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.functions.money import inflow, outflow
from priorline.functions.ratios import EPSILON, smoothed_ratio_sql
from priorline.operators.pointintime import CUTOFF, checked_cutoff, prior_events
from priorline.operators.skew import DEFAULT_MAX_ROWS_PER_KEY
from priorline.operators.topone import last_per_key
from priorline.plans.anchors import build_anchors
from priorline.session import new_output_path, work_dir
from priorline.sources.tables import LendingInputs, load_inputs

APPLICATION_FEATURES = ("pre_app_count", "days_since_first_pre_app", "days_since_last_pre_app")
BALANCE_FEATURES = ("last_available_balance", "last_current_balance", "days_since_last_balance")
CASHFLOW_FEATURES = (
    "pre_txn_count",
    "pre_txn_net_sum",
    "pre_txn_inflow_sum",
    "pre_txn_outflow_sum",
    "pre_txn_user_history_days",
    "pre_txn_days_since_last",
)
RATIO_FEATURES = (
    "balance_ratio",
    "pre_txn_inflow_ratio_sum",
    "pre_txn_avg_txns_per_day",
    "pre_txn_avg_net_flow_per_day",
)
# The sixteen model features, in model-input order.
FEATURE_COLUMNS = APPLICATION_FEATURES + BALANCE_FEATURES + CASHFLOW_FEATURES + RATIO_FEATURES
ANCHOR_COLUMNS = ("user_id", "advance_id", "underwritten_at", "label")


class FeatureBuilder:
    """Builds the feature branches for one set of inputs and anchors.

    ``max_rows_per_key`` is the event count above which a user's history is
    spread over several join tasks (see ``operators.skew``). The anchors feed
    every branch, so they are checkpointed once (one row per user, small next
    to the histories) instead of being recomputed by each branch.
    """

    def __init__(self, inputs: LendingInputs, anchors: DataFrame | None = None,
                 max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY):
        self.inputs = inputs
        if anchors is None:
            work_dir(inputs.spark)
            anchors = build_anchors(inputs).checkpoint(eager=True)
        self.anchors = anchors
        self.max_rows_per_key = max_rows_per_key

    @cached_property
    def latest_cutoff(self):
        """The latest anchor cutoff, or None without anchors (one small aggregate)."""
        return self.anchors.agg(F.max("underwritten_at").cast("string").alias("c")).first()["c"]

    def bounded(self, events: DataFrame, time_col: str) -> DataFrame:
        """Drop events no anchor can use before the join.

        Nothing at or after the latest cutoff can count for any user, so this
        global bound is a plain literal filter that Spark pushes into the
        Parquet scan, skipping row groups and partitions of later history.
        """
        if self.latest_cutoff is None:
            return events
        return events.where(F.col(time_col) < F.lit(self.latest_cutoff).cast("timestamp_ntz"))

    def _prior(self, events: DataFrame, time_col: str) -> DataFrame:
        return prior_events(self.bounded(events, time_col), self.anchors, time_col,
                            max_rows_per_key=self.max_rows_per_key)

    # Applications ---------------------------------------------------------
    def prior_applications(self) -> DataFrame:
        events = self.inputs.applications.select("user_id", "application_id", "created_at")
        return self._prior(events, "created_at").select("user_id", "application_id", "created_at", "days_before")

    def application_aggregates(self) -> DataFrame:
        return self.prior_applications().groupBy("user_id").agg(
            F.expr("CAST(count(1) AS BIGINT) AS pre_app_count"),
            F.expr("max(days_before) AS days_since_first_pre_app"),
            F.expr("min(days_before) AS days_since_last_pre_app"),
            F.expr("max(created_at) AS latest_application"),
        )

    # Balances -------------------------------------------------------------
    def prior_balances(self) -> DataFrame:
        events = self.inputs.balances.select("user_id", "updated_at", "available_balance", "current_balance")
        return self._prior(events, "updated_at").select(
            "user_id", "updated_at", "available_balance", "current_balance", "days_before"
        )

    def balance_aggregates(self) -> DataFrame:
        """The newest prior snapshot as a whole row: later time, then the higher
        current balance, then the higher available balance; NULLs rank last."""
        newest = last_per_key(
            self.prior_balances(),
            ["user_id"],
            ["updated_at", "current_balance", "available_balance"],
            ["days_before"],
        )
        return newest.selectExpr(
            "user_id",
            "available_balance AS last_available_balance",
            "current_balance AS last_current_balance",
            "days_before AS days_since_last_balance",
            "updated_at AS latest_balance",
        )

    # Transactions ---------------------------------------------------------
    def prior_transactions(self, with_arrival: bool = False) -> DataFrame:
        """``with_arrival`` adds when each row arrived, and the cutoff."""
        arrival = ["ingested_at"] if with_arrival else []
        events = self.inputs.transactions.select("user_id", "id", "date", "amount", *arrival)
        prior = self._prior(events, "date")
        return prior.select("user_id", "id", "date", "amount", inflow("amount").alias("inflow"),
                            outflow("amount").alias("outflow"), "days_before", *arrival, *([CUTOFF] if with_arrival else []))

    def cashflow_aggregates(self) -> DataFrame:
        return cashflow_aggregate(self.prior_transactions())

    # Assembly -------------------------------------------------------------
    def unfilled(self) -> DataFrame:
        base = self.anchors.select(*ANCHOR_COLUMNS)
        joined = (
            base.join(self.application_aggregates(), "user_id", "left")
            .join(self.balance_aggregates(), "user_id", "left")
            .join(self.cashflow_aggregates(), "user_id", "left")
        )
        cutoff = F.expr(checked_cutoff(["latest_application", "latest_balance", "latest_transaction"]))
        return with_ratios(joined.withColumn("underwritten_at", cutoff)).select(*ANCHOR_COLUMNS, *FEATURE_COLUMNS)

    def filled(self) -> DataFrame:
        return fill_features(self.unfilled())


def cashflow_aggregate(prior: DataFrame, *keys: str) -> DataFrame:
    """Count, exact net/in/out sums and tenure/recency per user (and further ``keys``).

    The count skips NULL ids but is not distinct. Sums run in DECIMAL so they
    are exact and independent of partitioning, and are returned as DOUBLE.
    """
    return prior.groupBy("user_id", *keys).agg(
        F.expr("CAST(count(id) AS BIGINT) AS pre_txn_count"),
        F.expr("CAST(coalesce(sum(amount), 0) AS DOUBLE) AS pre_txn_net_sum"),
        F.expr("CAST(sum(inflow) AS DOUBLE) AS pre_txn_inflow_sum"),
        F.expr("CAST(sum(outflow) AS DOUBLE) AS pre_txn_outflow_sum"),
        F.expr("max(days_before) AS pre_txn_user_history_days"),
        F.expr("min(days_before) AS pre_txn_days_since_last"),
        F.expr("max(date) AS latest_transaction"),
    )


# Numerator and denominator (before smoothing) of each ratio feature.
RATIO_DEFINITIONS = {
    "balance_ratio": ("last_available_balance", "last_current_balance"),
    "pre_txn_inflow_ratio_sum": ("pre_txn_inflow_sum", "pre_txn_inflow_sum + pre_txn_outflow_sum"),
    "pre_txn_avg_txns_per_day": ("pre_txn_count", "pre_txn_user_history_days"),
    "pre_txn_avg_net_flow_per_day": ("pre_txn_net_sum", "pre_txn_user_history_days"),
}


def with_ratios(df: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    """The four smoothed ratios, computed from unfilled inputs."""
    ratios = [f"{smoothed_ratio_sql(n, d, epsilon)} AS {name}" for name, (n, d) in RATIO_DEFINITIONS.items()]
    return df.selectExpr("*", *ratios)


def fill_features(unfilled: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Every NULL among the named features becomes 0, keeping each column's type; other columns stay in front."""
    types = {f.name: f.dataType.simpleString() for f in unfilled.schema.fields}
    filled = [f"coalesce({c}, CAST(0 AS {types[c]})) AS {c}" for c in columns]
    return unfilled.selectExpr(*[c for c in unfilled.columns if c not in columns], *filled)


def _anchored(anchors: DataFrame, aggregates: DataFrame, columns) -> DataFrame:
    return anchors.select("user_id").join(aggregates, "user_id", "left").select("user_id", *columns)


# Query functions --------------------------------------------------------------


def prior_applications(spark: SparkSession, root: str) -> DataFrame:
    """Anchor users' applications strictly before the decision, with age in days."""
    return FeatureBuilder(load_inputs(spark, root)).prior_applications()


def application_features(spark: SparkSession, root: str) -> DataFrame:
    """Application count, first and last application age per anchor user."""
    fb = FeatureBuilder(load_inputs(spark, root))
    return _anchored(fb.anchors, fb.application_aggregates(), APPLICATION_FEATURES)


def prior_balances(spark: SparkSession, root: str) -> DataFrame:
    """Anchor users' balance snapshots strictly before the decision."""
    return FeatureBuilder(load_inputs(spark, root)).prior_balances()


def balance_asof(spark: SparkSession, root: str) -> DataFrame:
    """Newest balance snapshot before the decision and its age, per anchor user."""
    fb = FeatureBuilder(load_inputs(spark, root))
    return _anchored(fb.anchors, fb.balance_aggregates(), BALANCE_FEATURES)


def prior_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Anchor users' transactions from both shards before the decision, split
    into money in and money out."""
    return FeatureBuilder(load_inputs(spark, root)).prior_transactions()


def cashflow_features(spark: SparkSession, root: str) -> DataFrame:
    """Cash-flow count, sums, tenure and recency before the decision per anchor user."""
    fb = FeatureBuilder(load_inputs(spark, root))
    return _anchored(fb.anchors, fb.cashflow_aggregates(), CASHFLOW_FEATURES)


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """The four smoothed ratios from unfilled balance and cash-flow features."""
    fb = FeatureBuilder(load_inputs(spark, root))
    joined = (
        fb.anchors.select("user_id")
        .join(fb.balance_aggregates(), "user_id", "left")
        .join(fb.cashflow_aggregates(), "user_id", "left")
    )
    return with_ratios(joined).select("user_id", *RATIO_FEATURES)


def feature_matrix_unfilled(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen features before missing values become 0."""
    return FeatureBuilder(load_inputs(spark, root)).unfilled()


def write_feature_matrix(features: DataFrame, path: str) -> None:
    features.write.mode("errorifexists").parquet(path)


def feature_matrix(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Build, write and return the leakage-free training table.

    One row per anchor user with the label and the sixteen filled features.
    The table is written to ``output_path`` (default: a fresh folder under the
    shared work folder) and the written copy is returned, so later jobs read
    it instead of recomputing the joins.
    """
    features = FeatureBuilder(load_inputs(spark, root)).filled()
    path = output_path or new_output_path(spark, "feature_matrix")
    write_feature_matrix(features, path)
    return spark.read.parquet(path)


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model input: key, integer label and the sixteen features as one array."""
    filled = FeatureBuilder(load_inputs(spark, root)).filled()
    return to_design_matrix(filled)


def to_design_matrix(filled: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, keys: Sequence[str] = ("user_id", "label")) -> DataFrame:
    """The keys and the named features as one array."""
    vector = ", ".join(f"CAST({c} AS DOUBLE)" for c in columns)
    return filled.selectExpr(*keys, f"array({vector}) AS features")
