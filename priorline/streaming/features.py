"""Point-in-time features kept current while the histories stream in.

Events join the static anchors (users already heavy in the stored history are
salted over several join tasks, as in the batch jobs), only events strictly
before the user's cutoff
pass, and one stateful aggregate per user folds them in. Counts, sums, minima
and maxima (including ``max(struct)`` for the newest snapshot) are
order-insensitive, so arrival order and batch boundaries cannot change the
final rows; an event at or after the cutoff is filtered before it reaches the
state, so it never changes a row. Each batch turns the state of the users it
touched into their finished feature rows, so after every batch the table equals
the batch job over the rows that have arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.functions.money import inflow, nan_to_null, outflow
from priorline.functions.timefn import whole_days
from priorline.operators.skew import DEFAULT_MAX_ROWS_PER_KEY, hot_keys, salted_lookup_join
from priorline.plans.anchors import build_anchors
from priorline.plans.features import (
    ANCHOR_COLUMNS,
    APPLICATION_FEATURES,
    BALANCE_FEATURES,
    CASHFLOW_FEATURES,
    fill_features,
    with_ratios,
    FEATURE_COLUMNS,
)
from priorline.sources.shards import normalise_transactions
from priorline.sources.tables import coerce_timestamp, load_inputs
from priorline.streaming.io import CurrentTableSink, current_rows, output_dir, run_until_caught_up, start, stream_table

CUTOFF = "_cutoff"
#: The streamed histories and the features that each feeds.
FAMILIES = {"app": APPLICATION_FEATURES, "bal": BALANCE_FEATURES, "txn": CASHFLOW_FEATURES}


def materialise_anchors(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Anchors written once, so every micro-batch joins the same fixed table.

    A resumed stream finds them already written and reuses them.
    """
    path = f"{folder}/anchors"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    build_anchors(load_inputs(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _prior(events: DataFrame, anchors: DataFrame, time_col: str, hot: DataFrame) -> DataFrame:
    lookup = anchors.select("user_id", F.col("underwritten_at").alias(CUTOFF))
    joined = salted_lookup_join(events, lookup, "user_id", hot=hot).where(F.col(time_col) < F.col(CUTOFF))
    return joined.withColumn("days_before", whole_days(time_col, CUTOFF))


def stored_hot_users(spark: SparkSession, root: str, families, shards, folder: str,
                     max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY) -> DataFrame:
    """Users whose stored history already exceeds the per-task limit.

    Counted once when the stream starts (a one-column scan and a bounded top-k)
    and written beside the checkpoint, so a resumed stream salts the same users.
    """
    path = f"{folder}/hot_users"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    inputs = load_inputs(spark, root, shards)
    frames = []
    if "app" in families:
        frames.append(inputs.raw("applications").select("user_id"))
    if "bal" in families:
        frames.append(inputs.raw("balances").select("user_id"))
    if "txn" in families:
        frames += [inputs.raw(s).select("user_id") for s in shards]
    users = frames[0]
    for other in frames[1:]:
        users = users.unionByName(other)
    hot_keys(users, "user_id", max_rows_per_key).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _transaction_stream(spark: SparkSession, root: str, shards, max_files: int | None) -> DataFrame:
    streams = [normalise_transactions(stream_table(spark, root, s, max_files), s) for s in shards]
    union = streams[0]
    for other in streams[1:]:
        union = union.unionByName(other)
    return union


# Unified event layout for the whole-matrix stream.
_EVENT_COLS = ["user_id", "_src", "_t", "id", "amount", "available_balance", "current_balance"]


def _as_events(df: DataFrame, src: str, time_col: str) -> DataFrame:
    cols = {
        "user_id": F.col("user_id"),
        "_src": F.lit(src),
        "_t": F.col(time_col),
        "id": F.col("id").cast("double") if "id" in df.columns else F.lit(None).cast("double"),
        "amount": F.col("amount").cast("decimal(18,2)") if "amount" in df.columns else F.lit(None).cast("decimal(18,2)"),
        "available_balance": nan_to_null(F.col("available_balance").cast("double"))
        if "available_balance" in df.columns else F.lit(None).cast("double"),
        "current_balance": nan_to_null(F.col("current_balance").cast("double"))
        if "current_balance" in df.columns else F.lit(None).cast("double"),
    }
    return df.select(*[cols[c].alias(c) for c in _EVENT_COLS])


def _family_aggregates() -> list:
    src = F.col("_src")
    app, bal, txn = src == "app", src == "bal", src == "txn"
    return [
        F.count(F.when(app, F.lit(1))).alias("_apps"),
        F.max(F.when(app, F.col("days_before"))).alias("days_since_first_pre_app"),
        F.min(F.when(app, F.col("days_before"))).alias("days_since_last_pre_app"),
        F.max(F.when(bal, F.struct(
            F.col("_t").alias("updated_at"), "current_balance", "available_balance", "days_before"
        ))).alias("_newest"),
        F.count(F.when(txn, F.lit(1))).alias("_txns"),
        F.count(F.when(txn, F.col("id"))).alias("_ids"),
        F.sum(F.when(txn, F.col("amount"))).alias("_net"),
        F.sum(F.when(txn, inflow("amount"))).alias("_in"),
        F.sum(F.when(txn, outflow("amount"))).alias("_out"),
        F.max(F.when(txn, F.col("days_before"))).alias("pre_txn_user_history_days"),
        F.min(F.when(txn, F.col("days_before"))).alias("pre_txn_days_since_last"),
    ]


def _family_columns(state: DataFrame) -> DataFrame:
    """Feature columns from the per-user state, NULL for a family without rows."""
    has_apps = F.col("_apps") > 0
    has_txns = F.col("_txns") > 0
    return state.select(
        "user_id",
        F.when(has_apps, F.col("_apps")).cast("bigint").alias("pre_app_count"),
        "days_since_first_pre_app",
        "days_since_last_pre_app",
        F.col("_newest.available_balance").alias("last_available_balance"),
        F.col("_newest.current_balance").alias("last_current_balance"),
        F.col("_newest.days_before").alias("days_since_last_balance"),
        F.when(has_txns, F.col("_ids")).cast("bigint").alias("pre_txn_count"),
        F.when(has_txns, F.coalesce(F.col("_net"), F.lit(0))).cast("double").alias("pre_txn_net_sum"),
        F.when(has_txns, F.col("_in")).cast("double").alias("pre_txn_inflow_sum"),
        F.when(has_txns, F.col("_out")).cast("double").alias("pre_txn_outflow_sum"),
        "pre_txn_user_history_days",
        "pre_txn_days_since_last",
    )


def _feature_rows(anchors: DataFrame, state: DataFrame, families, how: str) -> DataFrame:
    """Finished rows: the whole filled table for all three histories, else the features of those streamed."""
    found = _family_columns(state)
    if set(families) == set(FAMILIES):
        joined = anchors.select(*ANCHOR_COLUMNS).join(found, "user_id", how)
        return fill_features(with_ratios(joined).select(*ANCHOR_COLUMNS, *FEATURE_COLUMNS))
    columns = [c for family in families for c in FAMILIES[family]]
    return anchors.select("user_id").join(found, "user_id", how).select("user_id", *columns)


def _start(
    spark: SparkSession,
    root: str,
    folder: str,
    families,
    max_files_per_trigger: int | None,
    shards,
    processing_time: str | None = None,
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
):
    anchors = materialise_anchors(spark, root, folder)
    events = []
    if "app" in families:
        apps = coerce_timestamp(stream_table(spark, root, "applications", max_files_per_trigger), "created_at")
        events.append(_as_events(apps, "app", "created_at"))
    if "bal" in families:
        bal = coerce_timestamp(stream_table(spark, root, "balances", max_files_per_trigger), "updated_at")
        events.append(_as_events(bal, "bal", "updated_at"))
    if "txn" in families:
        txn = _transaction_stream(spark, root, shards, max_files_per_trigger)
        events.append(_as_events(txn, "txn", "date"))
    stream = events[0]
    for other in events[1:]:
        stream = stream.unionByName(other)
    hot = stored_hot_users(spark, root, families, shards, folder, max_rows_per_key)
    prior = _prior(stream, anchors, "_t", hot)
    state = prior.groupBy("user_id").agg(*_family_aggregates())

    def rows(batch: DataFrame, batch_id: int) -> DataFrame:
        # The first batch also stores the users without any event yet.
        known = batch.sparkSession.read.parquet(f"{folder}/anchors")
        return _feature_rows(known, batch, families, "inner" if batch_id else "left")

    return start(state, f"{folder}/checkpoint", sink=CurrentTableSink(f"{folder}/features", rows),
                 continuous_trigger=processing_time)


def start_feature_stream(
    spark: SparkSession,
    root: str,
    out: str,
    families=("app", "bal", "txn"),
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    shards=("transactions", "transactions_legacy"),
):
    """Keep the feature table current as files keep landing.

    Returns the running ``StreamingQuery``; read the table at any time with
    :func:`current_features`. Stopping and starting again with the same ``out``
    resumes from the checkpoint.
    """
    return _start(spark, root, out.rstrip("/"), families, max_files_per_trigger, shards, processing_time)


def current_features(spark: SparkSession, out: str) -> DataFrame:
    """One finished feature row per anchor user, as of the last batch of the stream with ``out`` as its folder."""
    return current_rows(spark, f"{out.rstrip('/')}/features")


def stream_features(
    spark: SparkSession,
    root: str,
    families: Sequence[str],
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    shards=("transactions", "transactions_legacy"),
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Run the streams of ``families`` until they caught up and return the feature table.

    A restart with the same ``out`` resumes from its checkpoint.
    """
    folder = output_dir(spark, "feature_stream", out)
    run_until_caught_up(_start(spark, root, folder, families, max_files_per_trigger, shards, max_rows_per_key=max_rows_per_key))
    return current_features(spark, folder)


def streaming_application_features(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Application features kept current as applications stream in."""
    return stream_features(spark, root, ("app",), out, max_files_per_trigger)


def streaming_balance_asof(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Newest pre-decision snapshot per anchor user, kept current as snapshots
    stream in out of order."""
    return stream_features(spark, root, ("bal",), out, max_files_per_trigger)


def streaming_cashflow_features(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cash-flow features kept current as both transaction shards stream in."""
    return stream_features(spark, root, ("txn",), out, max_files_per_trigger)


def streaming_feature_matrix(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The sixteen-feature table maintained from all three history streams."""
    return stream_features(spark, root, tuple(FAMILIES), out, max_files_per_trigger)
