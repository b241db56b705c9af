"""Audits and profiles of the histories and the feature table.

All of them reduce with grouped aggregates; distinct users are counted by
grouping on the user first, which combines map-side, instead of a global
distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.functions.timefn import month_start, whole_days
from priorline.operators.pointintime import CUTOFF, checked_cutoff, events_with_cutoff
from priorline.plans.features import (
    BALANCE_FEATURES,
    CASHFLOW_FEATURES,
    FEATURE_COLUMNS,
    RATIO_FEATURES,
    FeatureBuilder,
    cashflow_aggregate,
    with_ratios,
)
from priorline.sources.tables import load_inputs

# Quantiles reported by the distribution profile.
PROFILE_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _history_sources(fb: FeatureBuilder):
    return [
        ("applications", fb.prior_applications()),
        ("balances", fb.prior_balances()),
        ("transactions", fb.prior_transactions()),
    ]


def _coverage(source: str, prior: DataFrame, approximate: bool) -> DataFrame:
    per_user = prior.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    if approximate:
        return prior.agg(
            F.lit(source).alias("source"),
            F.count(F.lit(1)).cast("bigint").alias("prior_rows"),
            F.approx_count_distinct("user_id", 0.01).cast("double").alias("prior_users"),
        )
    return per_user.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("prior_rows"),
        F.count(F.lit(1)).cast("bigint").alias("prior_users"),
    )


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Prior rows and distinct anchor users contributed by each history table."""
    fb = FeatureBuilder(load_inputs(spark, root))
    return reduce(DataFrame.unionByName, [_coverage(s, df, False) for s, df in _history_sources(fb)])


def approx_history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """History coverage with distinct users estimated by HyperLogLog++ (1% rsd)."""
    fb = FeatureBuilder(load_inputs(spark, root))
    return reduce(DataFrame.unionByName, [_coverage(s, df, True) for s, df in _history_sources(fb)])


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each history's anchored rows split into before, at-or-after and no time.

    The prior rows are those that feed the features; the latest one of each
    user is compared with the cutoff again, and one that is not earlier fails
    the job.
    """
    inputs = load_inputs(spark, root)
    return audit_leakage(FeatureBuilder(inputs))


def audit_leakage(fb: FeatureBuilder) -> DataFrame:
    """:func:`leakage_audit` of the histories and prior rows of one feature builder."""
    sources = [
        ("applications", fb.inputs.applications, fb.prior_applications(), "created_at"),
        ("balances", fb.inputs.balances, fb.prior_balances(), "updated_at"),
        ("transactions", fb.inputs.transactions, fb.prior_transactions(), "date"),
    ]
    reports = []
    for source, events, prior, time in sources:
        events = events.select("user_id", F.col(time).alias("_t"))
        joined = events_with_cutoff(events, fb.anchors, max_rows_per_key=fb.max_rows_per_key)
        reports.append(joined.selectExpr(
            f"'{source}' AS source", "1L AS joined", "0L AS prior", f"bigint(_t >= {CUTOFF}) AS late", "bigint(_t IS NULL) AS no_time",
        ).groupBy("source").agg(*[F.sum(c).alias(c) for c in ("joined", "prior", "late", "no_time")]))
        used = prior.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max(time).alias("latest"))
        reports.append(fb.anchors.join(used, "user_id").selectExpr(
            f"'{source}' AS source", "0L AS joined", f"IF({checked_cutoff(['latest'])} IS NULL, 0L, n) AS prior", "0L AS late", "0L AS no_time",
        ))
        reports.append(fb.inputs.spark.range(1).selectExpr(f"'{source}' AS source", "0L AS joined", "0L AS prior", "0L AS late", "0L AS no_time"))
    return reduce(DataFrame.unionByName, reports).groupBy("source").agg(
        F.sum("joined").alias("joined_rows"),
        F.sum("prior").alias("prior_rows"),
        F.coalesce(F.sum("late"), F.lit(0)).alias("at_or_after_rows"),
        F.sum("no_time").alias("null_time_rows"),
    )


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """How far the transaction features differ from what a live scorer could have known.

    Live values leave out rows of the current feed that arrived at or after the
    decision. Both come from one pass over the history: a row counts once for
    training and, if it had arrived, once more for the live view.
    """
    fb = FeatureBuilder(load_inputs(spark, root))
    names = [*CASHFLOW_FEATURES, *(r for r in RATIO_FEATURES if r != "balance_ratio")]
    views = fb.prior_transactions(with_arrival=True).selectExpr(
        "*", f"explode(IF(ingested_at >= {CUTOFF}, array(false), array(false, true))) AS live"
    )
    # The balance ratio takes no part, so its inputs stay empty.
    empty = {c: F.lit(None).cast("double") for c in BALANCE_FEATURES}
    values = with_ratios(cashflow_aggregate(views, "live").withColumns(empty))
    both = values.groupBy("user_id").agg(*[
        F.expr(f"max(IF({'' if live else 'NOT '}live, CAST({c} AS DOUBLE), NULL)) AS {'live' if live else 'training'}_{i}")
        for i, c in enumerate(names) for live in (False, True)
    ])
    aggs = [F.expr("count(1) AS anchors")]
    for i in range(len(names)):
        t, v = f"coalesce(training_{i}, 0D)", f"coalesce(live_{i}, 0D)"
        aggs += [F.expr(f"count_if({t} <> {v}) AS n{i}"), F.expr(f"avg({t}) AS t{i}"), F.expr(f"avg({v}) AS v{i}"),
                 F.expr(f"max(abs({t} - {v})) AS d{i}")]
    entries = ", ".join(
        f"named_struct('feature', '{c}', 'anchors', anchors, 'changed', n{i}, 'mean_training', t{i}, "
        f"'mean_live', v{i}, 'max_abs_change', d{i})"
        for i, c in enumerate(names)
    )
    return fb.anchors.select("user_id").join(both, "user_id", "left").agg(*aggs).selectExpr(f"inline(array({entries}))")


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pre-decision rows of the current feed that arrived after the decision."""
    inputs = load_inputs(spark, root)
    fb = FeatureBuilder(inputs)
    events = fb.bounded(inputs.current_transactions.select("user_id", "date", "ingested_at"), "date")
    joined = events_with_cutoff(events, fb.anchors, max_rows_per_key=fb.max_rows_per_key).where(
        F.col("date") < F.col(CUTOFF)
    )
    late = F.col("ingested_at") >= F.col(CUTOFF)
    per_user = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_prior"),
        F.count(F.when(late, F.lit(1))).alias("_late"),
        F.max(F.when(late, whole_days("date", "ingested_at"))).alias("_lag"),
    )
    return per_user.agg(
        F.coalesce(F.sum("_prior"), F.lit(0)).cast("bigint").alias("prior_rows"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("late_rows"),
        F.count(F.when(F.col("_late") > 0, F.lit(1))).cast("bigint").alias("late_users"),
        F.max("_lag").cast("bigint").alias("max_lag_days"),
    )


def dataset_size(spark: SparkSession, root: str, features_path: str | None = None) -> DataFrame:
    """Users, feature count and class balance of the training table.

    Counts the rows of the feature table itself, so repeated or missing rows
    show. ``features_path`` names a table that is already written; without it
    the features are built.
    """
    features = spark.read.parquet(features_path) if features_path else FeatureBuilder(load_inputs(spark, root)).filled()
    return features.agg(
        F.count(F.lit(1)).cast("bigint").alias("anchor_users"),
        F.lit(len(FEATURE_COLUMNS)).cast("int").alias("feature_columns"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).cast("bigint").alias("positives"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).cast("bigint").alias("negatives"),
    ).withColumn(
        "base_rate",
        F.when(F.col("anchor_users") > 0, F.col("positives") / F.col("anchor_users")).cast("double"),
    )


def anchor_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of anchors: size, repaid count and share, no history."""
    fb = FeatureBuilder(load_inputs(spark, root))
    has_history = fb.cashflow_aggregates().select(
        "user_id", F.col("pre_txn_user_history_days").isNotNull().alias("_has")
    )
    joined = fb.anchors.join(has_history, "user_id", "left")
    grouped = joined.groupBy(month_start("underwritten_at").alias("month")).agg(
        F.count(F.lit(1)).alias("anchors"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("repaid"),
        F.count(F.when(F.col("_has").isNull() | ~F.col("_has"), F.lit(1))).alias("no_history"),
    )
    return grouped.select(
        "month",
        F.col("anchors").cast("bigint"),
        F.col("repaid").cast("bigint"),
        (F.col("repaid") / F.col("anchors")).cast("double").alias("repaid_rate"),
        F.col("no_history").cast("bigint"),
    )


def _filled_sql(c: str) -> str:
    return f"CAST(coalesce({c}, 0) AS DOUBLE)"


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: missing before the fill, zeros after it, min, max and mean."""
    unfilled = FeatureBuilder(load_inputs(spark, root)).unfilled()
    aggs = []
    for i, c in enumerate(FEATURE_COLUMNS):
        v = _filled_sql(c)
        aggs += [
            F.expr(f"count_if({c} IS NULL) AS m{i}"),
            F.expr(f"count_if({v} = 0) AS z{i}"),
            F.expr(f"min({v}) AS lo{i}"),
            F.expr(f"max({v}) AS hi{i}"),
            F.expr(f"avg({v}) AS mu{i}"),
        ]
    row = unfilled.agg(*aggs)
    entries = ", ".join(
        f"named_struct('feature', '{c}', 'missing_before_fill', CAST(m{i} AS BIGINT), "
        f"'zeros', CAST(z{i} AS BIGINT), 'min_value', lo{i}, 'max_value', hi{i}, 'mean_value', mu{i})"
        for i, c in enumerate(FEATURE_COLUMNS)
    )
    return row.selectExpr(f"inline(array({entries}))")


def feature_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per decision month and feature: anchors, mean filled value, missing count."""
    unfilled = FeatureBuilder(load_inputs(spark, root)).unfilled()
    aggs = [F.expr("count(1) AS anchors")]
    for i, c in enumerate(FEATURE_COLUMNS):
        aggs += [F.expr(f"avg({_filled_sql(c)}) AS mu{i}"), F.expr(f"count_if({c} IS NULL) AS m{i}")]
    grouped = unfilled.groupBy(month_start("underwritten_at").alias("month")).agg(*aggs)
    entries = ", ".join(
        f"named_struct('feature', '{c}', 'anchors', CAST(anchors AS BIGINT), 'mean_value', mu{i}, "
        f"'missing_before_fill', CAST(m{i} AS BIGINT))"
        for i, c in enumerate(FEATURE_COLUMNS)
    )
    return grouped.selectExpr("month", f"inline(array({entries}))")


def balance_staleness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per decision month: how many days old each anchor user's newest balance snapshot was.

    Months in which snapshots stopped arriving show as rising quantiles. The
    quantiles are values that occur, never interpolated ones.
    """
    fb = FeatureBuilder(load_inputs(spark, root))
    days = "days_since_last_balance"
    quantiles = {"p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75, "p90_days": 0.9}
    ordered = f"WITHIN GROUP (ORDER BY {days})"
    return (
        fb.anchors.select("user_id", "underwritten_at")
        .join(fb.balance_aggregates().select("user_id", days), "user_id", "left")
        .groupBy(month_start("underwritten_at").alias("month"))
        .agg(
            F.expr("count(1) AS anchors"),
            F.expr(f"count_if({days} IS NULL) AS no_snapshot"),
            F.expr(f"min({days}) AS min_days"),
            *[F.expr(f"CAST(percentile_disc({p}) {ordered} AS BIGINT) AS {name}") for name, p in quantiles.items()],
            F.expr(f"max({days}) AS max_days"),
            F.expr(f"avg({days}) AS mean_days"),
        )
    )


def approx_feature_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of every filled feature in one aggregation pass.

    ``percentile_approx`` keeps a mergeable sketch per partition and returns
    actual values; with ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    filled = FeatureBuilder(load_inputs(spark, root)).filled()
    qs = ", ".join(f"{q!r}D" for q in PROFILE_QUANTILES)
    row = filled.agg(
        *[F.expr(f"percentile_approx(CAST({c} AS DOUBLE), array({qs}), {int(accuracy)}) AS q{i}")
          for i, c in enumerate(FEATURE_COLUMNS)]
    )
    entries = ", ".join(
        f"named_struct('feature', '{c}', 'quantile', {q!r}D, 'value', q{i}[{j}])"
        for i, c in enumerate(FEATURE_COLUMNS)
        for j, q in enumerate(PROFILE_QUANTILES)
    )
    return row.selectExpr(f"inline(array({entries}))").where("value IS NOT NULL")


def history_concentration(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The users holding the most rows of each history table, with their share.

    A top-``top`` report per source (applications, balances, transactions with
    both shards) over all rows, anchored or not: it shows how far one account
    dominates a table, which is what the skew-safe joins are sized for.
    """
    inputs = load_inputs(spark, root)
    sources = [
        ("applications", inputs.applications.select("user_id")),
        ("balances", inputs.balances.select("user_id")),
        ("transactions", inputs.transactions.select("user_id")),
    ]
    reports = []
    for source, rows in sources:
        per_user = rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
        total = rows.agg(F.count(F.lit(1)).alias("_total"), F.lit(1).alias("_one"))
        heaviest = per_user.orderBy(F.col("rows").desc(), F.col("user_id").asc()).limit(top)
        reports.append(
            heaviest.withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one")
            .select(
                F.lit(source).alias("source"),
                "user_id",
                F.col("rows").cast("bigint"),
                (F.col("rows") / F.col("_total")).cast("double").alias("share"),
            )
        )
    return reduce(DataFrame.unionByName, reports)
