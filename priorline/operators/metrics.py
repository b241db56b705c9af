"""Ranking and classification metrics over a scored table.

The scored table has a key, an integer label (1 = positive) and a score.
Every metric is a DataFrame; row-level data stays on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorline.operators.ranking import rank_within_groups, running_totals

# Top-k cutoffs in percent: 10, 15, ..., 90.
K_PERCENTS: tuple[int, ...] = tuple(range(10, 95, 5))


def average_precision(
    scored: DataFrame, score: str = "score", label: str = "label", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Step-wise average precision per group.

    Over distinct scores in descending order, the sum of (positives at the
    score / all positives) x (precision of all rows scoring at least that
    much). Ties form one step; 0 when a group has no positive. This is not the
    trapezoid area under the precision-recall curve.
    """
    per_score = scored.groupBy(*group_cols, score).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("bigint")).alias("_p")
    )
    return average_precision_of_counts(per_score, score, group_cols)


def average_precision_of_counts(per_score: DataFrame, score: str = "score", group_cols: Sequence[str] = ()) -> DataFrame:
    """Average precision from the rows (``_n``) and positives (``_p``) at each distinct score."""
    cum = running_totals(per_score, group_cols, [F.col(score).desc()], ["_n", "_p"])
    term = F.col("_p").cast("double") * F.col("_p_cum").cast("double") / F.col("_n_cum").cast("double")
    agg = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("n_positive"),
        F.sum(term).alias("_ap_sum"),
    ]
    grouped = cum.groupBy(*group_cols).agg(*agg) if group_cols else cum.agg(*agg)
    ap = F.when(F.col("n_positive") == 0, F.lit(0.0)).otherwise(F.col("_ap_sum") / F.col("n_positive"))
    return grouped.select(*group_cols, "n_rows", "n_positive", ap.cast("double").alias("average_precision"))


def precision_at_k(
    scored: DataFrame,
    score: str = "score",
    label: str = "label",
    key: str = "user_id",
    k_percents: Sequence[int] = K_PERCENTS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Precision among the top k percent per group, ordered by score then key.

    ``rows_counted`` is ``floor(n * (k / 100))``; precision is NULL when it is
    0. Each row is assigned to the smallest cutoff that contains it, counted
    once per group and cutoff, and the 17 per-cutoff counts are accumulated.
    """
    ks = sorted(k_percents)
    ranked = rank_within_groups(scored, group_cols, [F.col(score).desc(), F.col(key).asc()], "_rank", "_n")
    branches = " ".join(f"WHEN _rank <= {_top_rows_sql('_n', k)} THEN {k}" for k in ks)
    hits = (
        ranked.selectExpr(*[f"`{g}`" for g in group_cols], f"CASE {branches} END AS k_percent", f"`{label}` AS _label")
        .groupBy(*group_cols, "k_percent")
        .agg(F.expr("sum(CAST(_label AS BIGINT)) AS _hits"), F.expr("count(1) AS _rows"))
    )
    # Rows beyond the last cutoff have no k_percent but count towards the size.
    sizes = hits.groupBy(*group_cols).agg(F.expr("coalesce(sum(_rows), 0) AS _n"))
    ks_sql = ", ".join(str(k) for k in ks)
    grid = sizes.selectExpr("*", f"explode(array({ks_sql})) AS k_percent")
    joined = grid.join(hits.drop("_rows"), [*group_cols, "k_percent"], "left")
    partition = ", ".join(f"`{g}`" for g in group_cols)
    window = f"OVER ({'PARTITION BY ' + partition if group_cols else ''} ORDER BY k_percent "
    window += "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return joined.selectExpr(
        *[f"`{g}`" for g in group_cols],
        "CAST(k_percent AS INT) AS k_percent",
        f"{_top_rows_sql('_n', 'k_percent')} AS rows_counted",
        f"coalesce(sum(coalesce(_hits, 0)) {window}, 0) AS _cum_hits",
    ).selectExpr(
        *[f"`{g}`" for g in group_cols],
        "k_percent",
        "rows_counted",
        "CAST(CASE WHEN rows_counted > 0 THEN _cum_hits / rows_counted END AS DOUBLE) AS precision",
    )


def _top_rows_sql(n: str, k) -> str:
    """SQL text of ``floor(n * (k / 100))`` in binary double arithmetic."""
    return f"CAST(floor(CAST({n} AS DOUBLE) * (CAST({k} AS DOUBLE) / 100.0D)) AS BIGINT)"


def top_ranked(
    scored: DataFrame, k_percent: float, score: str = "score", label: str = "label", key: str = "user_id"
) -> DataFrame:
    """The rows in the top ``k_percent`` by score, then key, with their rank."""
    ranked = rank_within_groups(scored, [], [F.col(score).desc(), F.col(key).asc()], "rank", "_n")
    keep = F.floor(F.col("_n").cast("double") * F.lit(k_percent / 100)).cast("bigint")
    return ranked.where(F.col("rank") <= keep).select(
        F.col(key), F.col(score).cast("double").alias("score"), F.col(label).cast("int").alias("label"), "rank"
    )


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn and n with label 1 as the positive class (one row)."""
    lab = F.col(label)
    pred = F.col(prediction)

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    return scored.agg(
        count_if((lab == 1) & (pred == 1)).alias("tp"),
        count_if((lab == 0) & (pred == 1)).alias("fp"),
        count_if((lab == 1) & (pred == 0)).alias("fn"),
        count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / {den} ELSE 0.0D END"


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and averages.

    Classes are 0 and 1 and appear when they occur as a label or a prediction.
    An undefined ratio is 0. The accuracy row has NULL precision and recall and
    the share of correct predictions as its F1 value. Everything is derived
    from the one-row confusion counts.
    """
    counts = confusion_counts(scored, label, prediction)
    classes = counts.selectExpr(
        "n",
        "inline(array("
        "named_struct('row_label', '0', 'correct', tn, 'predicted', tn + fn, 'support', tn + fp), "
        "named_struct('row_label', '1', 'correct', tp, 'predicted', tp + fp, 'support', tp + fn)))",
    ).where("support > 0 OR predicted > 0")
    classes = classes.selectExpr(
        "row_label",
        "support",
        "n",
        f"{_ratio_sql('correct', 'predicted')} AS precision",
        f"{_ratio_sql('correct', 'support')} AS recall",
    ).selectExpr(
        "*",
        "CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0D END "
        "AS f1_score",
    )
    class_rows = classes.selectExpr("row_label", "precision", "recall", "f1_score", "CAST(support AS BIGINT) AS support")
    averages = classes.agg(
        F.expr("avg(precision) AS mp"),
        F.expr("avg(recall) AS mr"),
        F.expr("avg(f1_score) AS mf"),
        F.expr("sum(precision * support) AS wp"),
        F.expr("sum(recall * support) AS wr"),
        F.expr("sum(f1_score * support) AS wf"),
        F.expr("coalesce(max(n), 0) AS n"),
    )
    accuracy = counts.selectExpr(
        "'accuracy' AS row_label",
        "CAST(NULL AS DOUBLE) AS precision",
        "CAST(NULL AS DOUBLE) AS recall",
        f"{_ratio_sql('tp + tn', 'n')} AS f1_score",
        "CAST(n AS BIGINT) AS support",
    )
    macro = averages.selectExpr(
        "'macro avg' AS row_label",
        "coalesce(mp, 0.0D) AS precision",
        "coalesce(mr, 0.0D) AS recall",
        "coalesce(mf, 0.0D) AS f1_score",
        "CAST(n AS BIGINT) AS support",
    )
    weighted = averages.selectExpr(
        "'weighted avg' AS row_label",
        f"{_ratio_sql('coalesce(wp, 0.0D)', 'n')} AS precision",
        f"{_ratio_sql('coalesce(wr, 0.0D)', 'n')} AS recall",
        f"{_ratio_sql('coalesce(wf, 0.0D)', 'n')} AS f1_score",
        "CAST(n AS BIGINT) AS support",
    )
    return class_rows.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def score_bin(score: str = "score", bins: int = 1 << 20) -> F.Column:
    """Equal-width bin of a score in [0, 1]; a higher score never gets a lower bin."""
    s = F.least(F.greatest(F.col(score).cast("double"), F.lit(0.0)), F.lit(1.0))
    return F.least(F.floor(s * F.lit(float(bins))), F.lit(bins - 1)).cast("bigint")


def precision_at_k_by_bins(
    scored: DataFrame,
    score: str = "score",
    label: str = "label",
    key: str = "user_id",
    k_percents: Sequence[int] = K_PERCENTS,
    bins: int = 1 << 20,
) -> DataFrame:
    """Precision at the top-k cutoffs without sorting the whole table.

    A histogram over equal-width score bins (at most ``bins`` rows) gives the
    running counts; each cutoff row ``m`` falls in one bin, and only the rows of
    those few bins (at most one per cutoff) are ranked exactly. The result
    equals :func:`precision_at_k`.
    """
    ks = sorted(k_percents)
    binned = scored.withColumn("_bin", score_bin(score, bins))
    hist = binned.groupBy("_bin").agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.col(label).cast("bigint")).alias("_p")
    )
    cum = running_totals(hist, [], [F.col("_bin").desc()], ["_c", "_p"])
    total = cum.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_n"), F.lit(1).alias("_one"))
    # Cutoffs that land inside each bin: at most one row per cutoff survives.
    with_n = cum.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")
    cut = with_n.withColumn("k_percent", F.explode(F.array(*[F.lit(k) for k in ks]))).withColumn(
        "rows_counted", F.floor(F.col("_n").cast("double") * (F.col("k_percent") / F.lit(100.0))).cast("bigint")
    )
    inside = cut.where(
        (F.col("rows_counted") > F.col("_c_cum") - F.col("_c")) & (F.col("rows_counted") <= F.col("_c_cum"))
    ).select(
        "_bin",
        "k_percent",
        "rows_counted",
        (F.col("rows_counted") - (F.col("_c_cum") - F.col("_c"))).alias("_r"),
        (F.col("_p_cum") - F.col("_p")).alias("_p_before"),
    )
    # Rank only the rows of the bins that hold a cutoff (at most one per cutoff).
    boundary_rows = binned.join(F.broadcast(inside.select("_bin").distinct()), "_bin", "left_semi")
    ranked = rank_within_groups(boundary_rows, ["_bin"], [F.col(score).desc(), F.col(key).asc()], "_rank", "_bn")
    within = (
        ranked.join(F.broadcast(inside.select("_bin", "k_percent", "_r")), "_bin")
        .where(F.col("_rank") <= F.col("_r"))
        .groupBy("k_percent")
        .agg(F.sum(F.col(label).cast("bigint")).alias("_within"))
    )
    grid = total.drop("_one").withColumn("k_percent", F.explode(F.array(*[F.lit(k) for k in ks]))).withColumn(
        "rows_counted", F.floor(F.col("_n").cast("double") * (F.col("k_percent") / F.lit(100.0))).cast("bigint")
    )
    out = grid.join(inside.select("k_percent", "_p_before"), "k_percent", "left").join(within, "k_percent", "left")
    hits = F.coalesce(F.col("_p_before"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    return out.select(
        F.col("k_percent").cast("int"),
        "rows_counted",
        F.when(F.col("rows_counted") > 0, hits / F.col("rows_counted")).cast("double").alias("precision"),
    )
