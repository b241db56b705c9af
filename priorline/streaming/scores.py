"""Per-version average precision of the logged scores, kept current as scores
arrive at decision time and outcomes arrive weeks later.

Each borrower counts once: with the outcome and score of their first advance that
has an outcome. A late outcome can make an earlier advance the first one, which
moves the borrower to another score. Spark's state store holds the outcome and
score of each advance. A batch compares where its borrowers counted before it with
where they count now, and stores changes only: one row less at the old score, one
more at the new one. The result follows from the sums of these changes for each
version and score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.operators.metrics import average_precision_of_counts
from priorline.plans.scoring import normalised_version
from priorline.sources.tables import load_inputs
from priorline.streaming.io import BATCH, WHOLE_EVERY, CurrentTableSink, current_rows, output_dir, run_until_caught_up, start, stream_table

CHANGES = "model_version string, score double, n long, positives long"
COUNTS = ["model_version", "score"]


def _counted(advances: DataFrame, sign: int) -> DataFrame:
    """Version and score under which each borrower counts, as ``sign`` rows."""
    first = advances.where("has_outcome").groupBy("user_id").agg(F.expr("min(struct(at, advance_id, repaid, scored)) AS first"))
    known = "coalesce(first.repaid, raise_error('NULL repaid_full_30d on an anchor row'))"
    return first.where(f"{known} >= 0 AND first.scored IS NOT NULL").selectExpr(
        "first.scored.model_version AS model_version", "first.scored.score AS score",
        f"bigint({sign}) AS n", f"bigint({sign} * first.repaid) AS positives",
    )


class ScoreCountsSink:
    """foreachBatch sink that adds up the changes and evaluates each version.

    ``<folder>/advances`` is the table of what is known of each advance.
    ``<folder>/counts/batch_id=<number>`` holds the changes of one batch, or every
    ``WHOLE_EVERY`` batches the sums so far, so a batch reads few folders. The
    result goes to ``<folder>/results``. A batch that runs again after a restart
    replaces its own folders.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, f"{self.folder}/counts"
        changes = _summed(self._moves(batch, batch_id).withColumn("model_version", normalised_version()))
        whole = batch_id % WHOLE_EVERY == 0
        if batch_id:
            last_whole = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
            earlier = spark.read.schema(f"{CHANGES}, {BATCH} long").parquet(counts).where(F.col(BATCH).between(last_whole, batch_id - 1))
        if batch_id and whole:
            changes = _summed(earlier.drop(BATCH).unionByName(changes))
        changes.write.mode("overwrite").parquet(f"{counts}/{BATCH}={batch_id}")
        total = spark.read.schema(CHANGES).parquet(f"{counts}/{BATCH}={batch_id}")
        if not whole:
            total = _summed(earlier.drop(BATCH).unionByName(total))
        result = average_precision_of_counts(total.selectExpr(*COUNTS, "n AS _n", "positives AS _p"), "score", ["model_version"])
        result.write.mode("overwrite").parquet(f"{self.folder}/results/{BATCH}={batch_id}")


    def _moves(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's borrowers, taken away where they counted before it and added where they count now."""
        spark, path = batch.sparkSession, f"{self.folder}/advances"
        CurrentTableSink(path, lambda rows, _: rows, "advance_id")(batch, batch_id)
        touched = spark.read.parquet(f"{path}/{BATCH}={batch_id}").select("user_id").distinct()
        now = _counted(current_rows(spark, path, "advance_id", batch_id).join(touched, "user_id", "left_semi"), 1)
        if not batch_id:
            return now
        before = current_rows(spark, path, "advance_id", batch_id - 1).join(touched, "user_id", "left_semi")
        return now.unionByName(_counted(before, -1))


def _summed(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy(*COUNTS).agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    return sums.where("n <> 0 OR positives <> 0")


def advance_outcomes(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of every advance with its outcome and highest score so far."""
    advances = load_inputs(spark, root).advances.where("user_id IS NOT NULL AND underwritten_at IS NOT NULL").selectExpr(
        "request_id AS advance_id", "user_id", "underwritten_at AS at"
    )
    labels = stream_table(spark, root, "advance_labels", max_files_per_trigger).selectExpr(
        "bigint(advance_id) AS advance_id", "int(boolean(repaid_full_30d)) AS repaid", "double(NULL) AS score",
        "string(NULL) AS model_version", "true AS is_label",
    )
    scores = stream_table(spark, root, "decision_scores", max_files_per_trigger).selectExpr(
        "bigint(advance_id) AS advance_id", "int(NULL) AS repaid", "nanvl(double(score), NULL) AS score",
        "string(model_version) AS model_version", "false AS is_label",
    )
    return labels.unionByName(scores).join(advances, "advance_id").groupBy("advance_id", "user_id", "at").agg(
        F.expr("max(is_label) AS has_outcome"), F.expr("max(repaid) AS repaid"),
        F.expr("max(CASE WHEN score IS NOT NULL THEN struct(score, model_version) END) AS scored"),
    )


def streaming_score_evaluation(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run both streams until caught up; return the latest per-version result."""
    folder = output_dir(spark, "score_evaluation_stream", out)
    outcomes = advance_outcomes(spark, root, max_files_per_trigger)
    run_until_caught_up(start(outcomes, f"{folder}/checkpoint", sink=ScoreCountsSink(folder)))
    results = spark.read.parquet(f"{folder}/results")
    latest = results.agg(F.max(BATCH).alias("_b"))
    return results.join(latest, results[BATCH] == latest["_b"]).select(
        "model_version", "n_rows", "n_positive", "average_precision"
    )
