"""Streaming ingest of the current transaction feed into a clean table.

Every distinct row is stored once, whatever order its copies arrive in. Copies
agree in all seven columns, so they share an arrival day: each batch is reduced
to its distinct rows and compared only with the stored rows of the same arrival
days. The stream keeps no state that could expire. Rows without a date or an
amount go to a quarantine table of their own. A batch that runs again after a
restart replaces its own folders, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priorline.sources.tables import coerce_timestamp, read_table
from priorline.streaming.io import BATCH, output_dir, read_changelog, run_until_caught_up, start, stream_table

COLUMNS = ["id", "user_id", "date", "amount", "description", "category", "ingested_at"]
DAY = "arrival_day"
#: The tables written and the rows that each takes.
TABLES = {"clean": "date IS NOT NULL AND amount IS NOT NULL", "quarantine": "date IS NULL OR amount IS NULL"}


class DistinctRowsSink:
    """foreachBatch sink that stores the rows of a batch that no earlier batch has stored."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().withColumn(DAY, F.to_date("ingested_at")).persist()
        days = [row[DAY] for row in rows.select(DAY).distinct().collect()]
        for table, wanted in TABLES.items():
            stored = self.earlier(batch.sparkSession, table, batch_id, days)
            known = stored.select(*[F.col(c).alias(f"_{c}") for c in (*COLUMNS, DAY)])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*COLUMNS, DAY)]
            new = rows.where(wanted).join(known, same, "left_anti")
            new.write.mode("overwrite").partitionBy(DAY).parquet(f"{self.path}/{table}/{BATCH}={batch_id}")
        rows.unpersist()

    def earlier(self, spark: SparkSession, table: str, batch_id: int, days: list) -> DataFrame:
        """What earlier batches stored in a table for some arrival days; the folders of other days are not read."""
        wanted = F.col(DAY).isin([day for day in days if day is not None])
        if None in days:
            wanted |= F.col(DAY).isNull()
        return stored_rows(spark, f"{self.path}/{table}", self.schema).where(wanted & (F.col(BATCH) < batch_id))


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a stored table with their batch and arrival day."""
    return read_changelog(spark, path, T.StructType([*schema.fields, T.StructField(DAY, T.DateType())]))


def _feed(table: DataFrame) -> DataFrame:
    return coerce_timestamp(coerce_timestamp(table.select(*COLUMNS), "date"), "ingested_at")


def streaming_transaction_ingest(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the ingest until it caught up and return the clean table.

    The clean rows are in ``<out>/clean``, the quarantined ones in ``<out>/quarantine``.
    """
    folder = output_dir(spark, "transaction_ingest", out)
    feed = _feed(stream_table(spark, root, "transactions", max_files_per_trigger))
    run_until_caught_up(start(feed, f"{folder}/checkpoint/rows", DistinctRowsSink(folder, feed.schema), mode="append"))
    return stored_rows(spark, f"{folder}/clean", feed.schema).select(*COLUMNS)


def quarantined_rows(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Stored rows without a date or an amount, of the ingest of ``root`` into ``out``."""
    schema = _feed(read_table(spark, root, "transactions")).schema
    return stored_rows(spark, f"{out.rstrip('/')}/quarantine", schema).select(*COLUMNS)
