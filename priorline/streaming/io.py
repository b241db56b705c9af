"""Stream sources, tables kept current by a stream, and running a stream to completion."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from priorline.operators.topone import last_per_key
from priorline.session import new_output_path
from priorline.sources.tables import read_parquet, table_path

BATCH = "batch_id"
#: Every so many batches the whole current table is stored, so that readers need only the folders since then.
WHOLE_EVERY = 20


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with the schema of its current files.

    A table stored as one Parquet file is streamed from its folder with a file
    name filter, since file streams watch folders; a table stored as a folder
    is streamed directly, picking up files as they land.
    """
    path = table_path(root, name)
    batch = read_parquet(spark, path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(posixpath.basename(path.rstrip("/")))
    if single_file:
        folder = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", posixpath.basename(path.rstrip("/"))).parquet(folder)
    return reader.parquet(path)


class CurrentTableSink:
    """foreachBatch sink that keeps a table with one current row per key.

    ``rows`` turns a batch into the new rows of its keys; it is also told the
    batch number. They go to ``<path>/batch_id=<number>``, or the whole table
    does every ``WHOLE_EVERY`` batches. A batch that runs again after a restart
    replaces its own folder.
    """

    def __init__(self, path: str, rows: Callable[[DataFrame, int], DataFrame], key: str = "user_id"):
        self.path = path.rstrip("/")
        self.rows = rows
        self.key = key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.rows(batch, batch_id)
        if batch_id and batch_id % WHOLE_EVERY == 0:
            before = _recent(batch.sparkSession, self.path, F.col(BATCH) < batch_id)
            rows = _newest(before.unionByName(rows.withColumn(BATCH, F.lit(batch_id))), self.key)
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")


def _recent(spark: SparkSession, path: str, wanted: F.Column) -> DataFrame:
    """The stored rows since the last whole table that was surely written to its end."""
    log = spark.read.parquet(path).where(wanted)
    newest = log.agg(F.max(BATCH)).first()[0] or 0
    return log.where(F.col(BATCH) >= (newest - 1) // WHOLE_EVERY * WHOLE_EVERY)


def _newest(log: DataFrame, key: str) -> DataFrame:
    columns = [c for c in log.columns if c != BATCH]
    return last_per_key(log, [key], [BATCH], [c for c in columns if c != key]).select(*columns)


def current_rows(spark: SparkSession, path: str, key: str = "user_id", batch_id: int | None = None) -> DataFrame:
    """The table that a :class:`CurrentTableSink` keeps, as of a batch or the last one; it exists once the first has run."""
    wanted = F.lit(True) if batch_id is None else F.col(BATCH) <= batch_id
    return _newest(_recent(spark, path, wanted), key)


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All changelog rows with their batch id; empty when nothing was written."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def output_dir(spark: SparkSession, name: str, given: str | None) -> str:
    return given.rstrip("/") if given else new_output_path(spark, name)


def start(df: DataFrame, checkpoint: str, sink=None, mode: str = "update", fmt: str | None = None, path: str | None = None,
          continuous_trigger: str | None = None) -> StreamingQuery:
    """Start a stream that processes what is available and stops, or keeps
    running on a processing-time trigger when ``continuous_trigger`` is given."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=continuous_trigger) if continuous_trigger else writer.trigger(availableNow=True)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    elif fmt:
        writer = writer.format(fmt).option("path", path)
    return writer.start()

