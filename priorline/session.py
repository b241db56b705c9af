"""Session helpers: the settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
AT_ONCE = 8

# Settings every job expects. Times are wall-clock TIMESTAMP_NTZ values, so the
# zone only matters for text with an offset, which is parsed without it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "priorline") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, since a machine-local folder is
    invisible to the executors of a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="priorline-work-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def store_dir(spark: SparkSession) -> str:
    """A folder that later sessions find again, for fitted models.

    ``spark.priorline.store`` names it. By default it lies in the configured
    ``spark.checkpoint.dir``; Spark's own checkpoints go to a new folder there
    in every session.
    """
    conf = spark.sparkContext.getConf()
    chosen = conf.get("spark.priorline.store")
    shared = conf.get("spark.checkpoint.dir")
    return (chosen or (f"{shared.rstrip('/')}/store" if shared else work_dir(spark))).rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one written table."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/tables/{name}-{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """The results of functions that start Spark jobs, ``AT_ONCE`` of them running at a time."""
    with ThreadPool(AT_ONCE) as pool:
        return pool.map(lambda run: run(), [inheritable_thread_target(spark)(task) for task in tasks], chunksize=1)


def join_path(root: str, name: str) -> str:
    return os.path.join(root, name) if "://" not in root else root.rstrip("/") + "/" + name
