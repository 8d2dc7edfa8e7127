"""Spark settings, the shared working folder, and materialization and concurrency helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import HadoopPath

Item = TypeVar("Item")
Result = TypeVar("Result")

# Defaults for any session that runs a job. Explicitly configured values take precedence.
JOB_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A response body can be 1 MB, so the default batch of 4,096 rows could exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Objects with duplicate keys are still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Lowercasing ids does not need the ICU tables, which take seconds to build in each JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Additional defaults for local mode. Response bodies compress tenfold, so Spark's default minimum
# split sizes would leave most cores idle during parsing.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "96k",
    "spark.sql.files.openCostInBytes": "512k",
    # On one machine, listing folders on the driver is faster than launching a task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

# Applied only to sessions created by this library.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark renders and retains query plans for the UI even when it is disabled.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints that no DataFrame references. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # This setting also controls XML tag matching, and XML names are case-sensitive.
    "spark.sql.caseSensitive": "true",
    # One daily run generates several hundred classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For output that is only read after the write returns, and so needs no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# In a partitioned write, each task keeps up to this many files open instead of sorting its rows.
# Small row groups limit each file's write buffer and let many tasks read the file in parallel.
_MAX_FILE_WRITERS = ("spark.sql.maxConcurrentOutputFileWriters", "128")
_SMALL_ROW_GROUPS = {
    "compression": "zstd",
    "parquet.block.size": str(1 << 21),
    "parquet.page.size": str(1 << 18),
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default job settings without overriding values that are already set."""
    # Launching a task costs more than listing a folder, so use one task per core (at least 8).
    listing_settings = {
        _LISTING_TASKS: str(max(spark.sparkContext.defaultParallelism, 8))
    }
    local_settings = LOCAL_SETTINGS if is_local(spark) else {}
    for key, value in (JOB_SETTINGS | listing_settings | local_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under spark.checkpoint.dir, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and f"{urlparse(configured_dir).path.rstrip('/')}/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, so that Spark plans with its actual size.

    Iterative jobs need this instead of `checkpoint`: a checkpoint inherits the plan's size
    estimate, which is squared by each self-join.
    """
    return _save_to_folder(rows, new_folder_path(rows.sparkSession, "step"))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `save` function whose output folders are deleted when the context exits."""
    folders = []

    def save_temporary(rows: DataFrame) -> DataFrame:
        folders.append(folder := new_folder_path(spark, "step"))
        return _save_to_folder(rows, folder)

    try:
        yield save_temporary
    finally:
        for folder in folders:
            HadoopPath(spark, folder).delete()


@contextmanager
def temporary_parts(rows: DataFrame, *columns: str) -> Iterator[DataFrame]:
    """Yield a copy partitioned by `columns` to enable partition pruning, and delete it on exit."""
    spark, (conf_key, max_writers) = rows.sparkSession, _MAX_FILE_WRITERS
    folder = new_folder_path(spark, "step")
    original_value = spark.conf.get(conf_key)
    try:
        spark.conf.set(conf_key, max_writers)
        try:
            rows.write.options(
                **NO_SUCCESS_MARKER_OPTIONS, **_SMALL_ROW_GROUPS
            ).parquet(folder, partitionBy=columns)
        finally:
            spark.conf.set(conf_key, original_value)
        yield spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    finally:
        HadoopPath(spark, folder).delete()


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict]:
    """Apply `checkpoint` or `save`, and compute named SQL aggregates in the same pass."""
    observation = Observation()
    columns = (F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    return materialize(rows.observe(observation, *columns)), observation.get


def collect_metrics(rows: DataFrame, **metrics: str) -> dict:
    """Compute named SQL aggregates over all rows in a single pass, without a shuffle."""
    return materialize_with_metrics(
        lambda df: df.write.format("noop").save(mode="append"), rows, **metrics
    )[1]


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so that their Spark jobs run concurrently.

    Every item is attempted; the first failure is raised only after the others have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def _save_to_folder(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
