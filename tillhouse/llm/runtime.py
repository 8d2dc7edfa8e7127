"""Helpers for running corpus operators on executors and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import HadoopPath
from tillhouse.session import (
    configure_session,
    materialize_with_metrics,
    new_folder_path,
    save,
)

ARCHIVE = "tillhouse-code.zip"

# Maximum bytes per Arrow batch. With the default, each Python worker can hold several times 64 MB.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)

STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Make this package importable on the executors and limit the Arrow batch size."""
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if package_dir.is_dir() and not any(
        name.endswith(ARCHIVE) for name in sc.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        staging_dir = HadoopPath(spark, new_folder_path(spark, "code"))
        staging_dir.create_bytes(ARCHIVE, buffer.getvalue())
        sc.addPyFile((staging_dir / ARCHIVE).path)
    return configure_session(spark)


def save_step(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage so that it survives executor loss."""
    with _temporary_settings(rows.sparkSession, STEP_SETTINGS):
        return save(rows)


def save_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame with `save_step` and return it with its row count."""
    saved, metrics = materialize_with_metrics(save_step, rows, written="count(*)")
    return saved, metrics["written"]


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def text_key(text: Column | str = "text") -> Column:
    """Hash the text to distinguish documents that share an id."""
    return F.xxhash64(text_or_empty(text))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text_key`, non-null `text` and `extra_cols` to avoid name clashes."""
    prepare_session(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_key().alias("text_key"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def join_to_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Wrap each document in a `doc` struct and join `results` on `doc_id` and `text_key`."""
    join_condition = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (
        text_key("doc.text") == F.col("text_key")
    )
    return docs.select(F.struct("*").alias("doc")).join(results, join_condition, how)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
