"""Helpers for persisting intermediate results. All of them tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wardlight.session import temporary_settings
from wardlight.sources.folders import (
    ManagedFolder,
    create_scratch_folder,
    get_shared_folder,
)

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits, preserving lineage. Best for streaming, since it leaves no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, truncating lineage. Best for the state of an iterative job."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_scratch_folder(rows.sparkSession))
    return rows.checkpoint()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a stored table that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back.

    Best for large results that are read several times: later scans prune columns, and Spark knows
    the actual size when it decides whether to broadcast.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and delete their shuffle files immediately. Best between expensive steps of a long job."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Store `rows` as in `materialize_and_clean_shuffle`, in a folder that is removed when the context exits."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    try:
        with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            table = _write_and_reload(rows, folder.uri)
        yield table
    finally:
        folder.remove()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
