"""Readers for data folders, which store each table as `<name>.parquet` (a single file or a folder of files)."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.folders import escape_glob
from wardlight.sources.schemas import TABLE_SPECS, Tables, LazyTables

_BATCH_BYTES_PER_CORE = 512 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SPECS[name].ddl).parquet(
        table_path(escape_glob(data_dir), name)
    )


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the tables in a data folder, keyed by name and loaded lazily."""
    return LazyTables(lambda name: read_table(spark, data_dir, name))


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table `name` as they arrive under `path` (a folder or a glob).

    A backlog is processed in micro-batches, by default a few input splits per core, so progress is checkpointed.
    """
    batch_bytes = (
        max_bytes_per_batch
        or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # By default Spark skips files over a week older than the newest one; late-arriving files must be processed.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(TABLE_SPECS[name].ddl).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from a data folder. Uses a glob because a streaming source path cannot be a single file."""
    return read_parquet_stream(
        spark, f"{escape_glob(data_dir)}/{{{name}.parquet}}", name
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
