"""Shared base for streaming jobs: an output folder, a checkpoint and an idempotent sink."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.session import ROCKSDB_STATE_STORE_SETTINGS, temporary_settings
from wardlight.sources.batch_table import BatchTable
from wardlight.sources.folders import create_output_folder


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder and resumes from it on restart."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_output_folder(spark, type(self).__name__)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        """Write a micro-batch to the output tables. Must be idempotent, as a restart can replay the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the given trigger, for example `processingTime="1 minute"`.

        Uses the RocksDB state store unless the session configures another provider.
        """
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(str(batch_id), batch_df)
            )
        )
        with temporary_settings(self.spark, ROCKSDB_STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, memory=1)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `updates` into `target`, replacing rows that match on `keys` and inserting the rest.

    Scans `updates` exactly once and in full, which a stateful stream needs to commit its state.
    """
    combined = target.withColumn("_new", F.lit(False)).unionByName(
        updates.withColumn("_new", F.lit(True))
    )
    return (
        combined.groupBy(*keys)
        .agg(F.max_by(F.struct(*target.columns), "_new").alias("_row"))
        .select("_row.*")
    )
