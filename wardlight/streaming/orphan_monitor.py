"""Streaming monitor for orphan rows whose parent admission has not arrived yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.plans.quality.checks import count_rows_by_key
from wardlight.sources.parquet import stream_table
from wardlight.streaming.job import StreamJob, upsert

FEED_COUNT_COLUMNS = {
    "admissions": "admission_rows",
    "labevents": "lab_rows",
    "transfers": "transfer_rows",
    "icustays": "icu_rows",
}

_SCHEMA = "hadm_id bigint, lab_rows bigint, transfer_rows bigint, icu_rows bigint"


class OrphanMonitor(StreamJob):
    """Tracks four row counts per admission ID instead of using a stream-stream join, so no rows are buffered.

    Each micro-batch touches only its own IDs and the table of unresolved orphans.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._open = self.table("open_orphans", _SCHEMA)

    def changes(self, *streams: DataFrame) -> DataFrame:
        """Count rows per `hadm_id` in the admission, lab, transfer and ICU stay streams, passed in that order."""
        keyed_streams = (stream.filter(all_not_null("hadm_id")) for stream in streams)
        return count_rows_by_key(
            dict(zip(FEED_COUNT_COLUMNS.values(), keyed_streams, strict=True)),
            "hadm_id",
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        counts = upsert(
            self._open.read().withColumn("admission_rows", F.lit(0)),
            batch_df,
            ["hadm_id"],
        )
        self._open.replace(batch_id, counts.filter(F.col("admission_rows") == 0))

    def result(self) -> DataFrame:
        return self._open.read()


def stream_orphan_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track orphan labs, transfers and ICU stays, clearing them when their admission arrives."""
    return OrphanMonitor(spark, output_dir).catch_up(
        *(stream_table(spark, data_dir, name) for name in FEED_COUNT_COLUMNS)
    )
