"""Current patient count per care unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.sources.parquet import stream_table
from wardlight.streaming.job import StreamJob, upsert


class UnitCensus(StreamJob):
    """Keeps each admission's latest transfer in state. Each batch updates the occupants and recounts them by unit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._occupants = self.table(
            "occupants", "hadm_id bigint, careunit string, intime timestamp_ntz"
        )
        self._census = self.table(
            "census",
            "careunit string, occupants bigint, longest_present_since timestamp_ntz",
        )

    def changes(self, transfers: DataFrame) -> DataFrame:
        in_hospital = F.col("outtime").isNull() & ~F.col("eventtype").eqNullSafe(
            "discharge"
        )
        transfer = F.struct(
            "intime", "transfer_id", "careunit", in_hospital.alias("in_hospital")
        )
        latest = (
            transfers.filter(all_not_null("hadm_id", "intime"))
            .groupBy("hadm_id")
            .agg(F.max(transfer).alias("move"))
        )
        return latest.select(
            "hadm_id", "move.careunit", "move.intime", "move.in_hospital"
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        admissions = upsert(
            self._occupants.read().withColumn("in_hospital", F.lit(True)),
            batch_df,
            ["hadm_id"],
        )
        self._occupants.replace(batch_id, admissions.filter("in_hospital"))
        by_unit = self._occupants.read().groupBy("careunit")
        self._census.replace(
            batch_id,
            by_unit.agg(
                F.count("*").alias("occupants"),
                F.min("intime").alias("longest_present_since"),
            ),
        )

    def result(self) -> DataFrame:
        return self._census.read()


def stream_unit_census(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the census of each care unit from transfer events, which may arrive out of order."""
    return UnitCensus(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "transfers")
    )
