"""Outcome totals by admission type, maintained incrementally from a stream of corrections and deletions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import long_stay_flag, mortality_flag
from wardlight.functions.times import days_between
from wardlight.jobs.admission_store import AdmissionStore, get_before_and_after_rows
from wardlight.operators.joins import union_by_name
from wardlight.operators.lineage import cached
from wardlight.plans.entities import with_parsed_times
from wardlight.sources.parquet import read_table, stream_table
from wardlight.streaming.job import StreamJob

_INITIAL_LOAD = "first-load"
_SCHEMA = "admission_type string, admission_rows bigint, hospital_death_admissions bigint, long_los_admissions bigint"


class AdmissionOutcomes(StreamJob):
    """Updates totals incrementally by subtracting the old values of changed admissions and adding the new ones."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.admissions = AdmissionStore(spark, self.folder)
        self._totals = self.table("outcome_totals", _SCHEMA)

    def load(self, admissions: DataFrame) -> None:
        """Store the initial admissions snapshot and compute its totals. Call before first starting the stream."""
        self.admissions.load(admissions)
        if not self._totals.parts:
            self._totals.replace(
                _INITIAL_LOAD,
                _aggregate_deltas(_compute_outcome_deltas(self.admissions.read(), 1)),
            )

    def changes(self, updates: DataFrame) -> DataFrame:
        return updates

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            # Update the totals first: the deltas can only be computed before the batch is merged into admissions.
            if batch_id not in self._totals.batches:
                with cached(self.admissions.history_of(batch_df)) as history:
                    before, after = get_before_and_after_rows(batch_df, history)
                    totals_and_deltas = union_by_name(
                        [
                            self._totals.read(),
                            _compute_outcome_deltas(before, -1),
                            _compute_outcome_deltas(after, 1),
                        ]
                    )
                    self._totals.replace(batch_id, _aggregate_deltas(totals_and_deltas))
            self.admissions.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._totals.read()


def stream_admission_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the admissions in `data_dir`, apply all available updates and return the outcome totals."""
    job = AdmissionOutcomes(spark, output_dir)
    job.load(read_table(spark, data_dir, "admissions"))
    return job.catch_up(stream_table(spark, data_dir, "admission_updates"))


def _compute_outcome_deltas(admissions: DataFrame, sign: int) -> DataFrame:
    return with_parsed_times(admissions).select(
        "admission_type",
        F.lit(sign).alias("admission_rows"),
        (sign * mortality_flag().cast("bigint")).alias("hospital_death_admissions"),
        (sign * long_stay_flag(days_between("admittime", "dischtime"))).alias(
            "long_los_admissions"
        ),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("admission_type").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[1:])
    )
    return totals.filter(F.col("admission_rows") > 0)
