"""Per-admission lab totals, updated incrementally without rescanning earlier results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.jobs.batches import year_of_batch, yearly_batches
from wardlight.plans.reports.activity import build_lab_rollup
from wardlight.plans.reports.coded_events import charttime_range_aggregates
from wardlight.sources.batch_table import MergeOnReadTable
from wardlight.sources.folders import create_output_folder
from wardlight.sources.parquet import read_table
from wardlight.sources.schemas import InputError

_COUNT_COLUMNS = ("lab_event_count", "abnormal_lab_count", "missing_lab_value_count")
_SCHEMA = """
    hadm_id bigint, lab_event_count bigint, abnormal_lab_count bigint, missing_lab_value_count bigint,
    first_charttime timestamp_ntz, last_charttime timestamp_ntz"""


class LabRollups:
    """A persisted table with one row of lab totals per admission id."""

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = MergeOnReadTable(
            spark, f"{folder}/lab_rollups", _SCHEMA, _merge_totals
        )

    def merge(self, batch_name: str, labevents: DataFrame) -> None:
        """Merge a batch of lab results. Batches may arrive in any order; already merged batch names are skipped."""
        self._totals.merge(
            batch_name, build_lab_rollup(labevents, *charttime_range_aggregates())
        )

    @property
    def batches(self) -> list[str]:
        return self._totals.batches

    def read(self) -> DataFrame:
        return self._totals.read_merged()


def merge_lab_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a folder's lab results into the stored totals, batched by `storetime` year, and return the totals.

    Merged totals cannot be retracted, so a year that has changed since it was merged is rejected before any write.
    """
    rollups = LabRollups(
        spark, output_dir or create_output_folder(spark, "lab-rollups")
    )
    batches = yearly_batches(
        read_table(spark, data_dir, "labevents"), "storetime", "labevent_id"
    )
    if changed_years := set(map(year_of_batch, batches.keys() - rollups.batches)) & set(
        map(year_of_batch, rollups.batches)
    ):
        raise InputError(
            f"The results of {', '.join(sorted(changed_years))} have changed since they were merged. "
            "Merge the late ones as a batch of their own, or start a new folder."
        )
    for batch_name, labevents in batches.items():
        rollups.merge(batch_name, labevents)
    return rollups.read()


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("hadm_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("first_charttime").alias("first_charttime"),
        F.max("last_charttime").alias("last_charttime"),
    )
