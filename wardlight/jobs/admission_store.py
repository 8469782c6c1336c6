"""A persisted admissions table that handles late, duplicate and out-of-order upserts and deletes.

For each admission, the valid update with the highest id wins. Deletes are stored as tombstones, so
that an older, late-arriving upsert cannot restore a deleted admission.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.nulls import all_not_null
from wardlight.jobs.batches import yearly_batches
from wardlight.operators.ids import build_id_range_filter
from wardlight.operators.joins import semi_join, orphans
from wardlight.sources.batch_table import MergeOnReadTable
from wardlight.sources.folders import create_output_folder
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import ADMISSION_UPDATES, ADMISSIONS

_INITIAL_LOAD = "first-load"
_SORT_COLUMNS = ("hadm_id", "update_id", "admittime")

_MEMORY = 1000
"""Number of merged batch names to retain. Merges are idempotent, so tracking them only avoids redundant work."""


class AdmissionStore:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        schema = f"{ADMISSIONS.ddl}, update_id bigint, deleted boolean"
        self._versions = MergeOnReadTable(
            spark,
            f"{folder}/admissions",
            schema,
            _get_latest_versions,
            _SORT_COLUMNS,
            memory=_MEMORY,
        )
        rejects_path = f"{folder}/rejected_updates"
        self._rejects = MergeOnReadTable(
            spark,
            rejects_path,
            ADMISSION_UPDATES.ddl,
            _deduplicate_updates,
            memory=_MEMORY,
        )

    def load(self, admissions: DataFrame) -> None:
        """Load the initial admissions snapshot if the store is new, keeping duplicates and null ids."""
        version_defaults = {
            "update_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
        if not self._versions.parts:
            self._versions.merge(
                _INITIAL_LOAD,
                admissions.select(*ADMISSIONS.columns).withColumns(version_defaults),
            )

    def merge(self, batch_name: str, updates: DataFrame) -> None:
        """Apply a batch of updates and store invalid ones as rejects. Already merged batch names are skipped."""
        changes = {
            self._versions: _as_versions(updates),
            self._rejects: updates.filter(~is_valid_update()),
        }
        run_concurrently(
            self._spark,
            lambda table: table.merge(f"updates-{batch_name}", changes[table]),
            changes,
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the `update_id` that last changed it, or null if never updated."""
        return _drop_deleted(self._versions.read_merged())

    def rejects(self) -> DataFrame:
        """Return the distinct updates that lack an admission id or a known change type."""
        return self._rejects.read_merged()

    def history_of(self, updates: DataFrame) -> DataFrame:
        """Return the stored versions of the admissions referenced by `updates`, for `get_before_and_after_rows`.

        Parts are sorted by admission id, so the scan skips the row groups and pages between those ids.
        """
        valid_updates = updates.filter(is_valid_update())
        return semi_join(
            self._versions.read().filter(
                build_id_range_filter(valid_updates, "hadm_id")
            ),
            valid_updates,
            ["hadm_id"],
        )


def get_before_and_after_rows(
    updates: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the current rows of the admissions in `history`, before and after applying `updates`."""
    return _drop_deleted(_get_latest_versions(history)), _drop_deleted(
        _get_latest_versions(history.unionByName(_as_versions(updates)))
    )


def upsert_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder's admissions, merge its updates in yearly batches, and return the current table."""
    tables = read_tables(spark, data_dir)
    store = AdmissionStore(
        spark, output_dir or create_output_folder(spark, "admissions")
    )
    store.load(tables["admissions"])
    for batch_name, updates in yearly_batches(
        tables["admission_updates"], "recorded_at", "update_id"
    ).items():
        store.merge(batch_name, updates)
    return store.read()


def is_valid_update() -> Column:
    """True for an update that has an admission id and a known change type; never null."""
    return all_not_null("hadm_id", "change_type") & F.col("change_type").isin(
        "upsert", "delete"
    )


def _as_versions(updates: DataFrame) -> DataFrame:
    is_deleted = (F.col("change_type") == "delete").alias("deleted")
    return updates.filter(is_valid_update()).select(
        *ADMISSIONS.columns, "update_id", is_deleted
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each updated admission, and the initial-load rows of all others."""
    updated = versions.filter(all_not_null("update_id"))
    latest = updated.groupBy("hadm_id").agg(
        F.max_by(F.struct(*versions.columns), "update_id").alias("row")
    )
    return orphans(
        versions.filter(~all_not_null("update_id")), updated, ["hadm_id"]
    ).unionByName(latest.select("row.*"))


def _drop_deleted(versions: DataFrame) -> DataFrame:
    return versions.filter(~F.col("deleted")).drop("deleted")


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.distinct()
