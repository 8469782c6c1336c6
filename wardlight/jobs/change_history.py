"""A column-level audit trail of corrections to admissions.

All versions are retained, and each batch rebuilds the trail only for the admissions it references. A trail
records how many versions it was built from, so the most complete one wins regardless of batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import sort_key_nulls_last, all_not_null
from wardlight.jobs.admission_store import is_valid_update
from wardlight.jobs.batches import yearly_batches
from wardlight.operators.ids import build_id_range_filter
from wardlight.operators.joins import semi_join
from wardlight.operators.lineage import temporary_table
from wardlight.operators.timeline import (
    group_total,
    with_following_aggregates,
    with_preceding_aggregates,
    adjacent_value,
)
from wardlight.sources.batch_table import MergeOnReadTable
from wardlight.sources.folders import create_output_folder
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import ADMISSIONS

FIELDS = [name for name in ADMISSIONS.columns if name != "hadm_id"]

_UPDATE_SCHEMA = "hadm_id bigint, update_id bigint, recorded_at timestamp_ntz"
_VERSIONS_SCHEMA = f"{_UPDATE_SCHEMA}, fields array<string>"
_AUDIT_TRAIL_SCHEMA = f"""{_UPDATE_SCHEMA}, change_kind string, column_name string, old_value string, new_value string,
    superseded_by bigint, versions bigint"""


class ChangeHistory:
    """Admission versions and their audit trail. Both tables hold patient-level data, so the folder must be private."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = MergeOnReadTable(
            spark,
            f"{folder}/admission_versions",
            _VERSIONS_SCHEMA,
            lambda df: df.distinct(),
            ["hadm_id", "update_id"],
        )
        self._trail = MergeOnReadTable(
            spark,
            f"{folder}/admission_changes",
            _AUDIT_TRAIL_SCHEMA,
            _select_most_complete_trails,
        )

    def load(self, admissions: DataFrame) -> None:
        """Store each admission's first row in sort order as its baseline version. Later calls are no-ops."""
        baseline_fields = F.min_by(
            F.expr(_fields_as_strings_sql()), sort_key_nulls_last(*ADMISSIONS.columns)
        ).alias("fields")
        self._versions.merge(
            "first-load",
            admissions.filter(all_not_null("hadm_id"))
            .groupBy("hadm_id")
            .agg(baseline_fields),
        )

    def merge(self, batch_name: str, updates: DataFrame) -> None:
        """Merge a batch of updates and rebuild the audit trail of the affected admissions. Idempotent."""
        if batch_name in self._trail.batches:
            return
        fields_sql = (
            f"if(change_type = 'upsert', {_fields_as_strings_sql()}, NULL) AS fields"
        )
        versions = updates.filter(is_valid_update()).selectExpr(
            "hadm_id", "update_id", "recorded_at", fields_sql
        )
        self._versions.merge(f"updates-{batch_name}", versions)
        affected_versions = semi_join(
            self._versions.read().filter(build_id_range_filter(versions, "hadm_id")),
            versions,
            ["hadm_id"],
        )
        with temporary_table(affected_versions.distinct()) as history:
            self._trail.merge(batch_name, _build_audit_trail(history))

    def read(self) -> DataFrame:
        return self._trail.read_merged().drop("versions")


def admission_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the audit trail of a folder's corrections in yearly batches, to explain changes in reported metrics."""
    tables = read_tables(spark, data_dir)
    history = ChangeHistory(
        spark, f"{output_dir or create_output_folder(spark, 'change-history')}/private"
    )
    history.load(tables["admissions"])
    for batch_name, updates in yearly_batches(
        tables["admission_updates"], "recorded_at", "update_id"
    ).items():
        history.merge(batch_name, updates)
    return history.read()


def _fields_as_strings_sql() -> str:
    return f"array({', '.join(f'string({name})' for name in FIELDS)})"


def _build_audit_trail(history: DataFrame) -> DataFrame:
    """Diff consecutive versions by column. `fields` is null for a delete, and `update_id` is null for the baseline."""
    with_previous = with_preceding_aggregates(
        history,
        ["hadm_id"],
        ["update_id"],
        before=adjacent_value(F.struct("fields")),
        versions=group_total(F.lit(1)),
    )
    change_kind = (
        F.when(F.isnull("fields"), "deleted")
        .when(F.isnull("before.fields"), "inserted")
        .otherwise("corrected")
    )
    changes = (
        with_previous.filter(all_not_null("update_id"))
        .select("*", F.posexplode(F.lit(FIELDS)).alias("place", "column_name"))
        .withColumns(
            {"change_kind": change_kind, "old_value": F.expr("before.fields[place]")}
        )
        .withColumn("new_value", F.expr("fields[place]"))
        .filter("NOT old_value <=> new_value")
        .drop("fields", "before", "place")
    )
    return with_following_aggregates(
        changes,
        ["hadm_id", "column_name"],
        ["update_id"],
        superseded_by=adjacent_value(F.col("update_id")),
    )


def _select_most_complete_trails(trails: DataFrame) -> DataFrame:
    max_versions = trails.groupBy("hadm_id").agg(F.max("versions").alias("versions"))
    return semi_join(trails, max_versions, ["hadm_id", "versions"]).distinct()
