"""Build a dataset with unique keys and no orphans. Rejected rows are quarantined unchanged, with a rejection reason."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.nulls import sort_key_nulls_last, all_not_null
from wardlight.functions.times import valid_time
from wardlight.operators.joins import skew_safe_join, semi_join, union_by_name
from wardlight.operators.lineage import temporary_table
from wardlight.plans.quality.checks import CHECKS, ForeignKey
from wardlight.sources.batch_table import BatchTable
from wardlight.sources.folders import create_output_folder
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import TABLE_SPECS, Tables, LazyTables

# Each table's primary key, in three dependency tiers: foreign keys reference only tables in earlier tiers.
KEYS = (
    {
        "patients": ["subject_id"],
        "d_icd_diagnoses": ["icd_code", "icd_version"],
        "d_labitems": ["itemid"],
    },
    {"admissions": ["hadm_id"]},
    {
        "diagnoses_icd": ["hadm_id", "icd_code", "icd_version"],
        "labevents": ["labevent_id"],
        "transfers": ["transfer_id"],
        "icustays": ["stay_id"],
    },
)
KEPT = "kept"


class CleanDataset:
    """Eight clean tables and eight private quarantine tables. Each is fully overwritten, so reruns are idempotent."""

    def __init__(self, spark: SparkSession, clean_dir: str, private_dir: str):
        self._spark = spark
        self._clean_dir = clean_dir
        self._private_dir = private_dir

    def rebuild(self, tables: Tables) -> None:
        for tier in KEYS:
            run_concurrently(self._spark, partial(self._clean, tables, tier), tier)

    def kept(self) -> Tables:
        """Return the clean tables, usable as input to any report."""
        return LazyTables(lambda name: self._kept_table(name).read())

    def held(self, name: str) -> DataFrame:
        return self._held_table(name).read()

    def describe(self) -> DataFrame:
        """Count rows and distinct patients by table and outcome."""
        outcomes = union_by_name(
            df.select(
                F.lit(name).alias("table_name"),
                *{"outcome", "subject_id"} & set(df.columns),
            )
            for tier in KEYS
            for name in tier
            for df in (self.kept()[name], self.held(name))
        )
        return (
            outcomes.fillna(KEPT, "outcome")
            .groupBy("table_name", "outcome")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("subject_id").alias("distinct_patients"),
            )
        )

    def _clean(
        self, tables: Tables, primary_keys: Mapping[str, list[str]], name: str
    ) -> None:
        spec = TABLE_SPECS[name]
        key_columns = primary_keys[name]
        # Row ids distinguish exact duplicates. Materialize them first, so a task retry cannot change them.
        with_row_ids = _with_rejection_reason(
            tables[name], name, key_columns, self.kept()
        ).withColumn("row", F.monotonically_increasing_id())
        with temporary_table(with_row_ids) as df:
            valid_rows = df.filter(~all_not_null("fault"))
            duplicates = semi_join(
                valid_rows,
                valid_rows.groupBy(*key_columns).count().filter("count > 1"),
                key_columns,
            )
            first_row_id = (
                F.min("row")
                if spec.message_id
                else F.min_by("row", sort_key_nulls_last(*spec.columns))
            )
            with temporary_table(
                duplicates.groupBy(*key_columns).agg(first_row_id.alias("first_row"))
            ) as first_per_key:
                outcome = F.coalesce(
                    "fault", F.when(F.col("row") != F.col("first_row"), "duplicate")
                )
                classified = skew_safe_join(df, first_per_key, key_columns).select(
                    *spec.columns, outcome.alias("outcome")
                )
                self._kept_table(name).replace(
                    KEPT, classified.filter(~all_not_null("outcome"))
                )
                self._held_table(name).replace(
                    "held", classified.filter(all_not_null("outcome"))
                )

    def _kept_table(self, name: str) -> BatchTable:
        return BatchTable(
            self._spark, f"{self._clean_dir}/{name}", TABLE_SPECS[name].ddl, memory=1
        )

    def _held_table(self, name: str) -> BatchTable:
        schema = f"{TABLE_SPECS[name].ddl}, outcome string"
        return BatchTable(
            self._spark, f"{self._private_dir}/held_{name}", schema, memory=1
        )


def build_clean_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split a folder's eight tables into clean and quarantined rows, and count both by outcome."""
    output_dir = output_dir or create_output_folder(spark, "clean-dataset")
    dataset = CleanDataset(spark, f"{output_dir}/clean", f"{output_dir}/private")
    dataset.rebuild(read_tables(spark, data_dir))
    return dataset.describe()


def _with_rejection_reason(
    df: DataFrame, name: str, key_columns: list[str], clean_tables: Tables
) -> DataFrame:
    """Add each row's first row-level violation as `fault`, or null. Foreign keys come from the quality checks."""
    reason = F.when(~all_not_null(*key_columns), "missing_key")
    if name == "admissions":
        reason = reason.when(
            ~(valid_time("admittime") <= valid_time("dischtime")).eqNullSafe(True),
            "bad_dates",
        )
    for check in CHECKS.values():
        if isinstance(check, ForeignKey) and check.table == name:
            parent_keys = clean_tables[check.parent].select(
                check.key, F.lit(True).alias(check.name)
            )
            df = union_by_name(
                [
                    skew_safe_join(
                        df.filter(all_not_null(check.key)), parent_keys, [check.key]
                    ),
                    df.filter(~all_not_null(check.key)),
                ]
            )
            reason = reason.when(check.tested() & ~all_not_null(check.name), "orphan")
    return df.select(*TABLE_SPECS[name].columns, reason.alias("fault"))
