"""Build six public reports and two private row-level tables from the eight raw tables."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.clinical import LONG_STAY_DAYS
from wardlight.functions.nulls import sum_or_zero
from wardlight.operators.joins import union_by_name
from wardlight.operators.lineage import materialize
from wardlight.plans.quality.checks import run_checks
from wardlight.plans.reports.activity import build_merged_rollups
from wardlight.plans.reports.admissions import (
    sort_admissions_summary,
    summarize_admissions,
    summarize_outcomes,
)
from wardlight.plans.reports.coded_events import (
    profile_diagnoses,
    summarize_labs,
    aggregate_lab_totals,
)
from wardlight.plans.reports.icu import (
    list_icu_stays,
    summarize_icu_stays,
    build_weighted_icu_stays,
)
from wardlight.plans.reports.kpis import build_kpi_report
from wardlight.sources.csv_files import read_output, read_raw_table, write_output
from wardlight.sources.folders import Folder, create_output_folder
from wardlight.sources.literals import create_small_dataframe
from wardlight.sources.parquet import read_tables
from wardlight.sources.raw_folder import check_raw_folder
from wardlight.sources.schemas import HOSPITAL_TABLES, Tables, TableSpec

log = logging.getLogger(__name__)

ROW_LEVEL_OUTPUTS = ("admissions_summary", "icu_utilization")
MANIFEST_SCHEMA = "output_name string, tier string, row_count bigint, header string"

StaleHandler = Callable[[str], None]


class RowLevelDataInPublicFolder(Exception):
    pass


def run_reporting(
    spark: SparkSession,
    raw_dir: str,
    public_dir: str,
    private_dir: str,
    on_stale: StaleHandler | None = None,
    long_stay_days: float = LONG_STAY_DAYS,
) -> DataFrame:
    """Locate, validate and read the raw CSV tables, then call `publish_outputs`. Invalid input fails before any write."""
    paths = check_raw_folder(spark, raw_dir)
    validate_public_folder(spark, public_dir, private_dir, on_stale)

    def materialize_raw_table(spec: TableSpec) -> DataFrame:
        return materialize(
            read_raw_table(spark, paths[spec.name], spec).select(*spec.required)
        )

    tables = dict(
        zip(paths, run_concurrently(spark, materialize_raw_table, HOSPITAL_TABLES))
    )
    return publish_outputs(
        spark, tables, public_dir, private_dir, long_stay_days=long_stay_days
    )


def publish_outputs(
    spark: SparkSession,
    tables: Tables,
    public_dir: str,
    private_dir: str,
    on_stale: StaleHandler | None = None,
    long_stay_days: float = LONG_STAY_DAYS,
) -> DataFrame:
    """Write each output to a CSV folder named after it, and return a manifest of names, tiers, row counts and headers.

    Every output is overwritten, so a rerun recovers from an interrupted run. Quality warnings never fail the job.
    """
    validate_public_folder(spark, public_dir, private_dir, on_stale)
    output_builders = _plan_outputs(spark, tables, long_stay_days)

    def publish(name: str) -> tuple[str, DataFrame]:
        tier, folder = (
            ("private", private_dir)
            if name in ROW_LEVEL_OUTPUTS
            else ("public", public_dir)
        )
        df = output_builders[name]()
        write_output(df, f"{folder}/{name}")
        return tier, read_output(spark, f"{folder}/{name}", df.schema)

    tiers, published_dfs = zip(*run_concurrently(spark, publish, output_builders))
    manifest = []
    for name, tier, df, count in zip(
        output_builders, tiers, published_dfs, _row_counts(published_dfs)
    ):
        log.info("Published %s (%s): %d rows", name, tier, count)
        manifest.append((name, tier, count, ",".join(df.columns)))
    return create_small_dataframe(spark, manifest, MANIFEST_SCHEMA)


def validate_public_folder(
    spark: SparkSession,
    public_dir: str,
    private_dir: str,
    on_stale: StaleHandler | None = None,
) -> None:
    """Raise `RowLevelDataInPublicFolder` if row-level tables are, or would end up, in the public folder.

    The library only deletes files that it wrote in the same run. Stale copies of the two row-level
    tables, and nothing else, are passed by path to `on_stale`, so that the owner of the folder can
    archive or delete them. The job fails if any remain.
    """
    public_folder = Folder(spark, public_dir)
    if f"{Folder(spark, private_dir).uri}/".startswith(
        public_folder.uri.rstrip("/") + "/"
    ):
        raise RowLevelDataInPublicFolder(
            f"The private folder {private_dir} lies within the public folder"
        )

    def find_stale_paths() -> list[str]:
        return [
            f"{public_dir}/{name}"
            for name in public_folder.names()
            if name.removesuffix(".csv") in ROW_LEVEL_OUTPUTS
        ]

    if on_stale:
        for path in find_stale_paths():
            on_stale(path)
    if remaining := find_stale_paths():
        raise RowLevelDataInPublicFolder(
            f"Take these out of the public folder first: {', '.join(remaining)}"
        )


def publish_data_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eight outputs from Parquet tables, into `public` and `private` under `output_dir`."""
    output_dir = output_dir or create_output_folder(spark, "reports")
    return publish_outputs(
        spark,
        read_tables(spark, data_dir),
        f"{output_dir}/public",
        f"{output_dir}/private",
    )


def _plan_outputs(
    spark: SparkSession, tables: Tables, long_stay_days: float
) -> dict[str, Callable[[], DataFrame]]:
    """Materialize the aggregates and joins shared by several outputs, and return a builder function for each output."""
    shared_dfs = [
        build_merged_rollups(tables),
        aggregate_lab_totals(tables["labevents"]),
        build_weighted_icu_stays(tables),
    ]
    activity, lab_totals, icu_stays = run_concurrently(spark, materialize, shared_dfs)
    summary = materialize(summarize_admissions(tables, long_stay_days, activity))
    volumes = [
        activity.agg(sum_or_zero("diagnosis_count").alias("diagnosis_rows")),
        lab_totals.agg(sum_or_zero("lab_event_count").alias("lab_events")),
    ]
    # The rollups exclude lab results without an admission, which the check on `hadm_id` also skips.
    precomputed_counts = [
        activity.selectExpr(
            "hadm_id",
            "diagnosis_count AS diagnoses_icd",
            "lab_event_count AS labevents",
        ),
        lab_totals.selectExpr(
            "itemid",
            "lab_event_count AS labevents",
            "missing_numeric_value_count AS missing_lab_numeric_value",
        ),
    ]
    return {
        "hospital_kpis": lambda: build_kpi_report(
            tables, long_stay_days=long_stay_days, summary=summary, volumes=volumes
        ),
        "admission_outcomes_summary": lambda: summarize_outcomes(summary),
        "diagnosis_profile": lambda: profile_diagnoses(
            tables["diagnoses_icd"], tables["d_icd_diagnoses"]
        ),
        "lab_summary": lambda: summarize_labs(
            tables["labevents"], tables["d_labitems"], totals=lab_totals
        ),
        "icu_utilization_summary": lambda: summarize_icu_stays(icu_stays),
        "data_quality_checks": lambda: run_checks(
            tables, summary=summary, tallies=precomputed_counts
        ),
        "admissions_summary": lambda: sort_admissions_summary(summary),
        "icu_utilization": lambda: list_icu_stays(tables, icu_stays),
    }


def _row_counts(dfs: Sequence[DataFrame]) -> Sequence[int]:
    """Count the rows of each DataFrame in a single aggregation over their union."""
    source_indices = union_by_name(
        df.select(F.lit(index).alias("place")) for index, df in enumerate(dfs)
    )
    return source_indices.agg(
        *(F.count_if(F.col("place") == index) for index in range(len(dfs)))
    ).first()
