"""Load deliveries from multiple sites in one run, and score each as an independent dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.csv_text import parse_decimal
from wardlight.functions.nulls import all_not_null
from wardlight.operators.joins import (
    skew_safe_join,
    left_join_with_counts,
    semi_join,
    merge_on_keys,
)
from wardlight.operators.lineage import temporary_table
from wardlight.operators.summaries import explode_records
from wardlight.plans.intake.deliveries import read_delivered_table, validate_headers
from wardlight.plans.quality.checks import CHECKS, count_issues
from wardlight.plans.reports.admissions import with_outcomes
from wardlight.plans.reports.kpis import METRICS, compute_kpi_values
from wardlight.sources.batch_table import BatchTable
from wardlight.sources.folders import create_output_folder
from wardlight.sources.parquet import read_table
from wardlight.sources.schemas import HOSPITAL_TABLES, Tables, TableSpec

DELIVERY_ID_COLUMN = "delivery_id"


def load_and_score(files: DataFrame, public_dir: str, private_dir: str) -> DataFrame:
    """Replace the eight tables and `rejected_deliveries` in `private_dir`, and the `scorecards` in `public_dir`.

    Each is a `BatchTable`, so a rerun doubles nothing. Returns the scorecards.
    """
    with temporary_table(validate_headers(files)) as validation_results:
        failures = validation_results.filter("status <> 'ok'").drop("delivery_accepted")
        _overwrite_table(f"{private_dir}/rejected_deliveries", failures)
        accepted_ids = (
            validation_results.filter("delivery_accepted")
            .select(DELIVERY_ID_COLUMN)
            .distinct()
        )

        def load_table(spec: TableSpec) -> tuple[str, DataFrame]:
            records = semi_join(
                _select_required_columns(files, spec),
                accepted_ids,
                [DELIVERY_ID_COLUMN],
            )
            return spec.name, _overwrite_table(f"{private_dir}/{spec.name}", records)

        tables = dict(run_concurrently(files.sparkSession, load_table, HOSPITAL_TABLES))
        return _overwrite_table(
            f"{public_dir}/scorecards", score_deliveries(accepted_ids, tables)
        )


def score_deliveries(deliveries: DataFrame, tables: Tables) -> DataFrame:
    """Compute KPIs and quality issue counts for each of `deliveries`. Join keys never match across deliveries."""
    patient_keys = [DELIVERY_ID_COLUMN, "subject_id"]
    admission_keys = [DELIVERY_ID_COLUMN, "hadm_id"]
    outcomes = with_outcomes(tables["admissions"])
    outcomes = left_join_with_counts(
        outcomes,
        tables["patients"].select(*patient_keys),
        patient_keys,
        nulls_match=True,
    )
    icu_flags = (
        tables["icustays"]
        .filter(all_not_null("stay_id"))
        .select(*admission_keys, F.lit(1).alias("icu_flag"))
        .distinct()
    )
    summary = skew_safe_join(outcomes, icu_flags, admission_keys)
    measures = merge_on_keys(
        [
            deliveries,
            compute_kpi_values(tables, summary, by=[DELIVERY_ID_COLUMN]),
            count_issues(tables, summary, by=[DELIVERY_ID_COLUMN]),
        ],
        [DELIVERY_ID_COLUMN],
    )
    return measures.fillna(
        0, [name for name in (*METRICS, *CHECKS) if name != "median_los_days"]
    ).select(
        DELIVERY_ID_COLUMN,
        explode_records(
            {
                "report_name": report,
                "measure": name,
                "value": F.col(name).cast("double"),
            }
            for report, names in (
                ("hospital_kpis", METRICS),
                ("data_quality_checks", CHECKS),
            )
            for name in names
        ),
    )


def score_site_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every accepted delivery, and build a scorecard of KPIs and quality checks for each."""
    output_dir = output_dir or create_output_folder(spark, "site-deliveries")
    return load_and_score(
        read_table(spark, data_dir, "raw_files"),
        f"{output_dir}/public",
        f"{output_dir}/private",
    )


def _select_required_columns(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Read a table's required columns, parsing the numeric ones and leaving the rest as raw strings."""
    column_types = {name: spec.columns[name] for name in spec.required}
    read_types = {
        name: dtype if dtype in ("int", "bigint") else "string"
        for name, dtype in column_types.items()
    }
    records = read_delivered_table(files, TableSpec(spec.name, read_types))
    return records.withColumns(
        {
            name: parse_decimal(name)
            for name, dtype in column_types.items()
            if dtype == "double"
        }
    )


def _overwrite_table(path: str, df: DataFrame) -> DataFrame:
    table = BatchTable(
        df.sparkSession, path, ", ".join(map(" ".join, df.dtypes)), memory=1
    )
    table.replace("load", df)
    return table.read()
