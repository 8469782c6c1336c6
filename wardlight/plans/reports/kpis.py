"""Hospital-wide key performance indicators (KPIs)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import LONG_STAY_DAYS
from wardlight.functions.rounding import rate, round_exact
from wardlight.operators.joins import merge_on_keys
from wardlight.operators.summaries import explode_records, summarize_durations
from wardlight.plans.reports.activity import build_icu_rollup, with_activity
from wardlight.plans.reports.admissions import OUTCOME_SUMS, build_weighted_outcomes
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables

METRICS = {
    "patients": "Rows in the patient table, repeats included.",
    "admissions": "Rows in the admission table, repeats included.",
    "icu_stays": "Rows in the ICU stay table.",
    "diagnosis_rows": "Coded diagnoses on record.",
    "lab_events": "Lab results on record, with or without an admission.",
    "hospital_death_admissions": "Admissions that ended in the patient's death.",
    "mortality_rate_pct": "Deaths per hundred admissions.",
    "median_los_days": "The middle length of a hospital stay, in days.",
    "long_los_admissions": "Admissions that lasted {days} days or more.",
    "long_los_rate_pct": "Stays of {days} days or more per hundred admissions.",
    "icu_admissions": "Admissions that included intensive care.",
}

VOLUME_TABLES = {
    "patients": "patients",
    "admissions": "admissions",
    "icu_stays": "icustays",
    "diagnosis_rows": "diagnoses_icd",
    "lab_events": "labevents",
}


def count_volumes(
    tables: Tables,
    metrics: Sequence[str] = tuple(VOLUME_TABLES),
    by: Sequence[str] = (),
) -> list[DataFrame]:
    """Return a DataFrame of row counts, grouped by `by`, for each volume metric in `metrics`."""
    requested = (
        (name, table) for name, table in VOLUME_TABLES.items() if name in metrics
    )
    return [
        tables[table].groupBy(*by).agg(F.count("*").alias(name))
        for name, table in requested
    ]


def compute_kpi_values(
    tables: Tables,
    summary: DataFrame,
    metrics: Sequence[str] = tuple(METRICS),
    by: Sequence[str] = (),
    volumes: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute the metrics as columns, grouped by `by`, from the tables and their admission-level `summary`.

    `volumes` holds precomputed row counts as returned by `count_volumes`. Their source tables are not read.
    """
    sums = {
        name: flag for name, flag in OUTCOME_SUMS.items() if flag in summary.columns
    }
    precomputed = {name for volume_df in volumes for name in volume_df.columns}
    remaining = [name for name in ("admissions", *metrics) if name not in precomputed]
    totals = [
        summarize_durations(summary, by, "los_days", sums=sums),
        *count_volumes(tables, remaining, by),
        *volumes,
    ]
    return merge_on_keys(totals, by).withColumns(
        {
            "mortality_rate_pct": rate("hospital_death_admissions", "admissions"),
            "median_los_days": round_exact(F.col("median_days")),
            "long_los_rate_pct": rate("long_los_admissions", "admissions"),
        }
    )


def build_kpi_report(
    tables: Tables,
    metrics: Sequence[str] = tuple(METRICS),
    long_stay_days: float = LONG_STAY_DAYS,
    summary: DataFrame | None = None,
    volumes: Sequence[DataFrame] = (),
) -> DataFrame:
    """A (metric, value, definition) row for each of `metrics`. Only the tables they need are read.

    Passing the admission-level table as `summary`, where it is stored already, spares all joins. For
    `volumes`, see `kpi_figures`.
    """
    outcomes_df = summary or build_weighted_outcomes(
        tables, long_stay_days=long_stay_days
    )
    if "icu_admissions" in metrics and not summary:
        outcomes_df = with_activity(outcomes_df, build_icu_rollup(tables["icustays"]))
    return compute_kpi_values(tables, outcomes_df, metrics, volumes=volumes).select(
        explode_records(
            {
                "metric": name,
                "value": F.col(name).cast("double"),
                "definition": METRICS[name].format(days=long_stay_days),
            }
            for name in metrics
        )
    )


def hospital_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eleven KPIs covering volumes, mortality, length of stay and ICU use."""
    return build_kpi_report(read_tables(spark, data_dir))
