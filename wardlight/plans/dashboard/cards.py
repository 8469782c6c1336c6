"""Summary cards for each dashboard page, as a single row with one column per card."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import sum_or_zero
from wardlight.functions.rounding import rate
from wardlight.operators.joins import merge_on_keys
from wardlight.operators.summaries import summarize_durations
from wardlight.plans.dashboard.charts import lab_volumes
from wardlight.plans.quality.checks import PASSED, WARNING, data_quality_checks
from wardlight.plans.reports.icu import build_weighted_icu_stays
from wardlight.plans.reports.kpis import VOLUME_TABLES, build_kpi_report
from wardlight.sources.parquet import read_tables

OVERVIEW_METRICS = (
    *VOLUME_TABLES,
    "mortality_rate_pct",
    "median_los_days",
    "long_los_rate_pct",
)
OUTCOME_METRICS = (
    "hospital_death_admissions",
    "mortality_rate_pct",
    "median_los_days",
    "long_los_admissions",
)
ICU_METRICS = ("icu_stays", "icu_admissions")


def build_kpi_cards(kpis: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot the given KPI report metrics into columns, casting counts back to integers."""
    return kpis.agg(
        *(
            F.max(F.when(F.col("metric") == name, F.col("value")))
            .cast("double" if name.endswith(("_pct", "_days")) else "bigint")
            .alias(name)
            for name in metrics
        )
    )


def build_icu_cards(kpis: DataFrame, stays: DataFrame) -> DataFrame:
    """Combine stay and admission counts from the KPI report with total and median days from the ICU stay table."""
    los_summary = summarize_durations(
        stays.withColumn("hundredths", F.rint(F.col("icu_los_days") * 100)),
        [],
        "icu_los_days",
        sums={"total": "hundredths"},
    ).selectExpr(
        "total / 100 AS total_icu_los_days", "median_days AS median_icu_los_days"
    )
    return merge_on_keys([build_kpi_cards(kpis, ICU_METRICS), los_summary])


def build_lab_cards(labs: DataFrame) -> DataFrame:
    """Aggregate the lab report into totals. The rate is computed from the totals, not averaged across tests."""
    totals = labs.agg(
        sum_or_zero("lab_event_count").alias("lab_events"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("abnormal_count", "missing_numeric_value_count")
        ),
    )
    return totals.withColumn(
        "missing_numeric_value_rate_pct",
        rate("missing_numeric_value_count", "lab_events"),
    )


def build_quality_cards(checks: DataFrame) -> DataFrame:
    """Aggregate the data quality checks into totals. A record counts as one issue for each check it fails."""
    return checks.agg(
        F.count("*").alias("total_checks"),
        F.count_if(F.col("status") == PASSED).alias("passed_checks"),
        F.count_if(F.col("status") == WARNING).alias("warning_checks"),
        sum_or_zero("issue_count").alias("total_issues"),
    )


def dash_overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview page's cards: table volumes, mortality rate, median length of stay and long-stay rate."""
    return build_kpi_cards(
        build_kpi_report(read_tables(spark, data_dir), OVERVIEW_METRICS),
        OVERVIEW_METRICS,
    )


def dash_outcome_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outcomes page's cards: deaths, mortality rate, median length of stay and long stays."""
    return build_kpi_cards(
        build_kpi_report(read_tables(spark, data_dir), OUTCOME_METRICS), OUTCOME_METRICS
    )


def dash_icu_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ICU page's cards: stays, admissions with an ICU stay, and total and median ICU days."""
    tables = read_tables(spark, data_dir)
    return build_icu_cards(
        build_kpi_report(tables, ICU_METRICS), build_weighted_icu_stays(tables)
    )


def dash_lab_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lab page's cards: results, abnormal results, missing values and the missing-value rate."""
    return build_lab_cards(lab_volumes(spark, data_dir))


def dash_quality_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quality page's cards: total, passed and warning check counts, and total issues."""
    return build_quality_cards(data_quality_checks(spark, data_dir))
