"""Breakdowns of the main report's outcomes by demographics, month and principal diagnosis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.clinical import age_band, as_flag, died
from wardlight.functions.nulls import all_not_null
from wardlight.functions.rounding import percent
from wardlight.functions.times import month_number, month_of
from wardlight.operators.joins import COPIES, merge_on_keys
from wardlight.operators.summaries import summarize_durations
from wardlight.plans.entities import filter_coded_diagnoses
from wardlight.plans.reports.activity import build_icu_rollup, with_activity
from wardlight.plans.reports.admissions import (
    OUTCOME_SUMS,
    build_weighted_outcomes,
    with_outcomes,
)
from wardlight.plans.reports.coded_events import DIAGNOSIS_KEY
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables

DEMOGRAPHICS = ("gender", "age_band", "insurance", "race")


def cube_outcomes(tables: Tables) -> DataFrame:
    """Aggregate outcomes over all 16 grouping sets of the four demographic dimensions.

    Rows are pre-aggregated to the finest grain before the cube expands them 16 times. Distinct counts
    are not additive in general, but they are for admissions that fall in a single cell. Only the few IDs
    that span multiple cells are therefore passed into the cube for a distinct count.
    """
    weighted_outcomes = build_weighted_outcomes(
        tables, "gender", "anchor_age"
    ).withColumn("age_band", age_band())
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in DEMOGRAPHICS)
    )
    grouped_by = (
        F.when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by")
    )

    outcomes = (
        with_activity(weighted_outcomes, build_icu_rollup(tables["icustays"]))
        .groupBy(*DEMOGRAPHICS, "los_days")
        .agg(
            F.sum(COPIES).alias("rows"),
            *(
                F.sum(F.col(flag) * F.col(COPIES)).alias(name)
                for name, flag in OUTCOME_SUMS.items()
            ),
        )
        .cube(*DEMOGRAPHICS)
        .agg(
            grouped_by,
            *(F.sum(name).alias(name) for name in OUTCOME_SUMS),
            F.percentile("los_days", 0.5, F.col("rows")).alias("median_los_days"),
        )
    )
    cells_per_admission = F.count("*").over(Window.partitionBy("hadm_id"))
    admission_counts = (
        weighted_outcomes.filter(all_not_null("hadm_id"))
        .select("hadm_id", *DEMOGRAPHICS)
        .distinct()
        .withColumn("split_id", F.when(cells_per_admission > 1, F.col("hadm_id")))
        .groupBy(*DEMOGRAPHICS, "split_id")
        .agg(F.count_if(F.col("split_id").isNull()).alias("whole_ids"))
        .cube(*DEMOGRAPHICS)
        .agg(
            grouped_by,
            (F.sum("whole_ids") + F.count_distinct("split_id")).alias("admissions"),
        )
    )
    cube = merge_on_keys(
        [admission_counts, outcomes], ["grouped_by", *DEMOGRAPHICS]
    ).fillna(0, "admissions")
    return cube.withColumn(
        "mortality_rate_pct", percent("hospital_death_admissions", "admissions")
    )


def compute_outcome_trends(tables: Tables, trailing_months: int = 12) -> DataFrame:
    """Compute outcomes by admission type and month, with month-over-month volume change and trailing mortality."""
    weighted_outcomes = (
        build_weighted_outcomes(tables)
        .filter(all_not_null("admittime"))
        .withColumn("month", month_of("admittime"))
    )
    monthly_stats = summarize_durations(
        with_activity(weighted_outcomes, build_icu_rollup(tables["icustays"])),
        ["admission_type", "month"],
        "los_days",
        distinct={"admissions": "hadm_id"},
        sums=OUTCOME_SUMS,
    )
    month_window = Window.partitionBy("admission_type").orderBy(month_number("month"))
    trailing_window = month_window.rangeBetween(1 - trailing_months, 0)
    previous_month_admissions = F.coalesce(
        F.sum("admissions").over(month_window.rangeBetween(-1, -1)), F.lit(0)
    )
    deaths, admissions = (
        F.sum(name).over(trailing_window)
        for name in ("hospital_death_admissions", "admissions")
    )
    return monthly_stats.select(
        "admission_type",
        "month",
        "admissions",
        *OUTCOME_SUMS,
        F.col("median_days").alias("median_los_days"),
        (F.col("admissions") - previous_month_admissions).alias("admissions_change"),
        percent(deaths, admissions).alias("trailing_mortality_pct"),
    )


def summarize_outcomes_by_principal_diagnosis(tables: Tables) -> DataFrame:
    """Summarize outcomes of distinct admissions by principal diagnosis (lowest `seq_num`, nulls last)."""
    sort_key = F.struct(
        F.col("seq_num").isNull().alias("unranked"),
        "seq_num",
        "icd_version",
        "icd_code",
    )
    principal_diagnoses = (
        filter_coded_diagnoses(tables["diagnoses_icd"])
        .groupBy("hadm_id")
        .agg(F.min(sort_key).alias("principal"))
    )
    admissions = (
        with_outcomes(tables["admissions"])
        .groupBy("hadm_id")
        .agg(
            F.max(as_flag(died())).alias("death_flag"),
            *(F.max(name).alias(name) for name in ("los_days", "long_los_flag")),
        )
    )
    enriched_admissions = (
        admissions.join(principal_diagnoses, "hadm_id")
        .join(build_icu_rollup(tables["icustays"]), "hadm_id", "left")
        .select(
            "*", "principal.icd_code", "principal.icd_version", F.lit(1).alias("one")
        )
    )
    sums = {
        "admissions": "one",
        "deaths": "death_flag",
        "long_los_admissions": "long_los_flag",
        "icu_admissions": "icu_flag",
    }
    return summarize_durations(
        enriched_admissions, DIAGNOSIS_KEY, "los_days", sums=sums
    ).select(
        *DIAGNOSIS_KEY,
        *sums,
        F.col("median_days").alias("median_los_days"),
        percent("deaths", "admissions").alias("mortality_rate_pct"),
    )


def outcomes_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report admission outcomes by gender, age band, insurance and race with all subtotals, for dashboard slicing."""
    return cube_outcomes(read_tables(spark, data_dir))


def monthly_outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report admission volumes and outcomes by month and type, with a trailing 12-month mortality rate."""
    return compute_outcome_trends(read_tables(spark, data_dir))


def principal_diagnosis_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deaths, long stays, ICU utilization and median length of stay for each principal diagnosis."""
    return summarize_outcomes_by_principal_diagnosis(read_tables(spark, data_dir))
