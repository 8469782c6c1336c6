"""The ICU stay table and the ICU utilization report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import nan_as_null
from wardlight.functions.rounding import rate, round_scaled
from wardlight.operators.joins import left_join_with_counts, explode_copies
from wardlight.operators.summaries import (
    sort_by_keys,
    sort_descending,
    summarize_durations,
)
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables


def build_weighted_icu_stays(tables: Tables) -> DataFrame:
    """Build the ICU stay table for aggregation, with fan-out from duplicate admissions as a `copies` weight."""
    recorded_days = round_scaled(nan_as_null("los")).alias("icu_los_days")
    stays = tables["icustays"].select(
        "subject_id", "hadm_id", "stay_id", "intime", "outtime", recorded_days
    )
    admissions = tables["admissions"].select(
        "hadm_id", "admission_type", "hospital_expire_flag"
    )
    return left_join_with_counts(stays, admissions, ["hadm_id"], nulls_match=True)


def list_icu_stays(tables: Tables, stays: DataFrame | None = None) -> DataFrame:
    """Return each ICU row with its recorded length of stay, rounded, and its admission's type and death flag.

    Pass a materialized `build_weighted_icu_stays` result as `stays` to avoid recomputing the join.
    """
    stays = stays or build_weighted_icu_stays(tables)
    return sort_by_keys(
        explode_copies(stays), "subject_id", "hadm_id", "intime", "stay_id"
    )


def summarize_icu_stays(stays: DataFrame) -> DataFrame:
    """Aggregate the ICU stay table into stay counts, median and mean length of stay and deaths by admission type.

    A death is counted once per ICU stay in the admission, so the rate can exceed 100%. For a rate per
    admission, see `wardlight.plans.outcomes.mortality.icu_mortality_per_admission`.
    """
    totals = summarize_durations(
        stays,
        ["admission_type"],
        "icu_los_days",
        distinct={"icu_stays": "stay_id", "distinct_admissions": "hadm_id"},
        sums={"hospital_death_admissions": "hospital_expire_flag"},
    )
    report = totals.select(
        "admission_type",
        "icu_stays",
        "distinct_admissions",
        round_scaled(F.col("median_days")).alias("median_icu_los_days"),
        F.col("mean_days").alias("average_icu_los_days"),
        "hospital_death_admissions",
        rate("hospital_death_admissions", "distinct_admissions").alias(
            "icu_mortality_rate_pct"
        ),
    )
    return sort_descending(report, ["icu_stays"], ["admission_type"])


def icu_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ICU stay table: each stay with its rounded length and its admission's type and death flag."""
    return list_icu_stays(read_tables(spark, data_dir))


def icu_utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ICU stay counts, median and mean ICU length of stay and ICU mortality by admission type."""
    return summarize_icu_stays(build_weighted_icu_stays(read_tables(spark, data_dir)))
