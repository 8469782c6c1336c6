"""Mortality rates that count each admission once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import abnormal, age_band, died
from wardlight.functions.nulls import all_not_null
from wardlight.functions.rounding import percent
from wardlight.operators.joins import skew_safe_join
from wardlight.plans.entities import distinct_admissions, get_patient_ages
from wardlight.sources.parquet import read_tables


def measure_icu_mortality(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Compute admission, ICU stay and death counts and mortality by admission type, for admissions with any ICU row."""
    outcomes = admissions.groupBy("hadm_id", "admission_type").agg(
        F.max(died()).alias("died")
    )
    return (
        skew_safe_join(
            icustays.select("hadm_id", "stay_id"), outcomes, ["hadm_id"], "inner"
        )
        .groupBy("admission_type")
        .agg(
            F.count_distinct("hadm_id").alias("icu_admissions"),
            F.count_distinct("stay_id").alias("icu_stays"),
            F.count_distinct(F.when(F.col("died"), F.col("hadm_id"))).alias("deaths"),
        )
        .withColumn("icu_mortality_rate_pct", percent("deaths", "icu_admissions"))
    )


def standardize_mortality(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Compare observed and expected deaths per insurance group, indirectly standardized by admission type and age band."""
    stratum_key = ["admission_type", "age_band"]
    stratum_counts = (
        skew_safe_join(
            distinct_admissions(admissions), get_patient_ages(patients), ["subject_id"]
        )
        .groupBy("insurance", "admission_type", age_band().alias("age_band"))
        .agg(F.count("*").alias("admissions"), F.count_if("died").alias("deaths"))
    )
    reference_rates = stratum_counts.groupBy(*stratum_key).agg(
        (F.sum("deaths") / F.sum("admissions")).alias("risk")
    )
    return (
        skew_safe_join(stratum_counts, reference_rates, stratum_key, nulls_match=True)
        .groupBy("insurance")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum("deaths").alias("observed_deaths"),
            F.sum(F.col("admissions") * F.col("risk")).alias("expected_deaths"),
        )
        .withColumn(
            "mortality_ratio", F.try_divide("observed_deaths", "expected_deaths")
        )
    )


def compare_mortality_by_result(
    labevents: DataFrame, admissions: DataFrame
) -> DataFrame:
    """For each test, compare mortality between tested admissions with and without an abnormal result."""
    tested_admissions = (
        labevents.filter(all_not_null("hadm_id", "itemid"))
        .groupBy("hadm_id", "itemid")
        .agg(F.max(abnormal()).alias("flagged"))
    )
    outcomes = distinct_admissions(admissions).select("hadm_id", "died")
    is_abnormal = F.col("flagged")
    has_died = F.col("died")
    mortality_rates = (
        F.try_divide(f"{group}_deaths", f"{group}_admissions")
        for group in ("abnormal", "other")
    )
    return (
        skew_safe_join(tested_admissions, outcomes, ["hadm_id"], "inner")
        .groupBy("itemid")
        .agg(
            F.count_if(is_abnormal).alias("abnormal_admissions"),
            F.count_if(is_abnormal & has_died).alias("abnormal_deaths"),
            F.count_if(~is_abnormal).alias("other_admissions"),
            F.count_if(~is_abnormal & has_died).alias("other_deaths"),
        )
        .withColumn("risk_ratio", F.try_divide(*mortality_rates))
    )


def icu_mortality_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ICU mortality by admission type, counting each death once regardless of the number of ICU stays."""
    tables = read_tables(spark, data_dir)
    return measure_icu_mortality(tables["admissions"], tables["icustays"])


def standardized_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed versus expected deaths for each insurance group, adjusted for case mix."""
    tables = read_tables(spark, data_dir)
    return standardize_mortality(tables["admissions"], tables["patients"])


def abnormal_lab_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mortality per lab test for admissions with and without an abnormal result."""
    tables = read_tables(spark, data_dir)
    return compare_mortality_by_result(tables["labevents"], tables["admissions"])
