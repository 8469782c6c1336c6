"""The analytics views as DataFrames, for use without a catalog."""

from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans.entities import with_parsed_times
from wardlight.plans.views.statements import CORRECTED_VIEWS, VIEWS
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables


def get_view_dependencies(view: str) -> set[str]:
    """Return the names of the base tables and views that `view` reads directly."""
    return {source for _, source, _, _ in Formatter().parse(VIEWS[view]) if source}


def query_view(tables: Tables, name: str, corrected: bool = False) -> DataFrame:
    """Return the named view or typed base table. Views run the same statement that is published to SQL users."""
    if name not in VIEWS:
        return with_parsed_times(tables[name]) if name == "admissions" else tables[name]
    sources = {
        source: query_view(tables, source, corrected)
        for source in get_view_dependencies(name)
    }
    spark = next(iter(sources.values())).sparkSession
    return spark.sql((CORRECTED_VIEWS if corrected else VIEWS)[name], **sources)


def view_admission_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's length of stay, with flags for negative and long stays."""
    return query_view(read_tables(spark, data_dir), "admission_length_of_stay")


def view_admission_mortality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's mortality flag, treating null as survived."""
    return query_view(read_tables(spark, data_dir), "admission_mortality_flags")


def view_admission_icu_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's ICU flag, stay count, first entry, last exit and total ICU days."""
    return query_view(read_tables(spark, data_dir), "admission_icu_flags")


def view_admission_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of coded diagnoses per admission."""
    return query_view(read_tables(spark, data_dir), "admission_diagnosis_counts")


def view_admission_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's lab event counts (total, abnormal and missing value) and their time range."""
    return query_view(read_tables(spark, data_dir), "admission_lab_summary")


def view_admissions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions joined to demographics and the five admission-level views; duplicate IDs fan out."""
    return query_view(read_tables(spark, data_dir), "admissions_summary")


def view_diagnosis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis counts and distinct admission and patient counts by code, version and title."""
    return query_view(read_tables(spark, data_dir), "diagnosis_profile")


def view_lab_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of events, distinct admissions and patients, abnormal results and missing values by lab test."""
    return query_view(read_tables(spark, data_dir), "lab_item_summary")


def view_data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of seven checks for duplicate IDs, invalid admission timestamps and orphan records."""
    return query_view(read_tables(spark, data_dir), "data_quality_checks")
