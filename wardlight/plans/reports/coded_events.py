"""Reports on diagnosis codes and lab tests.

Events are pre-aggregated by their narrow key, then joined to the dictionary. A dictionary row
that appears twice doubles the row counts, matching the result of an event-level join.

Each distinct count runs as a separate aggregation. In a combined aggregation, Spark would expand every
row into three and shuffle the other measures with each copy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import abnormal, is_lab_value_missing
from wardlight.functions.rounding import rate
from wardlight.operators.ids import count_distinct_per_id
from wardlight.operators.joins import COPIES, left_join_with_counts, merge_on_keys
from wardlight.operators.summaries import sort_descending
from wardlight.sources.parquet import read_tables

DIAGNOSIS_KEY = ("icd_code", "icd_version")
DIAGNOSIS_DICTIONARY_COLUMNS = (*DIAGNOSIS_KEY, "long_title")
LAB_DICTIONARY_COLUMNS = ("itemid", "label", "fluid", "category")
DISTINCT_COUNT_COLUMNS = {
    "distinct_admissions": "hadm_id",
    "distinct_patients": "subject_id",
}


def distinct_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count distinct admissions and patients."""
    return [
        F.count_distinct(column).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]


def lab_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count abnormal lab results and results without a numeric value."""
    return [
        F.count_if(abnormal()).alias("abnormal_count"),
        F.count_if(is_lab_value_missing()).alias("missing_numeric_value_count"),
    ]


def charttime_range_aggregates() -> list[Column]:
    return [
        F.min("charttime").alias("first_charttime"),
        F.max("charttime").alias("last_charttime"),
    ]


def with_lab_rates(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "abnormal_rate_pct": rate("abnormal_count", "lab_event_count"),
            "missing_numeric_value_rate_pct": rate(
                "missing_numeric_value_count", "lab_event_count"
            ),
        }
    )


def profile_diagnoses(diagnoses: DataFrame, icd_dictionary: DataFrame) -> DataFrame:
    """Count rows, admissions and patients for each code in use, with one output row per dictionary title."""
    measures = [F.count("*").alias("diagnosis_rows"), *distinct_count_aggregates()]
    totals = merge_on_keys(
        [diagnoses.groupBy(*DIAGNOSIS_KEY).agg(measure) for measure in measures],
        DIAGNOSIS_KEY,
    )
    profile = _join_dictionary(
        totals,
        icd_dictionary.select(*DIAGNOSIS_DICTIONARY_COLUMNS),
        DIAGNOSIS_KEY,
        ["diagnosis_rows"],
    )
    return sort_descending(
        profile, ["distinct_admissions", "diagnosis_rows"], DIAGNOSIS_DICTIONARY_COLUMNS
    )


def aggregate_lab_totals(labevents: DataFrame) -> DataFrame:
    """Compute total, abnormal and missing-value counts and the time range per `itemid`, including null."""
    return labevents.groupBy("itemid").agg(
        F.count("*").alias("lab_event_count"),
        *lab_count_aggregates(),
        *charttime_range_aggregates()
    )


def summarize_labs(
    labevents: DataFrame,
    lab_dictionary: DataFrame,
    with_reach: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Summarize counts, rates and time range for each lab test in use, with one output row per dictionary entry.

    The distinct admission and patient counts dominate the cost; set `with_reach=False` to skip them.
    Pass a materialized `aggregate_lab_totals` result as `totals` to avoid a third scan of `labevents`.
    """
    totals = totals or aggregate_lab_totals(labevents)
    if with_reach:
        distinct_counts = [
            count_distinct_per_id(labevents, "itemid", column, name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ]
        ordered_cols = [
            *totals.columns[:2],
            *DISTINCT_COUNT_COLUMNS,
            *totals.columns[2:],
        ]
        totals = (
            merge_on_keys([totals, *distinct_counts], ["itemid"])
            .fillna(0, list(DISTINCT_COUNT_COLUMNS))
            .select(*ordered_cols)
        )
    row_count_cols = [
        "lab_event_count",
        "abnormal_count",
        "missing_numeric_value_count",
    ]
    summary = with_lab_rates(
        _join_dictionary(
            totals,
            lab_dictionary.select(*LAB_DICTIONARY_COLUMNS),
            ["itemid"],
            row_count_cols,
        )
    )
    return sort_descending(summary, ["lab_event_count"], LAB_DICTIONARY_COLUMNS)


def diagnosis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each diagnosis code occurs, and in how many admissions and patients."""
    tables = read_tables(spark, data_dir)
    return profile_diagnoses(tables["diagnoses_icd"], tables["d_icd_diagnoses"])


def lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, distinct admissions and patients, abnormal and missing-value rates and time range per lab test."""
    tables = read_tables(spark, data_dir)
    return summarize_labs(tables["labevents"], tables["d_labitems"])


def _join_dictionary(
    totals: DataFrame,
    dictionary: DataFrame,
    join_keys: Sequence[str],
    row_count_cols: Sequence[str],
) -> DataFrame:
    measures = [name for name in totals.columns if name not in join_keys]
    return (
        left_join_with_counts(totals, dictionary, join_keys, nulls_match=True)
        .withColumns({name: F.col(name) * F.col(COPIES) for name in row_count_cols})
        .select(*dictionary.columns, *measures)
    )
