"""Reconciliation of the batch admission table with the SQL view of the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.operators.joins import COPIES, union_by_name
from wardlight.operators.summaries import explode_records
from wardlight.plans.reports.activity import with_all_activity
from wardlight.plans.reports.admissions import build_weighted_outcomes
from wardlight.plans.views.frames import query_view
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables

_VIEW_MEASURES = {
    "admission_length_of_stay": ("los_days", "long_los_flag"),
    "admission_mortality_flags": (),
    "admission_icu_flags": ("total_icu_los_days",),
    "admission_diagnosis_counts": ("diagnosis_count",),
    "admission_lab_summary": (
        "lab_event_count",
        "abnormal_lab_count",
        "missing_lab_value_count",
    ),
}
_VIEW_COLUMN_NAMES = {"missing_lab_value_count": "missing_numeric_lab_value_count"}


def compare_summary_with_view(tables: Tables, tolerance: float = 0.006) -> DataFrame:
    """Return the row counts and measure maxima that differ between the summary and the view, per admission id.

    The view joins five smaller views, so a duplicated id fans out to at least the cube of its row count.
    The view's row count and maxima are derived from those five, which avoids computing the join.
    """
    measures = [name for names in _VIEW_MEASURES.values() for name in names]
    summary = with_all_activity(build_weighted_outcomes(tables), tables).select(
        "hadm_id", COPIES, *measures
    )
    source_views = [
        query_view(tables, view).selectExpr(
            "hadm_id",
            f"1D AS {view}",
            *(f"{_VIEW_COLUMN_NAMES.get(name, name)} AS view_{name}" for name in names),
        )
        for view, names in _VIEW_MEASURES.items()
    ]
    view_row_count_sql = " * ".join(
        f"sum({factor})" for factor in (COPIES, *_VIEW_MEASURES)
    )
    admission_metrics = (
        union_by_name([summary, *source_views])
        .filter(all_not_null("hadm_id"))
        .groupBy("hadm_id")
        .agg(
            F.sum(COPIES).cast("double").alias("rows"),
            F.expr(view_row_count_sql).alias("view_rows"),
            *(
                F.expr(f"double(max({prefix}{name})) AS {prefix}{name}")
                for name in measures
                for prefix in ("", "view_")
            ),
        )
    )
    comparisons = explode_records(
        {
            "measure": name,
            "summary_value": F.col(name),
            "view_value": F.col(f"view_{name}"),
        }
        for name in ("rows", *measures)
    )
    summary_value = F.col("summary_value")
    view_value = F.col("view_value")
    is_mismatch = (summary_value.isNull() != view_value.isNull()) | (
        (summary_value != view_value) & (F.abs(summary_value - view_value) > tolerance)
    )
    return admission_metrics.select("hadm_id", comparisons).filter(is_mismatch)


def reconcile_summary_with_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every admission and measure on which the batch summary and the SQL view disagree."""
    return compare_summary_with_view(read_tables(spark, data_dir))
