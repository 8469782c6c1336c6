"""Declarative data quality checks, evaluated together.

All row checks on a table share one scan. All checks on the same key share one aggregation, which holds
each table's row count per key value. The duplicate check and the four orphan checks on `hadm_id`
therefore need a single shuffle of partial counts and no join.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import LONG_STAY_DAYS, is_lab_value_missing
from wardlight.functions.nulls import all_not_null, sum_or_zero
from wardlight.functions.times import valid_time
from wardlight.operators.joins import row_weight, merge_on_keys, union_by_name
from wardlight.operators.summaries import explode_records
from wardlight.plans.reports.admissions import build_weighted_outcomes
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables

SUMMARY = "admissions_summary"
PASSED, WARNING = "PASS", "WARN"


@dataclass(frozen=True)
class Check:
    name: str
    table: str
    details: str


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts rows that match a failure condition."""

    fails: Callable[[], Column]
    along: str | None = None
    """A low-cardinality key. If the table also has a check on that key, this count shares its aggregation."""


@dataclass(frozen=True)
class UniqueKey(Check):
    """Counts duplicate rows after the first for each key value, treating nulls as equal."""

    key: str

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    def issues(self) -> Column:
        return F.greatest(F.col(self.table) - 1, F.lit(0))


@dataclass(frozen=True)
class ForeignKey(Check):
    """Counts rows whose key is missing from the parent table. Null keys are checked like any other unless `optional`."""

    key: str
    parent: str
    optional: bool = False

    @property
    def tables(self) -> tuple[str, ...]:
        return self.table, self.parent

    def tested(self) -> Column:
        return all_not_null(self.key) if self.optional else F.lit(True)

    def issues(self) -> Column:
        return F.when(self.tested() & (F.col(self.parent) == 0), F.col(self.table))


CHECKS = {
    check.name: check
    for check in (
        UniqueKey(
            "duplicate_subject_id",
            "patients",
            "Patient rows that repeat an earlier id.",
            "subject_id",
        ),
        UniqueKey(
            "duplicate_hadm_id",
            "admissions",
            "Admission rows that repeat an earlier id.",
            "hadm_id",
        ),
        RowCheck(
            "missing_required_ids",
            "admissions",
            "Admissions that lack their own id or their patient's.",
            lambda: ~all_not_null("subject_id", "hadm_id"),
        ),
        RowCheck(
            "missing_admission_dates",
            "admissions",
            "Admissions with no entry for one of their two times.",
            lambda: ~all_not_null("admittime", "dischtime"),
        ),
        RowCheck(
            "invalid_admission_dates",
            "admissions",
            "Admissions with a time that is absent or cannot be read.",
            lambda: valid_time("admittime").isNull() | valid_time("dischtime").isNull(),
        ),
        RowCheck(
            "impossible_negative_los",
            "admissions",
            "Admissions that end before they begin.",
            lambda: valid_time("dischtime") < valid_time("admittime"),
        ),
        ForeignKey(
            "orphan_admission_subject_id",
            "admissions",
            "Admissions of a patient who is not on record.",
            "subject_id",
            "patients",
        ),
        ForeignKey(
            "orphan_diagnosis_hadm_id",
            "diagnoses_icd",
            "Diagnoses that belong to no known admission.",
            "hadm_id",
            "admissions",
        ),
        ForeignKey(
            "orphan_lab_hadm_id",
            "labevents",
            "Lab results that name an unknown admission.",
            "hadm_id",
            "admissions",
            optional=True,
        ),
        ForeignKey(
            "orphan_lab_itemid",
            "labevents",
            "Lab results of a test that the dictionary does not list.",
            "itemid",
            "d_labitems",
        ),
        ForeignKey(
            "orphan_transfer_hadm_id",
            "transfers",
            "Patient moves that name an unknown admission.",
            "hadm_id",
            "admissions",
            optional=True,
        ),
        ForeignKey(
            "orphan_icu_hadm_id",
            "icustays",
            "ICU stays that belong to no known admission.",
            "hadm_id",
            "admissions",
        ),
        RowCheck(
            "missing_lab_numeric_value",
            "labevents",
            "Lab results without a number, as is normal for some tests.",
            is_lab_value_missing,
            along="itemid",
        ),
        RowCheck(
            "long_los_threshold_check",
            SUMMARY,
            "Long stays, which are watched but are no defect.",
            lambda: F.col("long_los_flag") == 1,
        ),
    )
}


def count_rows_by_key(
    tables: Mapping[str, DataFrame],
    *keys: str,
    carried: Sequence[RowCheck] = (),
    tallies: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return one row per distinct value of `keys`, including null, with a row count column for each table.

    Each row check in `carried` adds a failure count column. `tallies` are pre-aggregated DataFrames with
    the key columns and additional count columns, which are summed into the result.
    """

    def select_tagged_rows(index: int, name: str) -> DataFrame:
        failure_flags = (
            check.fails().alias(check.name) for check in carried if check.table == name
        )
        return tables[name].select(*keys, F.lit(index).alias("_table"), *failure_flags)

    return (
        union_by_name([*starmap(select_tagged_rows, enumerate(tables)), *tallies])
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(F.col("_table") == index).alias(name)
                for index, name in enumerate(tables)
            ),
            *(F.count_if(check.name).alias(check.name) for check in carried),
            *(
                sum_or_zero(name).alias(name)
                for counts_df in tallies
                for name in counts_df.columns
                if name not in keys
            ),
        )
    )


def count_issues(
    tables: Tables,
    summary: DataFrame | None,
    checks: Sequence[Check] = tuple(CHECKS.values()),
    by: Sequence[str] = (),
    tallies: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one issue count column per check, grouped by the `by` columns. Keys match only within a group.

    Each DataFrame in `tallies` is a precomputed part of a `count_rows_by_key` result: the key, row counts for
    some tables, and failure counts for their `carried` checks. Those tables are not rescanned for that key.
    """
    checks_by_table = defaultdict(list)
    checks_by_key = defaultdict(list)
    row_checks_by_key = defaultdict(list)
    checked_keys = {
        (check.table, check.key) for check in checks if not isinstance(check, RowCheck)
    }
    for check in checks:
        if not isinstance(check, RowCheck):
            checks_by_key[check.key].append(check)
        elif (check.table, check.along) in checked_keys:
            row_checks_by_key[check.along].append(check)
        else:
            checks_by_table[check.table].append(check)

    issue_counts = []
    for table, check_group in checks_by_table.items():
        df = summary if table == SUMMARY else tables[table]
        issue_aggs = (
            sum_or_zero(F.when(check.fails(), row_weight(df))).alias(check.name)
            for check in check_group
        )
        issue_counts.append(df.groupBy(*by).agg(*issue_aggs))
    for key, check_group in checks_by_key.items():
        precomputed_counts = [
            counts_df for counts_df in tallies if key in counts_df.columns
        ]
        precomputed_columns = {
            name for counts_df in precomputed_counts for name in counts_df.columns
        }
        tables_to_scan = {
            name: tables[name]
            for check in check_group
            for name in check.tables
            if name not in precomputed_columns
        }
        pending_checks = [
            check
            for check in row_checks_by_key[key]
            if check.table not in precomputed_columns
        ]
        key_counts = count_rows_by_key(
            tables_to_scan, *by, key, carried=pending_checks, tallies=precomputed_counts
        )
        issue_counts.append(
            key_counts.groupBy(*by).agg(
                *(
                    sum_or_zero(check.issues()).alias(check.name)
                    for check in check_group
                ),
                *(
                    sum_or_zero(F.col(check.name)).alias(check.name)
                    for check in row_checks_by_key[key]
                ),
            )
        )
    return merge_on_keys(issue_counts, by)


def run_checks(
    tables: Tables,
    checks: Sequence[Check] = tuple(CHECKS.values()),
    long_stay_days: float = LONG_STAY_DAYS,
    summary: DataFrame | None = None,
    tallies: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one row per check, in order, with its issue count and status. Failed checks never raise an error.

    If the admission-level table is already persisted, pass it as `summary` to avoid recomputing its join.
    See `count_issues` for `tallies`.
    """
    if not summary and any(check.table == SUMMARY for check in checks):
        summary = build_weighted_outcomes(tables, long_stay_days=long_stay_days)
    check_results = count_issues(tables, summary, checks, tallies=tallies).select(
        explode_records(
            dict(
                check_name=check.name,
                table_name=check.table,
                issue_count=F.col(check.name),
                details=check.details,
            )
            for check in checks
        )
    )
    status = F.when(F.col("issue_count") == 0, PASSED).otherwise(WARNING)
    return check_results.select(
        "check_name", "table_name", status.alias("status"), "issue_count", "details"
    )


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 14 checks for duplicate, missing, invalid and orphan records, returning a count and status for each."""
    return run_checks(read_tables(spark, data_dir))
