"""Tests for the reports, views and dashboard, using a small dataset with hand-calculated expected values."""

from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.made_up import make_edge_case_tables, make_rows, write_tables
from wardlight.plans.dashboard.charts import (
    search_diagnoses,
    build_los_histogram,
    get_top_labs_by_volume,
)
from wardlight.plans.extracts.rows import icu_stay_log
from wardlight.plans.extracts.totals import admissions_by_origin
from wardlight.plans.outcomes.mortality import measure_icu_mortality
from wardlight.plans.quality.checks import CHECKS, ForeignKey, run_checks
from wardlight.plans.quality.keys import list_duplicate_keys, list_orphan_keys
from wardlight.plans.reports.admissions import (
    admission_outcomes_summary,
    admissions_summary,
    summarize_admissions,
    summarize_outcomes,
)
from wardlight.plans.reports.coded_events import (
    diagnosis_profile,
    lab_summary,
    summarize_labs,
)
from wardlight.plans.reports.icu import (
    icu_utilization,
    icu_utilization_summary,
    list_icu_stays,
    summarize_icu_stays,
)
from wardlight.plans.reports.kpis import build_kpi_report
from wardlight.plans.views.frames import query_view
from wardlight.sources.literals import create_small_dataframe
from wardlight.sources.parquet import read_tables

# Synthetic test data.
TINY_HOSPITAL = {
    "patients": make_rows(
        "subject_id gender anchor_age", (1, "F", 60), (2, "M", 45), *[(3, "F", 70)] * 3
    ),
    "admissions": make_rows(
        "subject_id hadm_id admittime dischtime admission_type hospital_expire_flag",
        (1, 10, "2150-01-01 00:00:00", "2150-01-07 23:56:00", "Urgent", 1),
        (1, 11, "2150-02-01 00:00:00", "2150-02-01 03:00:00", "Urgent", None),
        (2, 12, "2160-03-02 00:00:00", "2160-03-01 00:00:00", "Booked", 0),
        (2, 13, "2160-04-01 00:00:00", None, "Booked", 0),
        (9, 14, "2160-05-01 00:00:00", "not-a-date", None, 0),
    ),
    "diagnoses_icd": make_rows(
        "subject_id hadm_id icd_code icd_version",
        (1, 10, "0389", 9),
        (1, 10, "A10", 10),
        (1, 11, "A10", 10),
        (2, 12, None, 9),
        (2, 99, "A10", 9),
    ),
    "labevents": make_rows(
        "subject_id hadm_id itemid charttime valuenum flag",
        (1, 10, 500, datetime(2150, 1, 1, 6), 1.5, "abnormal"),
        (1, 10, 500, datetime(2150, 1, 2, 6), None, "ABNORMAL"),
        (1, None, 500, datetime(2150, 1, 20, 6), 2.0, None),
        (2, 12, 501, datetime(2160, 3, 1, 6), 3.0, None),
        (2, 99, 500, datetime(2160, 6, 1, 6), 4.0, None),
    ),
    "d_labitems": make_rows("itemid label", (500, "Sugar")),
    "transfers": make_rows(
        "subject_id hadm_id transfer_id", (1, 10, 1), (1, None, 2), (2, 99, 3)
    ),
    "icustays": make_rows(
        "subject_id hadm_id stay_id los",
        (1, 10, 100, 1.125),
        (1, 10, 101, 2.0),
        (2, 99, 102, 1.0),
    ),
}

MEASURES = "hadm_id los_days long_los_flag total_icu_los_days diagnosis_count lab_event_count".split()


@pytest.fixture
def hospital(spark, tmp_path):
    def build_tables(**extra_rows):
        rows = {
            name: [*rows, *extra_rows.get(name, ())]
            for name, rows in TINY_HOSPITAL.items()
        }
        return read_tables(spark, write_tables(tmp_path, **rows))

    return build_tables


def test_summary_and_view_apply_different_metric_rules(hospital):
    tables = hospital()
    null_los_rows = [(hadm_id, None, 0, 0.0, 0, 0) for hadm_id in (13, 14)]
    assert_same_rows(
        summarize_admissions(tables).select(*MEASURES, "missing_lab_value_count"),
        [
            (10, 7.0, 1, 3.125, 2, 2, 1),
            (11, 0.12, 0, 0.0, 1, 0, 0),
            (12, -1.0, 0, 0.0, 1, 1, 0),
            *((*row, 0) for row in null_los_rows),
        ],
    )
    assert_same_rows(
        query_view(tables, "admissions_summary").select(
            *MEASURES, "missing_numeric_lab_value_count"
        ),
        [
            (10, 7.0, 0, 3.13, 2, 2, 1),
            (11, 0.13, 0, 0.0, 1, 0, 1),
            (12, -1.0, 0, 0.0, 0, 1, 0),
            *((*row, 1) for row in null_los_rows),
        ],
    )


def test_corrected_view_counts_no_missing_values_without_labs(hospital):
    view_df = query_view(hospital(), "admissions_summary", corrected=True)
    assert_same_rows(
        view_df.filter("missing_numeric_lab_value_count > 0").select("hadm_id"), [(10,)]
    )


def test_duplicate_admission_yields_two_summary_rows_and_eight_view_rows(hospital):
    tables = hospital(admissions=TINY_HOSPITAL["admissions"][:1])
    assert_same_rows(
        summarize_admissions(tables).filter("hadm_id = 10").select("diagnosis_count"),
        [(2,)] * 2,
    )
    view_df = query_view(tables, "admissions_summary")
    assert_same_rows(
        view_df.filter("hadm_id = 10").select("diagnosis_count"), [(4,)] * 8
    )


def test_null_join_keys_match_in_reports_but_not_in_views(hospital):
    tables = hospital(admissions=[{"subject_id": 1}], diagnoses_icd=[{"subject_id": 1}])
    assert summarize_admissions(tables).filter("hadm_id IS NULL").select(
        *MEASURES[-2:]
    ).first() == (1, 0)
    check_filter = "check_name = 'orphan_diagnosis_hadm_id'"
    assert run_checks(tables).filter(check_filter).first().issue_count == 1
    assert (
        query_view(tables, "data_quality_checks")
        .filter(check_filter)
        .first()
        .issue_count
        == 2
    )


def test_kpi_report_values_and_order(hospital):
    assert [row.value for row in build_kpi_report(hospital()).collect()] == [
        5,
        5,
        3,
        5,
        5,
        1,
        20.0,
        0.12,
        1,
        20.0,
        1,
    ]


def test_long_stay_threshold_is_configurable(hospital):
    row = build_kpi_report(
        hospital(), ["long_los_admissions"], long_stay_days=0.1
    ).first()
    assert row.value == 2 and "0.1 days" in row.definition


def test_outcomes_by_admission_type(hospital):
    assert_same_rows(
        summarize_outcomes(summarize_admissions(hospital())),
        [
            ("Booked", 2, 0, 0, 0, -1.0, -1.0, 1, 1, 0.0, 0.0, 0.0),
            ("Urgent", 2, 1, 1, 1, 3.56, 3.56, 3, 2, 50.0, 50.0, 50.0),
            (None, 1, 0, 0, 0, None, None, 0, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_icu_deaths_count_per_stay_in_report_and_once_in_corrected_rate(hospital):
    tables = hospital()
    assert_same_rows(
        summarize_icu_stays(list_icu_stays(tables)),
        [("Urgent", 2, 1, 1.56, 1.56, 2, 200.0), (None, 1, 1, 1.0, 1.0, 0, 0.0)],
    )
    assert_same_rows(
        measure_icu_mortality(tables["admissions"], tables["icustays"]),
        [("Urgent", 1, 2, 1, 100.0)],
    )


def test_quality_check_results_and_order(hospital):
    tables = hospital()
    checks = run_checks(tables).collect()
    assert [row.check_name for row in checks] == list(CHECKS)
    assert [row.issue_count for row in checks] == [
        2,
        0,
        0,
        1,
        2,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
    ]
    assert [row.status for row in checks[:2]] == ["WARN", "PASS"]
    assert [
        row.issue_count for row in query_view(tables, "data_quality_checks").collect()
    ] == [1, 0, 3, 1, 1, 1, 1]


def test_supports_custom_checks(hospital):
    check = ForeignKey(
        "never_admitted",
        "patients",
        "Patients without an admission.",
        "subject_id",
        "admissions",
    )
    assert run_checks(hospital(), [check]).first().issue_count == 3


@pytest.mark.parametrize("seed", [2, 3])
def test_check_counts_reconcile_with_audits(spark, tmp_path, seed):
    tables = read_tables(spark, write_tables(tmp_path, **make_edge_case_tables(seed)))
    check_counts = dict(
        run_checks(tables).select("check_name", "issue_count").collect()
    )
    view_counts = dict(
        query_view(tables, "data_quality_checks")
        .select("check_name", "issue_count")
        .collect()
    )
    orphan_counts = dict(
        list_orphan_keys(tables).groupBy("check_name").sum("orphan_rows").collect()
    )
    duplicate_keys = (
        list_duplicate_keys(tables).filter("table_name = 'admissions'").collect()
    )

    assert orphan_counts.items() <= check_counts.items()
    assert (
        sum(key.surplus_rows for key in duplicate_keys)
        == check_counts["duplicate_hadm_id"]
    )
    assert len(duplicate_keys) == view_counts["duplicate_hadm_id"]
    invalid_date_count = (
        check_counts["invalid_admission_dates"]
        + check_counts["impossible_negative_los"]
    )
    assert view_counts["invalid_or_missing_admission_dates"] == invalid_date_count
    assert (
        build_kpi_report(tables, ["long_los_admissions"]).first().value
        == check_counts["long_los_threshold_check"]
    )


def test_histogram_supports_any_positive_bin_width(spark):
    stays_df = create_small_dataframe(
        spark, zip([0.3, 0.39, -0.01, None]), "los_days double"
    )
    assert_same_rows(
        build_los_histogram(stays_df, 0.1),
        [(0.3, 0.4, 2), (-0.1, 0.0, 1), (None, None, 1)],
    )
    with pytest.raises(ValueError):
        build_los_histogram(stays_df, 0)


def test_search_text_is_literal(spark):
    rows = [(9, "50% BURN"), (9, "500 burn"), (10, "50% burn")]
    titles_df = create_small_dataframe(
        spark, rows, "icd_version int, long_title string"
    )
    assert_same_rows(search_diagnoses(titles_df, 9, "0% Bu"), [(9, "50% BURN")])


def test_top_labs_limit_is_configurable(hospital):
    tables = hospital()
    top_labs_df = get_top_labs_by_volume(
        summarize_labs(tables["labevents"], tables["d_labitems"]), count=1
    )
    assert_same_rows(top_labs_df, [(1, 500, "Sugar", None, None, 4, 50.0, 25.0)])


@pytest.mark.parametrize(
    "query, keys",
    [
        (admissions_summary, ["subject_id", "hadm_id"]),
        (icu_utilization, ["subject_id", "hadm_id", "intime"]),
        (icu_stay_log, ["subject_id", "hadm_id", "intime"]),
    ],
)
def test_row_level_tables_are_sorted_with_nulls_last(spark, awkward, query, keys):
    sort_keys = [
        [(row[key] is None, row[key]) for key in keys]
        for row in query(spark, awkward).collect()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "query, measures",
    [
        (admission_outcomes_summary, ["admissions"]),
        (diagnosis_profile, ["distinct_admissions", "diagnosis_rows"]),
        (lab_summary, ["lab_event_count"]),
        (icu_utilization_summary, ["icu_stays"]),
        (admissions_by_origin, ["distinct_admissions", "distinct_patients"]),
    ],
)
def test_reports_are_sorted_by_measures_descending(spark, typical, query, measures):
    sort_keys = [
        [row[name] for name in measures] for row in query(spark, typical).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)
