"""Tests for the audits and analyses, using small synthetic inputs with hand-calculated expected results."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows
from tests.made_up import INFINITY, NAN, make_rows, write_tables
from wardlight.results import available_results

RESULTS = available_results()


def at(days: float = 0, seconds: float = 0) -> datetime:
    return datetime(2150, 1, 1) + timedelta(days, seconds)


def text(days: float = 0, seconds: float = 0) -> str:
    return str(at(days, seconds))


@pytest.fixture
def result(spark, tmp_path, request) -> Callable[..., DataFrame]:
    """Return a function that runs the `RESULTS` query matching the test's name on the given tables."""
    return lambda **tables: RESULTS[request.node.name.removeprefix("test_")](
        spark, write_tables(tmp_path, **tables)
    )


def test_admissions_after_death(result):
    actual = result(
        admissions=make_rows(
            "subject_id hadm_id admittime dischtime hospital_expire_flag",
            (1, 10, text(0), text(2), 1),
            (1, 11, text(5), None, 0),
            (1, 12, text(2), text(3), 1),
            (2, 20, "unknown", text(1), 1),
            (2, 21, text(1.5), text(4), 0),
            (3, 30, text(9), text(8), 1),
            (4, 40, text(0), None, 1),
            (4, 41, text(5), text(6), 2),
            (4, 42, text(7), text(8), 0),
            (None, 50, text(0), text(1), 1),
            (None, 51, text(5), text(6), 0),
        )
    )
    assert_same_rows(actual, [(1, 11, at(5), 10, 3.0), (2, 21, at(1.5), 20, 0.5)])


def test_standardized_mortality(result):
    # The strata have mortality rates of 1/3 (ages 45 to 64), 1 (under 45) and 0 (age unknown).
    actual = result(
        patients=make_rows("subject_id anchor_age", (1, 44), (1, 45), (2, 64), (3, 44)),
        admissions=make_rows(
            "subject_id hadm_id insurance hospital_expire_flag",
            (1, 1, "A", 1),
            (1, 1, "B", 0),
            (2, 2, "B", 2),
            (2, 3, "B", None),
            (3, 4, "B", 1),
            (9, 5, None, 0),
            (1, None, "A", 1),
        ),
    )
    assert_same_rows(
        actual,
        [("A", 1, 1, 1 / 3, 3.0), ("B", 3, 1, 5 / 3, 0.6), (None, 1, 0, 0.0, None)],
    )


def test_outcomes_by_demographics(result):
    actual = result(
        patients=make_rows("subject_id gender anchor_age", (1, "F", 80), (1, "F", 80)),
        admissions=make_rows(
            "subject_id hadm_id admittime dischtime hospital_expire_flag",
            (1, 1, text(), text(7), 1),
            (2, 2, text(), text(1), 0),
            (2, None, text(), text(2), 0),
        ),
        icustays=make_rows("hadm_id stay_id", (2, 1)),
    ).collect()
    assert len(actual) == 12 * 2 + 4
    assert_same_rows(
        [row for row in actual if row.grouped_by in ("all", "gender,age_band")],
        [
            ("all", None, None, None, None, 2, 2, 2, 1, 4.5, 100.0),
            ("gender,age_band", "F", "80_plus", None, None, 1, 2, 2, 0, 7.0, 200.0),
            ("gender,age_band", None, None, None, None, 1, 0, 0, 1, 1.5, 0.0),
        ],
    )


def test_monthly_outcome_trend(result):
    actual = result(
        admissions=make_rows(
            "hadm_id admittime dischtime hospital_expire_flag",
            (1, text(0), text(8), 1),
            (2, text(31, -1), text(32, -1), 0),
            (3, text(31), None, 0),
            (4, text(364), None, 1),
            (5, text(365), None, 0),
            (6, "soon", None, 1),
        )
    )
    assert_same_rows(
        actual,
        [
            (None, date(2150, 1, 1), 2, 1, 1, 0, 4.5, 2, 50.0),
            (None, date(2150, 2, 1), 1, 0, 0, 0, None, -1, 100 / 3),
            (None, date(2150, 12, 1), 1, 1, 0, 0, None, 1, 50.0),
            (None, date(2151, 1, 1), 1, 0, 0, 0, None, 0, 100 / 3),
        ],
    )


def test_principal_diagnosis_outcomes(result):
    actual = result(
        admissions=make_rows(
            "hadm_id admittime dischtime hospital_expire_flag",
            (1, text(), text(2), 0),
            (1, text(), text(9), 1),
            (2, text(), text(4), 0),
            (3, None, None, 2),
            (4, None, None, 1),
        ),
        diagnoses_icd=make_rows(
            "hadm_id seq_num icd_code icd_version",
            (1, None, "A", 9),
            (1, 1, None, 9),
            (1, 2, "B", 9),
            (2, 1, "A", 10),
            (2, 1, "a", 9),
            (2, 1, "B", 9),
            (3, None, "A", 9),
            (4, 1, "A", None),
            (5, 1, "B", 9),
        ),
        icustays=make_rows("hadm_id stay_id", (2, 1), (2, 2), (3, None)),
    )
    assert_same_rows(
        actual, [("B", 9, 2, 1, 1, 1, 6.5, 50.0), ("A", 9, 1, 0, 0, 0, None, 0.0)]
    )


def test_top_diagnosis_categories(result):
    actual = result(
        admissions=make_rows(
            "hadm_id admission_type",
            (1, "X"),
            (1, "X"),
            (2, "X"),
            (3, "X"),
            (4, "X"),
            (2, None),
        ),
        diagnoses_icd=make_rows(
            "hadm_id icd_code icd_version",
            (1, "Z991", 10),
            (1, "Z992", 10),
            (2, "Z99", 10),
            (4, "Z99", None),
            (3, "A", 10),
            *((3, letter, 9) for letter in "BCDEFGHIJ"),
        ),
    )
    tied_rows = [
        ("X", rank, 9, letter, 1, 25.0) for rank, letter in enumerate("BCDEFGHIJ", 2)
    ]
    assert_same_rows(
        actual,
        [("X", 1, 10, "Z99", 2, 50.0), *tied_rows, (None, 1, 10, "Z99", 1, 100.0)],
    )


def test_abnormal_lab_mortality(result):
    actual = result(
        admissions=make_rows(
            "hadm_id hospital_expire_flag",
            (1, 1),
            (1, 0),
            (2, 1),
            (3, 0),
            (4, 2),
            (5, 1),
        ),
        labevents=make_rows(
            "hadm_id itemid flag",
            (1, 7, "ABNORMAL"),
            (1, 7, None),
            (2, 7, "abnormal "),
            (3, 7, None),
            (4, 7, "delta"),
            (9, 7, "abnormal"),
            (1, 8, "abnormal"),
            (3, 8, None),
            (2, 9, None),
            (None, 6, "abnormal"),
            (5, None, "abnormal"),
        ),
    )
    assert_same_rows(
        actual, [(7, 1, 1, 3, 1, 3.0), (8, 1, 1, 1, 0, None), (9, 0, 0, 1, 1, None)]
    )


def test_patient_utilization_summary(result):
    actual = result(
        patients=make_rows("subject_id", (1,), (1,), (2,), (3,)),
        admissions=make_rows(
            "subject_id hadm_id admittime hospital_expire_flag",
            (1, 1, text(3), 0),
            (1, 1, text(1), 0),
            (1, None, text(8), 1),
            (2, 2, "2150-02-30 00:00:00", 2),
            (9, 3, None, 0),
            (9, 4, None, 0),
        ),
        icustays=make_rows("subject_id stay_id", (1, 5), (1, 5), (2, None)),
        diagnoses_icd=make_rows(
            "subject_id icd_code icd_version",
            (1, "A", 9),
            (1, "A", 9),
            (1, "A", 10),
            (1, "B", None),
        ),
        labevents=make_rows(
            "labevent_id subject_id hadm_id", (1, 3, None), (1, 3, None), (2, 3, 1)
        ),
    )
    assert_same_rows(
        actual,
        [
            (1, 1, at(1), at(8), True, 1, 2, 0, 0, 1),
            (2, 1, None, None, False, 0, 0, 0, 0, 1),
            (3, 0, None, None, False, 0, 0, 2, 1, 3),
        ],
    )


def test_first_day_labs(result):
    actual = result(
        admissions=make_rows(
            "hadm_id admittime dischtime",
            (1, text(), text(0, 5)),
            (1, text(3), None),
            (2, "x", None),
        ),
        labevents=make_rows(
            "labevent_id hadm_id itemid charttime valuenum flag",
            (1, 1, 7, at(0, -0.5), 0.0, None),
            (2, 1, 7, at(), NAN, "Abnormal"),
            (2, 1, 7, at(), NAN, "Abnormal"),
            (4, 1, 7, at(0.5), 2.0, None),
            (3, 1, 7, at(0.5), 5.0, None),
            (5, 1, 7, at(1, -0.5), 9.0, "abnormal "),
            (6, 1, 7, at(1), 99.0, None),
            (7, 1, 8, at(), INFINITY, None),
            (8, 2, 7, at(), 1.0, None),
        ),
    )
    assert_same_rows(
        actual, [(1, 7, 4, 1, 2.0, 9.0, 5.0), (1, 8, 1, 0, None, None, None)]
    )


def test_column_profile(result):
    labs = make_rows(
        "valuenum flag",
        (0.0, ""),
        (-0.0, "  "),
        (NAN, "\t"),
        (None, "N/A"),
        (1.0, None),
    )
    profile = {
        (row.table_name, row.column_name): row[2:]
        for row in result(labevents=labs).collect()
    }
    assert len(profile) == 52
    assert profile["labevents", "valuenum"] == (5, 2, 0, 2, 60.0)
    assert profile["labevents", "flag"] == (5, 1, 2, 4, 40.0)
    assert profile["labevents", "itemid"] == (5, 5, 0, 0, 0.0)
    assert profile["patients", "gender"] == (0, 0, 0, 0, 0.0)


def test_admission_linkage_coverage(result):
    child_rows = make_rows("hadm_id", (1,), (1,), (2,), (None,))
    actual = result(
        patients=make_rows("subject_id", (1,), (1,)),
        admissions=make_rows(
            "subject_id hadm_id admission_type",
            (1, 1, "X"),
            (9, 1, "X"),
            (9, 1, None),
            (1, 2, "X"),
            (1, None, "Y"),
        ),
        diagnoses_icd=child_rows,
        labevents=child_rows,
        transfers=child_rows[:1],
        icustays=child_rows[2:],
    )
    assert_same_rows(
        actual, [("X", 2, 2, 2, 2, 1, 1, 1, 50.0), (None, 1, 0, 1, 1, 1, 0, 0, 0.0)]
    )


def test_subject_mismatch_audit(result):
    actual = result(
        admissions=make_rows(
            "subject_id hadm_id", (5, 1), (4, 1), (4, 1), (None, 2), (4, None)
        ),
        labevents=make_rows(
            "subject_id hadm_id",
            (5, 1),
            (6, 1),
            (6, 1),
            (None, 1),
            (6, 2),
            (6, 3),
            (6, None),
        ),
        transfers=make_rows("subject_id hadm_id", (4, 1), (7, 1)),
    )
    assert_same_rows(actual, [("labevents", 1, 6, 4, 2), ("transfers", 1, 7, 4, 1)])


def test_unmapped_diagnosis_codes(result):
    actual = result(
        d_icd_diagnoses=make_rows(
            "icd_code icd_version",
            ("A01", 9),
            ("A01", 9),
            ("a01", 10),
            ("B2", None),
            (None, 9),
        ),
        diagnoses_icd=make_rows(
            "hadm_id icd_code icd_version",
            (1, "A01", 9),
            (1, " a0.1", 9),
            (1, " a0.1", 9),
            (1, "a01", 9),
            (1, "A01", 10),
            (None, "B2", 9),
            (1, "B2", None),
            (1, None, 9),
            (1, "A.01", 10),
            (2, "A.01", 10),
        ),
    )
    assert_same_rows(
        actual,
        [
            (" a0.1", 9, "formatting", 2, 1),
            ("a01", 9, "formatting", 1, 1),
            ("A01", 10, "other_version", 1, 1),
            ("B2", 9, "other_version", 1, 0),
            ("B2", None, "missing", 1, 1),
            (None, 9, "missing", 1, 1),
            ("A.01", 10, "unlisted", 2, 2),
        ],
    )


def test_events_outside_admission(result):
    actual = result(
        admissions=make_rows(
            "subject_id hadm_id admittime dischtime",
            (1, 1, text(1), text(2)),
            (1, 1, text(2), text(3)),
            (1, 2, text(5), text(4)),
            (1, 3, text(0), text(9)),
        ),
        labevents=make_rows(
            "hadm_id charttime",
            (1, at(0.5)),
            (1, at(0.5)),
            (1, at(1)),
            (1, at(3)),
            (1, at(3.25)),
            (1, None),
            (2, at(0)),
            (3, at(1)),
        ),
        icustays=make_rows("hadm_id intime", (1, at(3, 0.9))),
    )
    assert_same_rows(
        actual, [("labevents", 1, 5, 2, 1, 12.0), ("icustays", 1, 1, 0, 1, 0.00025)]
    )


def test_icu_los_mismatches(result):
    actual = result(
        icustays=make_rows(
            "stay_id intime outtime los",
            (1, at(), None, None),
            (2, at(1), at(), None),
            (3, at(), at(), NAN),
            (4, at(), at(), 0.01),
            (None, at(), at(2), 48.0),
            (None, at(), at(2), 48.0),
            (5, at(), at(1), 0.98),
        )
    )
    assert_same_rows(
        actual.drop("hadm_id"),
        [
            (1, None, None, "missing_time"),
            (2, None, -1.0, "negative_interval"),
            (3, None, 0.0, "missing_los"),
            (None, 48.0, 2.0, "los_differs"),
            (None, 48.0, 2.0, "los_differs"),
            (5, 0.98, 1.0, "los_differs"),
        ],
    )


def test_reconcile_summary_with_view(result):
    actual = result(
        admissions=make_rows(
            "hadm_id admittime dischtime",
            (1, text(), text(0.125)),
            (2, text(), text(7, -60)),
            (3, None, None),
            (3, None, None),
            (4, None, None),
        ),
        labevents=make_rows(
            "hadm_id itemid valuenum", (1, 7, 1.0), (3, 7, 1.0), (4, 7, 1.0)
        ),
        diagnoses_icd=make_rows("hadm_id icd_code", (1, None)),
        icustays=make_rows("hadm_id stay_id los", (4, 1, 1.234)),
    )
    assert_same_rows(
        actual,
        [
            (1, "los_days", 0.12, 0.13),
            (1, "diagnosis_count", 1.0, 0.0),
            (2, "long_los_flag", 1.0, 0.0),
            (2, "missing_lab_value_count", 0.0, 1.0),
            (3, "rows", 2.0, 8.0),
            (3, "lab_event_count", 1.0, 2.0),
        ],
    )


def test_category_spelling_variants(result):
    actual = result(
        admissions=make_rows(
            "insurance race",
            ("Plan", "b"),
            ("Plan", "B"),
            ("PLAN ", "plan"),
            ("Plans", None),
            (None, None),
        )
    )
    assert_same_rows(
        actual, [("insurance", "PLAN ", 1, "Plan", 2), ("race", "b", 1, "B", 1)]
    )


def test_small_public_groups(result):
    admissions = [(i, i, "eleven" if i < 11 else "ten") for i in range(21)]
    actual = result(
        admissions=make_rows(
            "subject_id hadm_id admission_type", *admissions, (20, 21, "ten")
        ),
        icustays=make_rows("subject_id hadm_id", (0, 0), (0, 0), (1, 99)),
        labevents=make_rows("subject_id itemid", *[(3, 7)] * 30),
    )
    assert_same_rows(
        actual.drop("icd_code", "icd_version"),
        [
            ("admission_outcomes_summary", "ten", None, 10),
            ("icu_utilization_summary", "eleven", None, 1),
            ("icu_utilization_summary", None, None, 1),
            ("lab_summary", None, 7, 1),
        ],
    )


def test_stay_outcome_curves(result):
    actual = result(
        admissions=make_rows(
            "hadm_id admittime dischtime hospital_expire_flag",
            (1, text(), text(1, -1), 1),
            (2, text(8), None, 1),
            (3, text(), text(2), 0),
            (4, text(), text(2.5), 1),
            (5, text(), "unknown", 0),
            (6, text(3), text(2), 0),
            (None, text(9), None, 0),
        )
    )
    assert_same_rows(
        actual.drop("admission_type"),
        [
            (0, 4, 1, 0, 0, 0.75, 0.25, 0.0),
            (1, 3, 0, 0, 1, 0.75, 0.25, 0.0),
            (2, 2, 1, 1, 0, 0.0, 0.625, 0.375),
        ],
    )


def test_reconcile_icu_with_transfers(result):
    actual = result(
        icustays=make_rows(
            "hadm_id first_careunit intime outtime",
            (1, "A", at(0), at(2)),
            (1, None, at(1), at(3)),
            (2, "A", at(0), at(1)),
            (None, "B", None, None),
        ),
        transfers=make_rows(
            "hadm_id careunit intime outtime",
            (1, "B", at(2), at(3.5)),
            (1, "ward", at(0), at(2)),
            (1, "A", at(9), None),
            (2, "A", at(0), at(0.5)),
            (2, "B", at(0.5), at(1)),
            (3, "A", at(1), at(0)),
        ),
    )
    assert_same_rows(actual, [(1, 24.0, 48.0, 12.0)])


def test_implied_lab_ranges(result):
    readings = [
        (7, -0.0, None),
        (7, 0.0, None),
        (7, 1.0, "abnormal"),
        (7, 2.0, None),
        (7, 2.0, None),
        (7, NAN, None),
    ]
    readings += [
        (7, 3.0, "ABNORMAL"),
        (8, 1.0, None),
        (8, 2.0, "abnormal"),
        (8, 3.0, None),
        (9, 1.0, "abnormal"),
    ]
    rows = make_rows(
        "labevent_id itemid valuenum flag",
        *((i, *row) for i, row in enumerate(readings)),
    )
    assert_same_rows(
        result(labevents=rows * 2),
        [(7, 6, 0.0, 2.0, 1, 0, 500 / 6), (8, 3, 1.0, 1.0, 0, 1, 200 / 3)],
    )


def test_lab_turnaround_by_unit(result):
    actual = result(
        transfers=make_rows(
            "transfer_id hadm_id eventtype careunit intime outtime",
            (1, 1, "admit", "A", at(1), at(9)),
            (2, 1, "admit", "B", at(1), at(2)),
            (3, 1, "transfer", "C", at(3), None),
            (4, 1, "discharge", "C", at(5), None),
        ),
        labevents=make_rows(
            "labevent_id hadm_id charttime storetime",
            (1, 1, at(1), at(1)),
            (1, 1, at(1), at(1)),
            (2, 1, at(1.5), at(1.5, 36_000)),
            (3, 1, at(4), at(3)),
            (4, 1, at(0), None),
            (5, 1, at(2), at(3)),
            (6, 1, at(5), None),
            (7, None, at(1), None),
        ),
    )
    assert_same_rows(
        actual.drop("itemid"),
        [
            ("B", 2, 0, 0, 5.0, 9.0),
            ("C", 1, 0, 1, None, None),
            (None, 4, 3, 0, 24.0, 24.0),
        ],
    )
