"""Test the boundary conditions of each analysis on small synthetic datasets."""

from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.made_up import make_rows, write_tables
from wardlight.plans.flow.journeys import find_readmissions, merge_episodes
from wardlight.plans.flow.occupancy import count_daily_census, measure_icu_occupancy
from wardlight.plans.labs.stays import (
    get_latest_results_before_icu,
    link_results_to_admissions,
)
from wardlight.plans.labs.values import (
    count_outliers,
    find_delta_check_failures,
    detect_drift,
)
from wardlight.sources.parquet import read_tables


def at(hour: float) -> datetime:
    return datetime(2150, 1, 1) + timedelta(hours=hour)


def stays(*intervals: tuple[float, float]) -> list[dict]:
    """Build admissions for one patient from (start hour, end hour) pairs, with IDs starting at 1."""
    rows = (
        (1, hadm_id, str(at(start)), str(at(end)))
        for hadm_id, (start, end) in enumerate(intervals, 1)
    )
    return make_rows("subject_id hadm_id admittime dischtime", *rows)


def results(*readings: tuple[float, float]) -> list[dict]:
    """Build results for the same patient and one lab item from (hour, value) pairs, with IDs starting at 1."""
    rows = (
        (labevent_id, 1, 7, at(hour), value)
        for labevent_id, (hour, value) in enumerate(readings, 1)
    )
    return make_rows("labevent_id subject_id itemid charttime valuenum", *rows)


@pytest.fixture
def given(spark, tmp_path):
    def create_dataframes(**rows_by_table):
        tables = read_tables(spark, write_tables(tmp_path, **rows_by_table))
        return [tables[name] for name in rows_by_table]

    return create_dataframes


def test_zero_length_stay_is_not_its_own_readmission(given):
    readmissions = find_readmissions(
        *given(admissions=stays((0, 0), (0, 48), (24, 30), (96, 100))), within_days=2
    )
    assert_same_rows(
        readmissions.drop("subject_id"),
        [
            (1, 2, 0.0, True),
            (2, 4, 2.0, True),
            (3, 4, 2.75, False),
            (4, None, None, False),
        ],
    )


def test_episode_gap_uses_latest_discharge_when_stays_are_nested(given):
    episodes = merge_episodes(
        *given(admissions=stays((0, 240), (1, 2), (252, 264), (277, 289))),
        max_gap_hours=12
    )
    assert_same_rows(
        episodes,
        [(1, 1, 1, at(0), at(264), 3, 11.0), (1, 2, 4, at(277), at(289), 1, 0.5)],
    )


def test_census_includes_days_without_events(given):
    census = count_daily_census(*given(admissions=stays((12, 54), (96, 96))))
    assert_same_rows(
        census.selectExpr("day(day)", "* EXCEPT (day)"),
        [
            (1, 1, 0, 1, 0.5),
            (2, 0, 0, 1, 1.0),
            (3, 0, 1, 0, 0.25),
            (4, 0, 0, 0, 0.0),
            (5, 1, 1, 0, 0.0),
        ],
    )


def test_icu_occupancy_treats_outtime_as_exclusive(given):
    icu_stays = make_rows(
        "stay_id intime outtime", (1, at(6), at(30)), (2, at(30), at(48))
    )
    assert_same_rows(
        measure_icu_occupancy(*given(icustays=icu_stays)),
        [
            (None, date(2150, 1, 1), 1, 1, 18.0),
            (None, date(2150, 1, 2), 2, 1, 24.0),
        ],
    )


def test_lab_result_links_to_latest_admission_containing_its_charttime(given):
    labs = results((5, 1.0), (20, 1.0), (21, 1.0), (101, 1.0))
    linked_df = link_results_to_admissions(
        *given(labevents=labs, admissions=stays((0, 100), (10, 20), (10, 20)))
    )
    assert_same_rows(
        linked_df.drop("subject_id"), [(1, 1, 1), (2, 2, 3), (3, 1, 1), (4, None, 0)]
    )


def test_excludes_results_charted_after_icu_admission(given):
    icu_stays = make_rows(
        "subject_id stay_id intime", (1, 1, at(12)), (1, 2, at(25)), (1, 3, at(26))
    )
    latest_df = get_latest_results_before_icu(
        *given(labevents=results((0, 1.0), (13, 2.0)), icustays=icu_stays),
        within_hours=12
    )
    assert_same_rows(
        latest_df.select("stay_id", "valuenum", "hours_before"),
        [(1, 1.0, 12.0), (2, 2.0, 12.0)],
    )


def test_delta_check_deduplicates_and_requires_recent_positive_previous_value(given):
    labs = results((0, 1.0), (72, 2.0), (73, 0.0), (74, 9.0), (147, 1.0))
    assert_same_rows(
        find_delta_check_failures(*given(labevents=labs * 2)),
        [(2, 1, 7, 2.0, 1, 1.0, 72.0)],
    )


def test_drift_compares_consecutive_months_with_enough_results(given):
    labs = results(
        *[(0, 10.0)] * 2,
        *[(24 * 31, 15.5)] * 2,
        *[(24 * 95, 99.0)] * 2,
        (24 * 125, 1.0)
    )
    drift = detect_drift(*given(labevents=labs), min_results=2).selectExpr(
        "month(month)", "previous_median", "shifted"
    )
    assert_same_rows(
        drift, [(1, None, False), (2, 10.0, True), (4, None, False), (5, 99.0, False)]
    )


def test_null_labevent_ids_raise_instead_of_being_deduplicated(given):
    labs = [row | {"labevent_id": None} for row in results((0, 1.0), (1, 1.0))]
    with pytest.raises(Exception, match="needs labevent_id"):
        count_outliers(*given(labevents=labs)).collect()
