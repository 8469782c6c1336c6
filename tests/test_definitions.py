"""Compare every query that has a reference SQL definition against it, on typical, edge-case and empty tables."""

import inspect
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from wardlight.definitions import definition
from wardlight.results import available_results

QUERIES = {
    name: query
    for name, query in available_results().items()
    if (Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql").exists()
}

ORDERED_WITHIN_KEYS = (
    "care_episodes",
    "care_unit_flows",
    "icu_peak_occupancy",
    "icu_returns",
    "lab_delta_checks",
    "lab_value_drift",
    "lab_value_outliers",
    "last_labs_before_icu",
    "link_labs_to_admissions",
    "overlapping_admissions",
    "readmissions_30_day",
)


@pytest.mark.parametrize("name", ["first_day_labs", "lab_delta_checks"])
def test_plan_for_heavily_duplicated_input_preserves_results(
    spark, monkeypatch, awkward, name
):
    monkeypatch.setattr(
        f"{QUERIES[name].__module__}.has_flood_of_copies", lambda *_: True
    )
    assert_matches_sql(QUERIES[name](spark, awkward), definition(name), awkward)


@pytest.mark.parametrize("name", ORDERED_WITHIN_KEYS)
def test_splitting_hot_keys_preserves_results(spark, sliced, awkward, name):
    assert_matches_sql(QUERIES[name](spark, awkward), definition(name), awkward)
