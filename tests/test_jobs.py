"""End-to-end tests for the publishing jobs, including reruns."""

import re
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.made_up import NAN, make_rows, write_tables
from tests.raw_files import normalize_csv_nulls, read_published, write_raw_folder
from wardlight.__main__ import main
from wardlight.definitions import definition
from wardlight.jobs.analytics_views import publish_analytics_views
from wardlight.jobs.dashboard import (
    OUTPUT_SCHEMAS,
    PAGE_CARDS,
    import_outputs,
    refresh_dashboard_datasets,
)
from wardlight.jobs.quarantine import quarantine_admissions
from wardlight.jobs.reporting import (
    ROW_LEVEL_OUTPUTS,
    RowLevelDataInPublicFolder,
    validate_public_folder,
    publish_data_folder,
    run_reporting,
)
from wardlight.sources.csv_files import read_output
from wardlight.sources.parquet import read_table


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory, awkward_rows):
    return write_raw_folder(tmp_path_factory.mktemp("raw"), awkward_rows)


@pytest.fixture(scope="module")
def read_dir(tmp_path_factory, awkward_rows):
    """Parquet tables containing the rows expected from reading `raw_dir`."""
    return write_tables(
        tmp_path_factory.mktemp("read"), **normalize_csv_nulls(awkward_rows)
    )


def truncate_to_seconds(name):
    """Return an output's reference SQL with timestamps truncated to seconds, matching the published precision."""
    timestamp_cols = re.findall(r"(\w+) timestamp_ntz", OUTPUT_SCHEMAS[name])
    replacements = ", ".join(
        f"date_trunc('second', {column}) AS {column}" for column in timestamp_cols
    )
    return (
        f"SELECT * REPLACE ({replacements}) FROM ({definition(name)})"
        if timestamp_cols
        else definition(name)
    )


def test_reporting_writes_all_outputs_after_interrupted_run(
    spark, tmp_path, raw_dir, read_dir
):
    public_dir = tmp_path / "public"
    private_dir = tmp_path / "private"
    (public_dir / "lab_summary" / "_temporary").mkdir(parents=True)
    (public_dir / "lab_summary" / "part-00099.csv").write_text(
        "left by a run that stopped\n"
    )
    (public_dir / "notes.txt").write_text("not the job's")

    manifest = run_reporting(spark, raw_dir, public_dir, private_dir).collect()

    outputs = import_outputs(spark, public_dir, private_dir)
    assert {path.name for path in private_dir.iterdir()} == set(ROW_LEVEL_OUTPUTS)
    assert {path.name for path in public_dir.iterdir()} == {
        *outputs,
        "notes.txt",
    } - set(ROW_LEVEL_OUTPUTS)
    assert [row.output_name for row in manifest] == list(outputs)
    for name, tier, row_count, header in manifest:
        assert_matches_sql(outputs[name], truncate_to_seconds(name), read_dir)
        columns, *records = read_published(tmp_path / tier / name)
        assert (len(records), ",".join(columns)) == (row_count, header)
    stays = read_published(private_dir / "icu_utilization")[1:]
    subject_ids = [float(record[0] or "inf") for record in stays]
    assert subject_ids == sorted(subject_ids)
    assert all(
        re.fullmatch(r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)?", record[3])
        for record in stays
    )


# Synthetic records with null, duplicate and orphan keys.
EDGE_CASE_KEY_TABLES = {
    "patients": make_rows("subject_id", (1,), (1,)),
    "admissions": make_rows(
        "subject_id hadm_id", (1, 10), (1, 10), (1, None), (None, 11)
    ),
    "diagnoses_icd": make_rows(
        "hadm_id icd_code", (10, "A"), (None, "A"), (None, None), (98, "B"), (98, "B")
    ),
    "labevents": make_rows(
        "hadm_id itemid valuenum",
        (10, 7, 1.0),
        (None, 7, None),
        (None, None, NAN),
        (99, 8, 2.0),
        (99, 8, 2.0),
    ),
    "d_labitems": make_rows("itemid", (7,), (7,)),
    "icustays": make_rows(
        "hadm_id stay_id los",
        (10, 1, 1.5),
        (10, 1, 1.5),
        (None, 2, NAN),
        (97, None, None),
    ),
}


@pytest.mark.parametrize(
    "tables",
    [EDGE_CASE_KEY_TABLES, EDGE_CASE_KEY_TABLES | {"admissions": []}, {}],
    ids=["odd", "orphans", "empty"],
)
def test_outputs_with_shared_aggregates_count_all_rows(spark, tmp_path, tables):
    data_dir = write_tables(tmp_path / "data", **tables)
    manifest = publish_data_folder(spark, data_dir, str(tmp_path)).collect()
    outputs = import_outputs(spark, tmp_path / "public", tmp_path / "private")
    for name, tier, row_count, _ in manifest:
        assert_matches_sql(outputs[name], truncate_to_seconds(name), data_dir)
        assert row_count == len(read_published(tmp_path / tier / name)) - 1


def test_cli_reports_success_and_failure(spark, tmp_path, capsys):
    folders = [str(tmp_path / name) for name in ("raw", "public", "private")]
    assert main(["report", *folders]) == 1
    assert "RawFolderNotFound" in capsys.readouterr().err and not list(
        tmp_path.iterdir()
    )
    write_raw_folder(tmp_path / "raw", {})
    assert main(["report", *folders]) == 0
    assert main(["dashboard", *folders[1:], str(tmp_path / "dashboard")]) == 0
    assert read_published(tmp_path / "dashboard" / "dash_quality_cards")[1] == [
        "14",
        "14",
        "0",
        "0",
    ]


def test_cli_lists_and_runs_queries(spark, tmp_path, awkward, capsys):
    assert main(["list"]) == 0
    assert "\ncare_episodes: Overlapping" in capsys.readouterr().out
    assert main(["run", "care_episodes", awkward, f"{tmp_path}/episodes"]) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/episodes"), definition("care_episodes"), awkward
    )


def test_reporting_fails_on_row_level_data_in_public_folder(spark, tmp_path, raw_dir):
    public_dir = tmp_path / "public"
    private_dir = tmp_path / "private"
    (public_dir / "icu_utilization").mkdir(parents=True)
    for name in (
        "admissions_summary.csv",
        "icu_utilization_summary.csv",
        "admissions_summary.txt",
    ):
        (public_dir / name).write_text("old")
    with pytest.raises(
        RowLevelDataInPublicFolder, match="admissions_summary.csv, .*icu_utilization$"
    ):
        run_reporting(spark, raw_dir, public_dir, private_dir)
    assert len(list(public_dir.iterdir())) == 4 and not private_dir.exists()

    private_dir.mkdir()
    validate_public_folder(
        spark,
        public_dir,
        private_dir,
        on_stale=lambda path: Path(path).rename(private_dir / Path(path).name),
    )
    assert {path.name for path in private_dir.iterdir()} == {
        "admissions_summary.csv",
        "icu_utilization",
    }


@pytest.mark.parametrize("private", ["public", "public/private", "other/../public/x"])
def test_rejects_private_folder_within_public_folder(spark, tmp_path, private):
    with pytest.raises(RowLevelDataInPublicFolder):
        validate_public_folder(spark, tmp_path / "public", tmp_path / private)


def test_republished_views_keep_names_and_read_latest_folder(
    spark, tmp_path, awkward_rows
):
    initial_databases = {db.name for db in spark.catalog.listDatabases()}
    for count in (3, 5):
        data_dir = write_tables(
            tmp_path / f"it's {count}", admissions=awkward_rows["admissions"][:count]
        )
        publish_analytics_views(spark, data_dir)
        assert (
            spark.sql("SELECT * FROM analytics.admission_mortality_flags").count()
            == count
        )
    assert {db.name for db in spark.catalog.listDatabases()} == initial_databases | {
        "analytics",
        "hosp",
        "icu",
    }


def test_dashboard_refresh_overwrites_all_datasets(spark, tmp_path, awkward, empty):
    assert len(refresh_dashboard_datasets(spark, empty, str(tmp_path)).collect()) == 24
    cards = refresh_dashboard_datasets(spark, awkward, str(tmp_path))

    dataset_paths = list((tmp_path / "dashboard").iterdir())
    assert len(dataset_paths) == 11
    with connect(awkward) as connection:
        for path in dataset_paths:
            expected = connection.sql(definition(path.name))
            assert not {"subject_id", "hadm_id", "stay_id"} & set(
                read_published(path)[0]
            )
            schema = ", ".join(
                f"{name} {dtype}"
                for name, dtype in zip(expected.columns, expected.types)
            )
            assert_same_rows(
                read_output(spark, str(path), schema.replace("VARCHAR", "string")),
                expected.fetchall(),
            )
        pages = {
            page: connection.sql(definition(name)) for page, name in PAGE_CARDS.items()
        }
        assert_same_rows(
            cards,
            [
                (page, card, float(value))
                for page, relation in pages.items()
                for card, value in zip(relation.columns, *relation.fetchall())
            ],
        )


def test_quarantine_splits_input_without_losing_or_duplicating_rows(
    spark, tmp_path, awkward, typical
):
    quarantine_admissions(spark, typical, str(tmp_path))
    quarantine_admissions(spark, awkward, str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/clean/accepted_admissions")
    quarantined = spark.read.parquet(f"{tmp_path}/private/held_admissions")
    assert_same_rows(
        accepted.unionByName(quarantined.drop("reasons")),
        read_table(spark, awkward, "admissions"),
    )
