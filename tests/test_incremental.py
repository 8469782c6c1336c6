"""Test that incremental and streaming jobs match batch results regardless of batching, order, replays or failures."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count, product

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import make_rows, write_rows, write_tables
from wardlight.definitions import definition
from wardlight.jobs.admission_store import AdmissionStore, upsert_admissions
from wardlight.jobs.lab_rollups import LabRollups, merge_lab_rollups
from wardlight.session import ROCKSDB_STATE_STORE_SETTINGS
from wardlight.sources.batch_table import BatchTable, MergeOnReadTable
from wardlight.sources.folders import Folder
from wardlight.sources.parquet import read_parquet_stream, read_table
from wardlight.sources.schemas import ADMISSION_UPDATES, ADMISSIONS, LABS, InputError
from wardlight.streaming.admission_outcomes import AdmissionOutcomes
from wardlight.streaming.lab_ingest import LabIngest
from wardlight.streaming.lab_monitors import (
    DailyLabQuality,
    LabFeedGaps,
    LabItemTotals,
    stream_lab_item_totals,
)
from wardlight.streaming.orphan_monitor import FEED_COUNT_COLUMNS, OrphanMonitor
from wardlight.streaming.unit_census import UnitCensus


@contextmanager
def fail_at_commit(number: int) -> Iterator[None]:
    """Inject a failure at the given commit (1-based), after the batch's files are written but before it commits."""
    commit_counter = count(1)
    original_touch = Folder.touch

    def failing_touch(folder, name):
        if next(commit_counter) == number:
            raise RuntimeError("stopped for the test")
        original_touch(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "touch", failing_touch)
        yield


def split_into_batches(rows, num_batches):
    shuffled = random.Random(len(rows)).sample(rows, len(rows))
    return [shuffled[start::num_batches] for start in range(num_batches)]


def test_merge_on_read_table_compacts_and_skips_replayed_batches(spark, tmp_path):
    def open_table():
        return MergeOnReadTable(
            spark,
            tmp_path,
            "id bigint",
            lambda df: df.selectExpr("sum(id) AS id"),
            fan_in=3,
        )

    part_counts = []
    for batch_id in ["a", "b/1.x", "a", "c", "b/1.x", *"defghij"]:
        open_table().merge(batch_id, spark.range(3))
        part_counts.append(len(open_table().parts))
    assert open_table().read_merged().first().id == 30
    assert part_counts == [1, 2, 2, 1, 1, 2, 3, 2, 3, 4, 1, 2]


def test_batch_table_cleans_up_only_its_own_old_versions(spark, tmp_path):
    previous_table = BatchTable(spark, tmp_path, "id bigint")
    previous_table.replace("0", spark.range(1))
    table = BatchTable(spark, tmp_path, "id bigint")
    for batch_id in "123":
        snapshot_df = table.read()
        table.replace(batch_id, table.read().selectExpr("id + 1 AS id"))
    assert (snapshot_df.first().id, table.read().first().id) == (2, 3)
    assert (
        len(list(tmp_path.glob("part-*"))) == 3
        and (tmp_path / previous_table.parts[0].folder).exists()
    )
    assert len(list(tmp_path.glob("_commits/0*"))) == 3


def test_lab_rollups(spark, tmp_path, awkward, awkward_rows):
    def merge_batch(batch_id):
        # Each batch overwrites the previous input, so the job cannot reread earlier batches.
        batch_dir = write_tables(
            tmp_path / "incoming",
            labevents=split_into_batches(awkward_rows["labevents"], 3)[batch_id],
        )
        LabRollups(spark, tmp_path).merge(
            str(batch_id), read_table(spark, batch_dir, "labevents")
        )

    merge_batch(2)
    with fail_at_commit(1):
        merge_batch(0)
    for batch_id in (0, 2, 1):
        merge_batch(batch_id)
    assert_matches_sql(
        LabRollups(spark, tmp_path).read(), definition("merge_lab_rollups"), awkward
    )


def test_admission_store(spark, tmp_path, awkward, awkward_rows):
    batches = split_into_batches(awkward_rows["admission_updates"], 17)

    def merge_batch(batch_id, rows):
        store = AdmissionStore(spark, tmp_path)
        store.load(read_table(spark, awkward, "admissions"))
        store.merge(
            batch_id,
            read_table(
                spark,
                write_tables(tmp_path / "in", admission_updates=rows),
                "admission_updates",
            ),
        )

    with fail_at_commit(3):
        merge_batch("0", batches[0])
    for batch_id, rows in enumerate([*batches, batches[0]]):
        merge_batch(str(batch_id), rows)

    store = AdmissionStore(spark, tmp_path)
    assert_matches_sql(store.read(), definition("upsert_admissions"), awkward)
    reject_condition = (
        "hadm_id IS NULL OR coalesce(change_type, '') NOT IN ('upsert', 'delete')"
    )
    assert_matches_sql(
        store.rejects(),
        f"SELECT DISTINCT * FROM admission_updates WHERE {reject_condition}",
        awkward,
    )


def test_rerun_upserts_late_arriving_updates_for_merged_year(
    spark, tmp_path, awkward, awkward_rows
):
    initial_tables = awkward_rows | {
        "admission_updates": split_into_batches(awkward_rows["admission_updates"], 2)[0]
    }
    upsert_admissions(
        spark, write_tables(tmp_path / "earlier", **initial_tables), f"{tmp_path}/store"
    )
    rerun_df = upsert_admissions(spark, awkward, f"{tmp_path}/store")
    assert_matches_sql(rerun_df, definition("upsert_admissions"), awkward)


def test_lab_rollups_raise_when_merged_year_changes(
    spark, tmp_path, awkward, awkward_rows
):
    for _ in range(2):
        totals = merge_lab_rollups(spark, awkward, f"{tmp_path}/totals")
    assert_matches_sql(totals, definition("merge_lab_rollups"), awkward)
    with pytest.raises(InputError, match="have changed"):
        merge_lab_rollups(
            spark,
            write_tables(tmp_path, labevents=awkward_rows["labevents"][1:]),
            f"{tmp_path}/totals",
        )


def test_small_update_batch_scans_a_fraction_of_stored_admissions(
    spark, tmp_path, configure
):
    store = AdmissionStore(spark, tmp_path)
    store.load(
        spark.range(600_000)
        .selectExpr("id * 7919 % 600000 AS hadm_id")
        .to(StructType.fromDDL(ADMISSIONS.ddl))
    )
    configure("spark.sql.adaptive.enabled", False)
    updates = spark.range(5, 600_000, 500_000).selectExpr(
        "id AS update_id", "id AS hadm_id", "'delete' AS change_type"
    )
    history = store.history_of(updates.to(StructType.fromDDL(ADMISSION_UPDATES.ddl)))
    assert sorted(row.hadm_id for row in history.collect()) == [5, 500_005]
    scan = history._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2 < scan.metrics().apply("numOutputRows").value() < 60_000


def test_lab_ingest_compacts_small_batches_and_still_deduplicates(
    spark, tmp_path, empty
):
    ingest = LabIngest(
        read_table(spark, empty, "admissions"),
        read_table(spark, empty, "d_labitems"),
        str(tmp_path),
    )
    ingest.quarantine = BatchTable(
        spark, tmp_path / "held", f"{LABS.ddl}, outcome string", fan_in=3
    )
    feed_dir = write_tables(
        tmp_path / "feed", labevents=make_rows("labevent_id", *zip(range(4)))
    )
    for batch_id in (0, 1, 2, 0):
        ingest.store(
            str(batch_id),
            read_table(spark, feed_dir, "labevents").filter(
                f"labevent_id IN ({batch_id}, 3)"
            ),
        )
    assert len(ingest.quarantine.parts) == len(list(tmp_path.glob("held/part-*"))) == 2
    assert_same_rows(ingest.stored().select("labevent_id"), zip(range(4)))


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_lab_ingest_routes_rows_with_null_or_unmatched_keys_exactly_once(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("wardlight.operators.joins.MAX_BROADCAST_ROWS", broadcast_limit)
    # Synthetic rows covering every combination of null, matched and unmatched keys.
    key_combinations = product(
        [1, None], [datetime(2150, 1, 1), None], [7, 8, None], [10, 11, None]
    )
    labs = make_rows(
        "labevent_id subject_id charttime itemid hadm_id",
        *((i, *keys) for i, keys in enumerate(key_combinations)),
    )
    data_dir = write_tables(
        tmp_path / "data",
        labevents=labs + labs[::5],
        admissions=make_rows("hadm_id", (10,), (10,), (None,)),
        d_labitems=make_rows("itemid", (7,), (7,)),
    )
    labevents, admissions, lab_items = (
        read_table(spark, data_dir, name)
        for name in ("labevents", "admissions", "d_labitems")
    )
    ingest = LabIngest(admissions, lab_items, str(tmp_path / "job"))
    for batch_id, condition in enumerate(
        ["false", "labevent_id % 2 = 0", "true", "true"]
    ):
        ingest.store(str(batch_id), labevents.filter(condition))
    assert_matches_sql(ingest.result(), definition("stream_lab_ingest"), data_dir)
    assert_matches_sql(
        ingest.stored().drop("outcome"), "SELECT DISTINCT * FROM labevents", data_dir
    )


def test_state_store_defaults_to_rocksdb_when_unconfigured(spark, tmp_path, awkward):
    default_session = spark.newSession()
    for name in ROCKSDB_STATE_STORE_SETTINGS:
        default_session.conf.unset(name)
    stream_lab_item_totals(default_session, awkward, str(tmp_path))
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert not any(
        default_session.conf.get(name, None) for name in ROCKSDB_STATE_STORE_SETTINGS
    )


STREAMS = {
    "stream_lab_item_totals": (LabItemTotals, ["labevents"], 1),
    "stream_daily_lab_quality": (DailyLabQuality, ["labevents"], 1),
    "stream_lab_feed_gaps": (LabFeedGaps, ["labevents"], 1),
    "stream_orphan_monitor": (OrphanMonitor, list(FEED_COUNT_COLUMNS), 1),
    "stream_unit_census": (UnitCensus, ["transfers"], 2),
    "stream_lab_ingest": (LabIngest, ["labevents"], 2),
    "stream_admission_outcomes": (AdmissionOutcomes, ["admission_updates"], 2),
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_match_batch_results_across_restarts_and_failures(
    spark, tmp_path, awkward, awkward_rows, name
):
    job_class, feeds, failing_commit = STREAMS[name]
    received_rows = {feed: [] for feed in feeds}

    def write_input_batch(batch_id):
        for feed in feeds:
            rows = split_into_batches(awkward_rows[feed], 3)[batch_id]
            write_rows(tmp_path / feed / f"{batch_id}.parquet", feed, rows)
            received_rows[feed] += rows

    def create_job():
        admissions = read_table(spark, awkward, "admissions")
        job_dir = str(tmp_path / "job")
        if job_class is LabIngest:
            return LabIngest(
                admissions, read_table(spark, awkward, "d_labitems"), job_dir
            )
        job = job_class(spark, job_dir)
        if job_class is AdmissionOutcomes:
            job.load(admissions)
        return job

    def run_and_verify(job):
        result = job.catch_up(
            *(read_parquet_stream(spark, str(tmp_path / feed), feed) for feed in feeds)
        )
        assert_matches_sql(
            result,
            definition(name),
            write_tables(tmp_path / "so_far", **awkward_rows | received_rows),
        )

    write_input_batch(0)
    run_and_verify(create_job())

    write_input_batch(1)
    with fail_at_commit(failing_commit):
        run_and_verify(create_job())
    run_and_verify(create_job())

    # Fail after the batch is fully stored but before Spark commits it to the checkpoint, so it is replayed.
    write_input_batch(2)
    job = create_job()

    def store_then_fail(batch_id, batch_df, original_store=job.store):
        original_store(batch_id, batch_df)
        raise RuntimeError("stopped for the test")

    job.store = store_then_fail
    with pytest.raises(Exception, match="stopped for the test"):
        run_and_verify(job)
    run_and_verify(create_job())

    if job_class is LabIngest:
        assert_matches_sql(
            create_job().stored().drop("outcome"),
            "SELECT DISTINCT * FROM labevents",
            awkward,
        )


def test_running_stream_processes_new_files(spark, tmp_path, awkward, awkward_rows):
    feed_dir = tmp_path / "labevents.parquet"
    feed_dir.mkdir()
    job = LabItemTotals(spark, str(tmp_path / "job"))
    query = job.start(
        read_parquet_stream(spark, str(feed_dir), "labevents", max_bytes_per_batch=1)
    )
    try:
        for batch_id, rows in enumerate(
            split_into_batches(awkward_rows["labevents"], 3)
        ):
            write_rows(tmp_path / "incoming", "labevents", rows)
            (tmp_path / "incoming").rename(feed_dir / f"{batch_id}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), definition("stream_lab_item_totals"), awkward)
    assert_same_rows(stream_lab_item_totals(spark, str(tmp_path)), job.result())
