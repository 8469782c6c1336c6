"""Test the physical plan properties that determine whether queries scale to large tables."""

import re
from collections import Counter
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql
from tests.failures import simulate_executor_loss
from tests.made_up import write_tables
from tests.test_definitions import QUERIES
from wardlight.definitions import definition
from wardlight.jobs import reporting
from wardlight.operators.joins import skew_safe_join
from wardlight.plans.labs.stays import link_labs_to_admissions
from wardlight.plans.quality.checks import data_quality_checks
from wardlight.plans.quality.single_checks import view_check_orphan_icu_hadm_id
from wardlight.plans.reports.activity import build_diagnosis_rollup, with_activity
from wardlight.plans.reports.admissions import admission_outcomes_summary
from wardlight.plans.views.frames import view_admissions_summary
from wardlight.sources.folders import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from wardlight.sources.parquet import read_table
from wardlight.streaming.lab_ingest import LabIngest

PLANS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("wardlight.plans")
]


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, awkward, configure, plan_of, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(QUERIES[name](spark, awkward))
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoop|BroadcastExchange", plan
    )
    assert name == "column_profile" or "comments" not in plan


def test_outcomes_summary_prunes_lab_columns_and_pushes_down_null_filter(
    spark, typical, plan_of
):
    (scan,) = (
        line
        for line in plan_of(admission_outcomes_summary(spark, typical)).splitlines()
        if "labevents" in line
    )
    assert "PushedFilters: [IsNotNull(hadm_id)]" in scan
    assert "ReadSchema: struct<hadm_id:bigint>" in scan


def test_single_view_check_scans_only_required_tables(spark, typical, plan_of):
    assert set(
        re.findall(
            r"(\w+)\.parquet", plan_of(view_check_orphan_icu_hadm_id(spark, typical))
        )
    ) == {
        "admissions",
        "icustays",
    }


def test_missing_value_and_lab_item_checks_share_one_scan(spark, typical, plan_of):
    scans = [
        line
        for line in plan_of(data_quality_checks(spark, typical)).splitlines()
        if "labevents.parquet" in line
    ]
    read_schemas = sorted(
        re.search("ReadSchema: struct<(.*)>", scan)[1] for scan in scans
    )
    assert read_schemas == ["hadm_id:bigint", "itemid:bigint,valuenum:double"]


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_null_join_key_filter_is_pushed_down(spark, typical, plan_of, how):
    lab_events, admissions = (
        read_table(spark, typical, name).select("hadm_id")
        for name in ("labevents", "admissions")
    )
    assert (
        plan_of(skew_safe_join(lab_events, admissions, ["hadm_id"], how)).count(
            "PushedFilters: [IsNotNull(hadm_id)]"
        )
        == 2
    )


def test_summary_view_scans_admissions_twice_and_other_tables_once(
    spark, typical, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(view_admissions_summary(spark, typical))
    scan_counts = Counter(re.findall(r"(\w+)\.parquet", plan))
    assert scan_counts == {
        "admissions": 2,
        "patients": 1,
        "icustays": 1,
        "diagnoses_icd": 1,
        "labevents": 1,
    }
    assert plan.count("Exchange") <= 13


def test_lab_linking_reuses_materialized_interval_sweep(
    spark, sliced, typical, plan_of
):
    scan_counts = Counter(
        re.findall(r"(\w+)\.parquet", plan_of(link_labs_to_admissions(spark, typical)))
    )
    assert scan_counts == {"labevents": 1}


def test_published_outputs_share_table_scans(
    spark, tmp_path, awkward, monkeypatch, plan_of
):
    writers = {
        name: Mock(wraps=getattr(reporting, name))
        for name in ("materialize", "write_output")
    }
    for name, writer in writers.items():
        monkeypatch.setattr(reporting, name, writer)
    reporting.publish_data_folder(spark, awkward, str(tmp_path))
    plans = "".join(
        plan_of(call.args[0])
        for writer in writers.values()
        for call in writer.call_args_list
    )
    scan_counts = Counter(re.findall(r"(\w+)\.parquet", plans))
    assert [
        scan_counts[name] for name in ("labevents", "diagnoses_icd", "icustays")
    ] == [4, 4, 4]


def test_published_row_counts_use_single_aggregation(spark, tmp_path, monkeypatch):
    row_counts = {"first": 3, "empty": 0, "last": 1}
    outputs = {name: partial(spark.range, count) for name, count in row_counts.items()}
    monkeypatch.setattr(reporting, "_plan_outputs", lambda *args: outputs)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        manifest = reporting.publish_outputs(
            spark, {}, tmp_path / "public", tmp_path / "private"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert {row.output_name: row.row_count for row in manifest.collect()} == row_counts
    # Allow one write job per output, plus two jobs for the row count aggregation.
    assert (
        len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) <= len(row_counts) + 2
    )


def test_lab_batch_is_cached_once_and_checked_for_duplicate_ids_once(
    spark, tmp_path, typical, plan_of
):
    def get_cache_sizes():
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    lab_events, admissions, lab_items = (
        read_table(spark, typical, name)
        for name in ("labevents", "admissions", "d_labitems")
    )
    ingest = LabIngest(admissions, lab_items, str(tmp_path))
    initial_caches = get_cache_sizes()
    writes = []
    ingest.accepted.replace = lambda batch, rows, keep: writes.append(
        (plan_of(rows), get_cache_sizes())
    )
    ingest.store("0", lab_events)
    ((plan, caches),) = writes
    new_cache_sizes = {
        rdd_id: size for rdd_id, size in caches.items() if rdd_id not in initial_caches
    }
    assert len(set(re.findall(r"Generate posexplode\(counts#\d+", plan))) == 1
    assert sum(new_cache_sizes.values()) < 1.5 * max(new_cache_sizes.values())
    assert not new_cache_sizes.keys() & set(spark._jsc.getPersistentRDDs())


def test_duplicate_admission_fan_out_is_spread_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = write_tables(
        tmp_path, admissions=[{"subject_id": 1, "hadm_id": 1}] * 150
    )
    partition_counts = (
        view_admissions_summary(spark, data_dir)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 150**3 and max(sizes) < 150**3 / 4


def test_aqe_splits_skewed_partition_in_rollup_join(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    admissions = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS hadm_id", "md5(string(id))"
    )
    joined = with_activity(
        admissions, build_diagnosis_rollup(spark.range(90_000).toDF("hadm_id"))
    )
    assert len(joined.collect()) == 90_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize(
    "name", ["patient_identity_clusters", "frequent_diagnosis_sets", "care_unit_flows"]
)
def test_results_survive_executor_loss(spark, sliced, awkward, name):
    result = QUERIES[name](spark, awkward)
    simulate_executor_loss(spark)
    assert_matches_sql(result, definition(name), awkward)


def test_scratch_folder_is_under_configured_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(CHECKPOINT_SETTING, tmp_path)
    assert create_scratch_folder(spark).startswith(f"file:{tmp_path}/")


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
