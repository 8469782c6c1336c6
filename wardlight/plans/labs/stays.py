"""Temporal joins between lab results and hospital or ICU stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import abnormal
from wardlight.functions.nulls import is_finite, all_not_null
from wardlight.functions.times import day_of, hours, hours_between
from wardlight.operators.ids import has_flood_of_copies
from wardlight.operators.intervals import match_points_to_intervals
from wardlight.operators.joins import skew_safe_join, semi_join, union_by_name
from wardlight.operators.lineage import materialize
from wardlight.operators.timeline import running_max, with_preceding_aggregates
from wardlight.plans.entities import (
    select_admission_starts,
    distinct_admissions,
    deduplicate_icu_stays,
    deduplicate_lab_results,
    hospital_stays,
    identified,
    numeric_results,
)
from wardlight.sources.parquet import read_tables


def link_results_to_admissions(
    labevents: DataFrame, admissions: DataFrame
) -> DataFrame:
    """For each result with no `hadm_id`, count the patient's stays that span it and link the latest to start."""
    unlinked_results = labevents.filter(F.col("hadm_id").isNull())
    specimen_key = ["subject_id", "charttime"]
    # Bitwise NOT reverses the ID order, so taking the maximum breaks ties by smallest ID.
    match_priority = F.struct("start", F.bitwise_not("hadm_id").alias("complement"))
    matches = match_points_to_intervals(
        unlinked_results.filter(all_not_null(*specimen_key)),
        hospital_stays(admissions),
        ["subject_id"],
        "charttime",
        match_priority,
        like=union_by_name(
            [
                labevents.select("subject_id", F.col("charttime").alias("at")),
                select_admission_starts(admissions, "at"),
            ]
        ),
    )
    return skew_safe_join(
        deduplicate_lab_results(unlinked_results, *specimen_key), matches, specimen_key
    ).select(
        "labevent_id",
        "subject_id",
        F.bitwise_not("best.complement").alias("linked_hadm_id"),
        F.coalesce("covering", F.lit(0)).alias("candidate_admissions"),
    )


def filter_early_results(
    labevents: DataFrame, admissions: DataFrame, first_hours: int = 24
) -> DataFrame:
    """Return lab rows charted before admission start plus `first_hours`, adding the admission's `start`."""
    cutoffs = distinct_admissions(admissions).select(
        "hadm_id", "start", (F.col("start") + hours(first_hours)).alias("cutoff")
    )
    timed_results = labevents.filter(all_not_null("hadm_id", "charttime"))
    return (
        skew_safe_join(timed_results, cutoffs, ["hadm_id"], "inner")
        .filter(F.col("charttime") < F.col("cutoff"))
        .drop("cutoff")
    )


def summarize_first_hours(
    labevents: DataFrame, admissions: DataFrame, first_hours: int = 24
) -> DataFrame:
    """Compute each test's result counts and min, max and earliest value in the first hours of each admission."""
    value = F.when(is_finite("valuenum"), F.col("valuenum")).alias("value")
    results = (
        identified(labevents)
        .filter(all_not_null("itemid"))
        .select(
            "labevent_id",
            "hadm_id",
            "itemid",
            "charttime",
            value,
            abnormal().alias("flagged"),
        )
    )
    # Deduplication is cheaper on the few rows left after the join. Do it first only if duplicates would overload it.
    results = (
        results.distinct() if has_flood_of_copies(labevents, "labevent_id") else results
    )
    value_by_time = F.when(
        all_not_null("value"), F.struct("charttime", "labevent_id", "value")
    )
    return (
        filter_early_results(results, admissions, first_hours)
        .filter("charttime >= start")
        .drop("start")
        .distinct()
        .groupBy("hadm_id", "itemid")
        .agg(
            F.count("*").alias("results"),
            F.count_if("flagged").alias("abnormal_results"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min(value_by_time)["value"].alias("earliest_value"),
        )
    )


def get_latest_results_before_icu(
    labevents: DataFrame, icustays: DataFrame, within_hours: int = 48
) -> DataFrame:
    """Return the patient's latest numeric result per ICU stay and test, in the `within_hours` up to ICU entry.

    This is an as-of join. Each stay gets probe rows for the tests its patient had on the lookback days,
    which are unioned with the results and sorted by time. This avoids joining a stay to all of its results.
    """
    lookback_start = F.col("intime") - hours(within_hours)
    days_back = F.explode(
        F.sequence(F.lit(0), F.datediff(day_of("intime"), day_of(lookback_start)))
    ).alias("days_back")
    stay_days = (
        deduplicate_icu_stays(icustays)
        .filter(all_not_null("subject_id", "intime"))
        .select("stay_id", "subject_id", F.col("intime").alias("at"), days_back)
        .withColumn("day", F.date_sub(day_of("at"), "days_back"))
    )
    results = (
        numeric_results(labevents)
        .filter(all_not_null("subject_id", "charttime"))
        .select(
            "subject_id",
            "itemid",
            "labevent_id",
            "valuenum",
            F.col("charttime").alias("at"),
        )
    )
    join_keys = ["subject_id", "day"]
    candidates = materialize(
        semi_join(results.withColumn("day", day_of("at")), stay_days, join_keys)
    )
    probes = skew_safe_join(
        stay_days,
        candidates.select(*join_keys, "itemid").distinct(),
        join_keys,
        "inner",
    )

    events = union_by_name([candidates, probes]).withColumn(
        "asks", all_not_null("stay_id")
    )
    result = F.struct("at", "labevent_id", "valuenum")
    asof_matches = with_preceding_aggregates(
        events,
        ["subject_id", "itemid"],
        ["at", "asks"],
        like=candidates,
        latest=running_max(F.when(~F.col("asks"), result)),
    )
    return (
        asof_matches.filter(
            F.col("asks") & (F.col("latest.at") >= F.col("at") - hours(within_hours))
        )
        .select(
            "stay_id",
            "itemid",
            "latest.labevent_id",
            F.col("latest.at").alias("charttime"),
            "latest.valuenum",
            hours_between("latest.at", "at").alias("hours_before"),
        )
        .distinct()
    )


def link_labs_to_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing admission IDs for lab results from the patient ID and specimen time."""
    tables = read_tables(spark, data_dir)
    return link_results_to_admissions(tables["labevents"], tables["admissions"])


def first_day_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each lab test over the first 24 hours of each admission, as a baseline for comparing severity."""
    tables = read_tables(spark, data_dir)
    return summarize_first_hours(tables["labevents"], tables["admissions"])


def last_labs_before_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's latest value for each lab test in the 48 hours before each ICU stay."""
    tables = read_tables(spark, data_dir)
    return get_latest_results_before_icu(tables["labevents"], tables["icustays"])
