"""Sequence analyses of stays per patient and transfers per admission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.functions.times import days_between, hours, hours_between
from wardlight.operators.joins import merge_on_keys
from wardlight.operators.lineage import materialize
from wardlight.operators.quantiles import median, with_cumulative_counts, value_counts
from wardlight.operators.summaries import explode_records
from wardlight.operators.timeline import (
    running_max,
    running_min,
    with_following_aggregates,
    with_preceding_aggregates,
    adjacent_value,
    total,
)
from wardlight.plans.entities import (
    select_admission_starts,
    deduplicate_icu_stays,
    hospital_stays,
)
from wardlight.sources.parquet import read_table


def find_readmissions(admissions: DataFrame, within_days: float = 30) -> DataFrame:
    """For each live discharge, find the patient's first other stay starting at or after the discharge time.

    Start and end events are sorted by time, with ends first on ties, and each looks up the next start.
    The end of a zero-length stay may match its own start, so the lookup also runs for start events.
    """
    boundary_events = explode_records(
        [{"at": F.col("end"), "opens": False}, {"at": F.col("start"), "opens": True}]
    )
    events = with_following_aggregates(
        hospital_stays(admissions).select(
            "subject_id", "hadm_id", "end", "died", boundary_events
        ),
        ["subject_id"],
        ["at", "opens", "hadm_id"],
        like=select_admission_starts(admissions, "at").withColumn("opens", F.lit(True)),
        next=running_min(F.when(F.col("opens"), F.struct("at", "hadm_id"))),
    )
    is_subsequent_stay = (F.col("next.at") >= F.col("end")) & (
        F.col("next.hadm_id") != F.col("hadm_id")
    )
    return (
        events.filter(~F.col("died"))
        .groupBy("hadm_id", "subject_id", "end")
        .agg(F.min(F.when(is_subsequent_stay, F.col("next"))).alias("next"))
        .select(
            "hadm_id",
            "subject_id",
            F.col("next.hadm_id").alias("next_hadm_id"),
            days_between("end", "next.at").alias("gap_days"),
        )
        .withColumn("readmitted", (F.col("gap_days") <= within_days).eqNullSafe(True))
    )


def merge_episodes(admissions: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Sessionize each patient's stays into episodes.

    A new episode begins when a stay starts more than `max_gap_hours` after all earlier stays have ended.
    """
    window_args = (
        ["subject_id"],
        ["start", "hadm_id"],
        select_admission_starts(admissions, "start"),
    )
    stays = hospital_stays(admissions).select("subject_id", "hadm_id", "start", "end")
    stays = with_preceding_aggregates(
        stays, *window_args, latest_end=running_max(F.col("end"))
    )
    new_episode_flag = F.when(
        F.col("start") <= F.col("latest_end") + hours(max_gap_hours), 0
    ).otherwise(1)
    return (
        with_preceding_aggregates(stays, *window_args, opened=total(new_episode_flag))
        .groupBy(
            "subject_id",
            (F.col("opened") + new_episode_flag).cast("int").alias("episode_number"),
        )
        .agg(
            F.max(F.when(new_episode_flag == 1, F.col("hadm_id"))).alias(
                "first_hadm_id"
            ),
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.count("*").alias("admissions"),
        )
        .withColumn("episode_days", days_between("episode_start", "episode_end"))
    )


def sequence_icu_stays(
    icustays: DataFrame, early_return_hours: float = 48
) -> DataFrame:
    """Number each admission's ICU stays and compute the gap since the previous one. Overlaps are not early returns."""
    stays = with_preceding_aggregates(
        deduplicate_icu_stays(icustays).filter(all_not_null("hadm_id", "intime")),
        ["hadm_id"],
        ["intime", "stay_id"],
        like=icustays,
        earlier=total(F.lit(1)),
        previous=adjacent_value(F.struct("stay_id", "outtime")),
    )
    return stays.select(
        "stay_id",
        "hadm_id",
        (F.col("earlier") + 1).cast("int").alias("stay_number"),
        F.col("previous.stay_id").alias("previous_stay_id"),
        hours_between("previous.outtime", "intime").alias("gap_hours"),
    ).withColumn(
        "early_return",
        F.col("gap_hours").between(0, early_return_hours).eqNullSafe(True),
    )


def count_unit_transfers(transfers: DataFrame) -> DataFrame:
    """Count transfers, time gaps and overlaps per origin and destination, with the median time before transfer."""
    location = (
        F.when(F.col("eventtype") == "discharge", "discharge")
        .otherwise(F.col("careunit"))
        .alias("place")
    )
    visits = transfers.filter(all_not_null("hadm_id", "intime")).select(
        "hadm_id", "intime", "transfer_id", "outtime", location
    )
    visits_with_previous = with_preceding_aggregates(
        visits.distinct(),
        ["hadm_id"],
        ["intime", "transfer_id"],
        like=transfers,
        left=adjacent_value(F.struct("place", "intime", "outtime")),
    )
    transitions = materialize(
        visits_with_previous.filter(all_not_null("left")).select(
            F.col("left.place").alias("from_place"),
            F.col("place").alias("to_place"),
            "hadm_id",
            hours_between("left.intime", "intime").alias("hours"),
            (F.col("left.outtime") < F.col("intime")).alias("gap"),
            (F.col("left.outtime") > F.col("intime")).alias("overlap"),
        )
    )
    route_keys = ["from_place", "to_place"]
    counts = transitions.groupBy(*route_keys).agg(
        F.count("*").alias("moves"),
        F.count_distinct("hadm_id").alias("distinct_admissions"),
        F.count_if("gap").alias("gaps"),
        F.count_if("overlap").alias("overlapping_moves"),
    )
    ranked = with_cumulative_counts(
        value_counts(transitions, route_keys, "hours"),
        route_keys,
        "hours",
        like=transitions,
    )
    medians = ranked.groupBy(*route_keys).agg(median("hours").alias("median_hours"))
    return merge_on_keys([counts, medians], route_keys).select(
        *route_keys,
        "moves",
        "distinct_admissions",
        "median_hours",
        "gaps",
        "overlapping_moves"
    )


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next admission after each live discharge and flag 30-day readmissions."""
    return find_readmissions(read_table(spark, data_dir, "admissions"))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and back-to-back admissions into episodes so split stays do not understate length of stay."""
    return merge_episodes(read_table(spark, data_dir, "admissions"))


def icu_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each admission's ICU stays and flag ICU readmissions within 48 hours."""
    return sequence_icu_stays(read_table(spark, data_dir, "icustays"))


def care_unit_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfers between care units, including time before transfer and gaps and overlaps in the records."""
    return count_unit_transfers(read_table(spark, data_dir, "transfers"))
