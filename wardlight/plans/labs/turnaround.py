"""Lab turnaround times by care unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.functions.times import hours_between
from wardlight.operators.joins import union_by_name
from wardlight.operators.lineage import materialize
from wardlight.operators.quantiles import (
    VALUES,
    interpolated_quantile,
    with_cumulative_counts,
)
from wardlight.operators.timeline import running_max, with_preceding_aggregates
from wardlight.plans.entities import deduplicate_lab_results
from wardlight.sources.parquet import read_tables


def assign_care_units(events: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add the `careunit` that each event's admission was in at time `at`, or null if there is no match.

    This is an as-of join: transfers and events are unioned and sorted by time, and each event is matched to
    the latest transfer at or before it.
    """
    unit = F.when(~F.col("eventtype").eqNullSafe("discharge"), F.col("careunit")).alias(
        "unit"
    )
    deduplicated_transfers = (
        transfers.filter(all_not_null("hadm_id", "intime"))
        .groupBy("hadm_id", F.col("intime").alias("at"))
        .agg(F.max(F.struct("intime", "transfer_id", "outtime", unit)).alias("move"))
    )
    joinable_events = events.filter(all_not_null("hadm_id", "at"))
    timeline = union_by_name([joinable_events, deduplicated_transfers]).withColumn(
        "is_event", F.isnull("move")
    )
    asof_matches = with_preceding_aggregates(
        timeline,
        ["hadm_id"],
        ["at", "is_event"],
        like=joinable_events,
        latest=running_max(F.col("move")),
    )
    careunit = F.expr("if(latest.outtime <= at, NULL, latest.unit)").alias("careunit")
    return union_by_name(
        [
            asof_matches.filter("is_event").select(*events.columns, careunit),
            events.filter(~all_not_null("hadm_id", "at")),
        ]
    )


def measure_turnaround(labevents: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compute result counts and exact turnaround quantiles per care unit and test.

    Null and negative turnaround times are counted separately and excluded from the quantiles.
    """
    turnaround = hours_between("charttime", "storetime").alias("wait")
    results = deduplicate_lab_results(
        labevents, "hadm_id", "itemid", F.col("charttime").alias("at"), turnaround
    )
    count_conditions = {
        "results": "true",
        "untimed_results": "wait IS NULL",
        "reversed_results": "wait < 0",
    }
    histogram = materialize(
        assign_care_units(materialize(results.drop("labevent_id")), transfers)
        .groupBy(
            "careunit", "itemid", F.expr("if(wait >= 0, wait, NULL)").alias("hours")
        )
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in {**count_conditions, VALUES: "wait >= 0"}.items()
            )
        )
    )
    return (
        with_cumulative_counts(histogram, ["careunit", "itemid"], "hours")
        .groupBy("careunit", "itemid")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            interpolated_quantile("hours", 0.5).alias("median_hours"),
            interpolated_quantile("hours", 0.9).alias("p90_hours"),
        )
    )


def lab_turnaround_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lab result to the patient's care unit at chart time and report turnaround per unit and test."""
    tables = read_tables(spark, data_dir)
    return measure_turnaround(tables["labevents"], tables["transfers"])
