"""Reconciliation of ICU time between the `icustays` and `transfers` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null, sum_or_zero
from wardlight.functions.times import SECONDS_PER_HOUR, seconds_between
from wardlight.operators.joins import semi_join, union_by_name
from wardlight.operators.lineage import materialize
from wardlight.operators.summaries import explode_records
from wardlight.operators.timeline import (
    with_preceding_aggregates,
    adjacent_value,
    total,
)
from wardlight.sources.parquet import read_tables


def compare_icu_time(icustays: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the ICU hours covered by both tables and by only one, for each admission where they disagree.

    A single sweep-line pass counts each table's open intervals, so overlapping time is counted once
    and no pairwise interval join is needed.
    """

    def to_boundary_events(intervals: DataFrame, delta_col: str) -> DataFrame:
        valid_intervals = intervals.filter(
            all_not_null("hadm_id") & (F.col("outtime") > F.col("intime"))
        )
        return valid_intervals.select(
            "hadm_id",
            explode_records(
                [
                    {"at": F.col("intime"), delta_col: 1},
                    {"at": F.col("outtime"), delta_col: -1},
                ]
            ),
        )

    def sum_hours_where(condition: str) -> Column:
        seconds = sum_or_zero(F.when(F.expr(condition), seconds_between("since", "at")))
        return seconds.cast("double") / SECONDS_PER_HOUR

    icu_transfers = semi_join(
        transfers,
        icustays.select(F.col("first_careunit").alias("careunit")),
        ["careunit"],
    )
    deltas = materialize(
        union_by_name(
            [
                to_boundary_events(icustays, "stays"),
                to_boundary_events(icu_transfers, "moves"),
            ]
        )
        .groupBy("hadm_id", "at")
        .agg(sum_or_zero("stays").alias("stays"), sum_or_zero("moves").alias("moves"))
    )
    segments = with_preceding_aggregates(
        deltas,
        ["hadm_id"],
        ["at"],
        since=adjacent_value(F.col("at")),
        open_stays=total(F.col("stays")),
        open_moves=total(F.col("moves")),
    )
    return (
        segments.groupBy("hadm_id")
        .agg(
            sum_hours_where("open_stays > 0 AND open_moves > 0").alias("shared_hours"),
            sum_hours_where("open_stays > 0 AND open_moves = 0").alias(
                "stay_only_hours"
            ),
            sum_hours_where("open_stays = 0 AND open_moves > 0").alias(
                "transfer_only_hours"
            ),
        )
        .filter("stay_only_hours > 0 OR transfer_only_hours > 0")
    )


def reconcile_icu_with_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ICU time that is missing from the ICU reports or has no matching transfer."""
    tables = read_tables(spark, data_dir)
    return compare_icu_time(tables["icustays"], tables["transfers"])
