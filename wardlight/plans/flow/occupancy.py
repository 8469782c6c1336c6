"""Bed occupancy over time, computed as a running sum over two events per stay, regardless of stay length.

Window partitions hold one row per calendar day, so their size is bounded by the date range, not the number of stays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.nulls import sum_or_zero
from wardlight.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    seconds_until_midnight,
)
from wardlight.operators.summaries import explode_records
from wardlight.operators.timeline import with_preceding_aggregates, total
from wardlight.plans.entities import deduplicate_icu_stays, hospital_stays
from wardlight.sources.parquet import read_table


def count_daily_census(admissions: DataFrame) -> DataFrame:
    """Compute admissions, discharges, end-of-day census and bed days for every day in the data's date range."""
    daily_totals = (
        _to_occupancy_events(hospital_stays(admissions), [], "start", "end")
        .groupBy("day")
        .agg(*_daily_aggregates())
    )
    return _fill_date_gaps(daily_totals, []).select(
        "day",
        F.col("arrivals").alias("admissions"),
        (F.col("arrivals") - F.col("change")).alias("discharges"),
        (F.col("opening") + F.col("change")).alias("midnight_census"),
        (F.col("bed_seconds") / SECONDS_PER_DAY).alias("bed_days"),
    )


def measure_icu_occupancy(icustays: DataFrame) -> DataFrame:
    """Compute the stay count, peak occupancy and bed hours per unit and day, omitting unoccupied days."""

    def to_unit_events(stays: DataFrame) -> DataFrame:
        return _to_occupancy_events(
            stays.withColumnRenamed("first_careunit", "careunit"),
            ["careunit"],
            "intime",
            "outtime",
        )

    # Sum events with the same timestamp so a simultaneous departure and arrival do not count as an overlap.
    net_events = (
        to_unit_events(
            deduplicate_icu_stays(icustays).filter(F.col("intime") < F.col("outtime"))
        )
        .groupBy("careunit", "day", "at")
        .agg(F.sum("arrivals").alias("arrivals"), F.sum("change").alias("change"))
    )
    net_events = with_preceding_aggregates(
        net_events,
        ["careunit", "day"],
        ["at"],
        to_unit_events(icustays),
        risen=total(F.col("change")),
    )
    at_midnight = F.col("at") == F.col("day").cast("timestamp_ntz")
    delta_before = F.when(~at_midnight, F.col("risen"))
    delta_after = F.col("risen") + F.col("change")
    daily_totals = net_events.groupBy("careunit", "day").agg(
        *_daily_aggregates(),
        F.max(F.greatest(delta_before, delta_after)).alias("peak_rise"),
        sum_or_zero(F.when(at_midnight, F.col("arrivals") - F.col("change"))).alias(
            "left_at_midnight"
        ),
    )
    return (
        _fill_date_gaps(daily_totals, ["careunit"], skip_empty=True)
        .filter(F.col("bed_seconds") > 0)
        .select(
            "careunit",
            "day",
            (F.col("opening") - F.col("left_at_midnight") + F.col("arrivals")).alias(
                "stays"
            ),
            (F.col("opening") + F.col("peak_rise")).alias("peak_occupancy"),
            (F.col("bed_seconds") / SECONDS_PER_HOUR).alias("bed_hours"),
        )
    )


def daily_hospital_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital-wide daily admissions, discharges, midnight census and bed days."""
    return count_daily_census(read_table(spark, data_dir, "admissions"))


def icu_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peak occupancy and bed hours for each ICU."""
    return measure_icu_occupancy(read_table(spark, data_dir, "icustays"))


def _to_occupancy_events(
    stays: DataFrame, keys: Sequence[str], start_column: str, end_column: str
) -> DataFrame:
    arrival = {"at": F.col(start_column), "arrivals": 1, "change": 1}
    departure = {"at": F.col(end_column), "arrivals": 0, "change": -1}
    return stays.select(*keys, explode_records([arrival, departure])).withColumn(
        "day", day_of("at")
    )


def _daily_aggregates() -> list[Column]:
    """Return aggregates for daily arrivals, net occupancy change and bed seconds relative to opening occupancy."""
    return [
        F.sum("arrivals").alias("arrivals"),
        F.sum("change").alias("change"),
        F.sum(F.col("change") * seconds_until_midnight("at")).alias("added_seconds"),
    ]


def _fill_date_gaps(
    daily_totals: DataFrame, keys: Sequence[str], skip_empty: bool = False
) -> DataFrame:
    """Add rows for days without events, and compute each day's `opening` occupancy and `bed_seconds`."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    closing_occupancy = F.sum("change").over(day_window)
    gap_end = F.date_sub(F.lead("day").over(day_window), 1)
    fill_until = F.when(closing_occupancy > 0, gap_end) if skip_empty else gap_end
    date_ranges = daily_totals.withColumns(
        {"closing": closing_occupancy, "until": F.coalesce(fill_until, "day")}
    )
    has_events = F.col("quiet_for") == 0
    measures = [name for name in daily_totals.columns if name not in (*keys, "day")]
    return (
        date_ranges.select(
            "*",
            F.explode(F.sequence(F.lit(0), F.datediff("until", "day"))).alias(
                "quiet_for"
            ),
        )
        .withColumns(
            {name: F.when(has_events, F.col(name)).otherwise(0) for name in measures}
        )
        .withColumns(
            {
                "day": F.date_add("day", "quiet_for"),
                "opening": F.col("closing") - F.col("change"),
            }
        )
        .withColumn(
            "bed_seconds",
            (F.col("opening") * SECONDS_PER_DAY + F.col("added_seconds")).cast(
                "double"
            ),
        )
    )
