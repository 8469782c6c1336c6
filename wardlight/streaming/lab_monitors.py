"""Streaming lab event monitors. State grows with the number of lab items and days, not with event volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.functions.times import day_of, hours, hours_between
from wardlight.plans.entities import numeric_results
from wardlight.plans.reports.coded_events import (
    charttime_range_aggregates,
    lab_count_aggregates,
    with_lab_rates,
)
from wardlight.sources.parquet import stream_table
from wardlight.streaming.job import StreamJob

LATE_AFTER_HOURS = 24
GAP_DAYS = 3


class _AggregateMonitor(StreamJob):
    """Base class for complete-mode aggregations that overwrite their output table on every micro-batch."""

    output_mode = "complete"
    name: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._table = self.table(self.name, self.schema)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        self._table.replace(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._table.read()


class LabItemTotals(_AggregateMonitor):
    """Maintains running totals per lab item. Redelivered events are not deduplicated, matching the batch report."""

    name = "lab_item_totals"
    schema = """
        itemid bigint, lab_event_count bigint, abnormal_count bigint, missing_numeric_value_count bigint,
        first_charttime timestamp_ntz, last_charttime timestamp_ntz, abnormal_rate_pct double,
        missing_numeric_value_rate_pct double"""

    def changes(self, labevents: DataFrame) -> DataFrame:
        totals = labevents.groupBy("itemid").agg(
            F.count("*").alias("lab_event_count"),
            *lab_count_aggregates(),
            *charttime_range_aggregates(),
        )
        return with_lab_rates(totals)


class DailyLabQuality(_AggregateMonitor):
    """Aggregates quality metrics by specimen date. Late events update the row for their specimen date."""

    name = "daily_lab_quality"
    schema = """
        day date, lab_events bigint, abnormal_count bigint, missing_numeric_value_count bigint,
        unlinked_count bigint, late_count bigint"""

    def changes(self, labevents: DataFrame) -> DataFrame:
        return (
            labevents.filter(all_not_null("charttime"))
            .groupBy(day_of("charttime").alias("day"))
            .agg(
                F.count("*").alias("lab_events"),
                *lab_count_aggregates(),
                F.count_if(F.col("hadm_id").isNull()).alias("unlinked_count"),
                F.count_if(
                    F.col("storetime") > F.col("charttime") + hours(LATE_AFTER_HOURS)
                ).alias("late_count"),
            )
        )


class LabFeedGaps(_AggregateMonitor):
    """Detects gaps of more than three days between numeric results for a lab item.

    Such a gap cannot fit inside a three-day bucket, so the state only needs each bucket's first and
    last timestamp.
    """

    name = "lab_feed_gaps"
    schema = "itemid bigint, gap_start timestamp_ntz, gap_end timestamp_ntz, gap_hours double"

    def changes(self, labevents: DataFrame) -> DataFrame:
        bucket = F.floor(F.unix_date(day_of("charttime")) / GAP_DAYS).alias("cell")
        return (
            numeric_results(labevents)
            .filter(all_not_null("charttime"))
            .groupBy("itemid", bucket)
            .agg(*charttime_range_aggregates())
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        prev_charttime = F.lag("last_charttime").over(
            Window.partitionBy("itemid").orderBy("cell")
        )
        intervals = batch_df.select(
            "itemid",
            prev_charttime.alias("gap_start"),
            F.col("first_charttime").alias("gap_end"),
        )
        gaps = intervals.filter(
            F.col("gap_end") > F.col("gap_start") + hours(24 * GAP_DAYS)
        )
        super().store(
            batch_id,
            gaps.withColumn("gap_hours", hours_between("gap_start", "gap_end")),
        )


def stream_lab_item_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the lab page's per-item totals from the lab event stream."""
    return LabItemTotals(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "labevents")
    )


def stream_daily_lab_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the counts of total, abnormal, missing-value, unlinked and late lab events by specimen date."""
    return DailyLabQuality(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "labevents")
    )


def stream_lab_feed_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect periods with no numeric results for a lab item, such as during an analyser or interface outage."""
    return LabFeedGaps(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "labevents")
    )
