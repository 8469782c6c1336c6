"""Daily cumulative incidence of stay outcomes with right censoring (Aalen-Johansen estimator, 1978)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.clinical import died
from wardlight.functions.nulls import all_not_null
from wardlight.functions.times import SECONDS_PER_DAY, seconds_between, valid_time
from wardlight.sources.parquet import read_table


def compute_outcome_curves(admissions: DataFrame) -> DataFrame:
    """Compute event counts and the shares still admitted, dead and discharged, per admission type and day of stay.

    Stays with no recorded `dischtime` are censored at the table's latest timestamp.
    The window functions run over daily counts, so partition size is bounded by the date range.
    """
    start = valid_time("admittime")
    end = valid_time("dischtime")
    censor_time = admissions.agg(F.max(F.greatest(start, end))).scalar()
    stays = (
        admissions.filter(all_not_null("hadm_id"))
        .groupBy("hadm_id")
        .agg(
            F.min("admission_type").alias("admission_type"),
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            F.max(died()).alias("died"),
            (F.count("dischtime") == 0).alias("open"),
        )
    )
    stay_day = (
        F.floor(seconds_between("start", "end") / SECONDS_PER_DAY)
        .cast("int")
        .alias("stay_day")
    )
    daily_counts = (
        stays.withColumn(
            "end", F.when(F.col("open"), censor_time).otherwise(F.col("end"))
        )
        .filter("start <= end")
        .groupBy("admission_type", stay_day)
        .agg(
            F.expr("count_if(died AND NOT open) AS deaths"),
            F.expr("count_if(NOT died AND NOT open) AS live_discharges"),
            F.count_if("open").alias("censored"),
        )
    )
    asc_window, desc_window = (
        Window.partitionBy("admission_type").orderBy(direction("stay_day"))
        for direction in (F.asc, F.desc)
    )

    def cumulative_incidence(event_column: str) -> Column:
        return F.sum(
            F.col(event_column) / F.col("at_risk") * F.col("share_before")
        ).over(asc_window)

    at_risk = (
        F.sum(F.expr("deaths + live_discharges + censored"))
        .over(desc_window)
        .alias("at_risk")
    )
    return (
        daily_counts.select(
            "admission_type",
            "stay_day",
            at_risk,
            "deaths",
            "live_discharges",
            "censored",
        )
        .withColumn(
            "still_in_share",
            F.product(F.expr("(at_risk - deaths - live_discharges) / at_risk")).over(
                asc_window
            ),
        )
        .withColumn(
            "share_before", F.lag("still_in_share", default=1.0).over(asc_window)
        )
        .withColumns(
            {
                "died_share": cumulative_incidence("deaths"),
                "discharged_share": cumulative_incidence("live_discharges"),
            }
        )
        .drop("share_before")
    )


def stay_outcome_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of death, live discharge or continued stay by each day of stay, per admission type."""
    return compute_outcome_curves(read_table(spark, data_dir, "admissions"))
