"""Multi-week forecast of daily admissions, backtested on the most recent weeks of data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.functions.times import day_of
from wardlight.plans.entities import distinct_admissions
from wardlight.sources.parquet import read_table

LEVEL_HALF_LIFE_WEEKS = 2
PROFILE_HALF_LIFE_WEEKS = 26


def backtest_admissions(admissions: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return actual and forecast admissions for the last `horizon_days`, forecasting from earlier days only.

    The forecast is a level times a weekday factor, both exponentially smoothed. The level has a short
    half-life to track seasonality, and the weekday factors have a long one to average out noise. Admissions
    are first aggregated to one row per day, so window sizes are bounded by the number of days.
    """
    daily_counts = (
        distinct_admissions(admissions)
        .filter(all_not_null("start"))
        .groupBy(day_of("start").alias("day"))
        .agg(F.count("*").alias("admitted"))
    )
    day_window = Window.orderBy("day")
    all_days = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_day = F.max("day").over(all_days)
    # Fill the date gap before each day with admissions. Before the first, pad only enough to cover the horizon.
    previous_day = F.coalesce(
        F.lag("day").over(day_window), F.date_sub(last_day, horizon_days)
    )
    gap_days = F.greatest(F.datediff("day", previous_day) - 1, F.lit(0))
    daily_series = (
        daily_counts.withColumns({"quiet_days": gap_days, "last_day": last_day})
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .withColumn("day", F.date_sub("day", "offset"))
        .withColumn(
            "actual_admissions",
            F.when(F.col("offset") == 0, F.col("admitted")).otherwise(0),
        )
    )
    age_days = F.datediff("last_day", "day") - horizon_days

    def smooth(half_life_weeks: int, window: WindowSpec) -> Column:
        # Weight all days in a week equally so the level is not biased towards the last weekday.
        weight = F.when(
            age_days >= 0, F.pow(0.5, F.floor(age_days / 7) / half_life_weeks)
        )
        return F.try_divide(
            F.sum(weight * F.col("actual_admissions")).over(window),
            F.sum(weight).over(window),
        )

    same_weekday = Window.partitionBy(F.weekday("day"))
    weekday_factor = F.try_divide(
        smooth(PROFILE_HALF_LIFE_WEEKS, same_weekday),
        smooth(PROFILE_HALF_LIFE_WEEKS, all_days),
    )
    forecast = F.coalesce(
        smooth(LEVEL_HALF_LIFE_WEEKS, all_days), F.lit(0.0)
    ) * F.coalesce(weekday_factor, F.lit(1.0))
    return (
        daily_series.withColumn("forecast_admissions", forecast)
        .filter(age_days < 0)
        .select("day", "actual_admissions", "forecast_admissions")
    )


def forecast_daily_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of daily admissions against the actuals for the last four weeks."""
    return backtest_admissions(read_table(spark, data_dir, "admissions"))
