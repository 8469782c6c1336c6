"""Clinical definitions shared by all reports: long stay, mortality, abnormal lab result and age band."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.nulls import nan_as_null

LONG_STAY_DAYS = 7


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def long_stay_flag(los_days: Column, threshold: float = LONG_STAY_DAYS) -> Column:
    return as_flag(los_days >= threshold)


def is_negative_stay() -> Column:
    """Return true where discharge is strictly before admission. Requires parsed timestamp columns."""
    return F.col("dischtime") < F.col("admittime")


def mortality_flag() -> Column:
    """Return the death flag, treating null as 0 (survived). Invalid values pass through so that sums expose them."""
    return F.coalesce("hospital_expire_flag", F.lit(0))


def died() -> Column:
    """Return true only where the death flag is exactly 1; never null."""
    return F.col("hospital_expire_flag").eqNullSafe(1)


def abnormal() -> Column:
    """Return true where a lab result's flag is 'abnormal' (case-insensitive, untrimmed); never null."""
    return F.lower("flag").eqNullSafe("abnormal")


def is_lab_value_missing() -> Column:
    """Return true where a lab result's numeric value is null or NaN."""
    return nan_as_null("valuenum").isNull()


def age_band(name: str = "anchor_age") -> Column:
    age = F.col(name)
    return (
        F.when(age < 45, "under_45")
        .when(age < 65, "45_64")
        .when(age < 80, "65_79")
        .when(age >= 80, "80_plus")
    )


def normalize_icd_code() -> Column:
    """Uppercase the ICD code and remove spaces and dots."""
    return F.translate(F.upper("icd_code"), " .", "")


def diagnosis_label() -> Column:
    """Concatenate the ICD version and code, e.g. '10:A100', since the same code can exist in two versions."""
    return F.concat(F.col("icd_version").cast("string"), F.lit(":"), "icd_code")
