"""Split admissions into valid rows for reporting and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize
from wardlight.plans.quality.checks import CHECKS, RowCheck
from wardlight.sources.folders import escape_glob, create_output_folder
from wardlight.sources.parquet import read_tables


def with_quarantine_reasons(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Add a comma-separated `reasons` column of failed checks. Every input row is returned once, otherwise unchanged."""
    duplicate_ids = (
        admissions.groupBy("hadm_id")
        .agg((F.count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    patient_ids = patients.select("subject_id", F.lit(True).alias("known")).distinct()
    row_checks = (
        check
        for check in CHECKS.values()
        if isinstance(check, RowCheck) and check.table == "admissions"
    )
    failure_conditions = {
        "duplicate_hadm_id": F.col("repeated"),
        **{check.name: check.fails() for check in row_checks},
        "orphan_admission_subject_id": F.col("known").isNull(),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )
    joined = skew_safe_join(
        skew_safe_join(admissions, duplicate_ids, ["hadm_id"]),
        patient_ids,
        ["subject_id"],
    )
    return joined.select(*admissions.columns, reasons.alias("reasons"))


def split_admissions(
    admissions: DataFrame, patients: DataFrame, clean_dir: str, private_dir: str
) -> DataFrame:
    """Replace `accepted_admissions` in `clean_dir` and `held_admissions` in `private_dir`; return the held rows."""
    spark = admissions.sparkSession
    classified = materialize(with_quarantine_reasons(admissions, patients))
    quarantine_path = f"{private_dir}/held_admissions"
    outputs = {
        f"{clean_dir}/accepted_admissions": classified.filter("reasons = ''").drop(
            "reasons"
        ),
        quarantine_path: classified.filter("reasons <> ''"),
    }
    run_concurrently(
        spark, lambda path: outputs[path].write.mode("overwrite").parquet(path), outputs
    )
    return spark.read.schema(classified.schema).parquet(escape_glob(quarantine_path))


def quarantine_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split a data folder's admissions, and return the ids, raw timestamps and reasons of the quarantined rows."""
    output_dir = output_dir or create_output_folder(spark, "quarantine")
    tables = read_tables(spark, data_dir)
    quarantined = split_admissions(
        tables["admissions"],
        tables["patients"],
        f"{output_dir}/clean",
        f"{output_dir}/private",
    )
    return quarantined.select(
        "subject_id", "hadm_id", "admittime", "dischtime", "reasons"
    )
