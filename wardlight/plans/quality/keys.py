"""Key and referential integrity audits: duplicate keys, orphaned foreign keys and patient id mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import normalize_icd_code
from wardlight.functions.nulls import all_not_null
from wardlight.functions.rounding import percent
from wardlight.operators.components import connected_components
from wardlight.operators.ids import find_duplicate_ids
from wardlight.operators.joins import skew_safe_join, orphans, union_by_name
from wardlight.operators.lineage import materialize
from wardlight.plans.quality.checks import CHECKS, ForeignKey, count_rows_by_key
from wardlight.plans.reports.coded_events import DIAGNOSIS_KEY
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import TABLE_SPECS, Tables

INTENDED_KEYS = {
    "patients": "subject_id",
    "admissions": "hadm_id",
    "icustays": "stay_id",
    "transfers": "transfer_id",
    "labevents": "labevent_id",
    "d_labitems": "itemid",
}

CHILD_LINKS = {
    "diagnoses_icd": "with_diagnoses",
    "labevents": "with_labs",
    "transfers": "with_transfers",
    "icustays": "with_icu_stays",
}
"""Maps each child table of `admissions` to its column in the coverage report."""


def list_duplicate_keys(tables: Tables) -> DataFrame:
    """Return each table's duplicate key values with their total and distinct row counts."""

    def find_duplicates(table: str, key: str) -> DataFrame:
        df = tables[table]
        if key == TABLE_SPECS[table].message_id:
            # Rows with the same message id are exact duplicates, so skip reading the large feeds' wide columns.
            key_counts = find_duplicate_ids(df, key).withColumn("versions", F.lit(1))
        else:
            versions = df.groupBy(*df.columns).count()
            key_counts = versions.groupBy(key).agg(
                F.sum("count").alias("copies"), F.count("*").alias("versions")
            )
        return key_counts.filter("copies > 1").selectExpr(
            f"'{table}' AS table_name",
            f"{key} AS key_value",
            "copies",
            "copies - 1 AS surplus_rows",
            "versions",
        )

    return union_by_name(
        find_duplicates(table, key) for table, key in INTENDED_KEYS.items()
    )


def list_orphan_keys(tables: Tables) -> DataFrame:
    """Return the missing parent keys for each foreign key check, with orphan row and patient counts."""

    def find_orphans(check: ForeignKey) -> DataFrame:
        key = F.col(check.key).alias("missing_key")
        child_counts = (
            tables[check.table]
            .filter(check.tested())
            .groupBy(key, "subject_id")
            .agg(F.count("*").alias("rows"))
        )
        unmatched = orphans(
            child_counts,
            tables[check.parent].select(key),
            ["missing_key"],
            nulls_match=True,
        )
        return unmatched.withColumn("check_name", F.lit(check.name))

    return (
        union_by_name(
            find_orphans(check)
            for check in CHECKS.values()
            if isinstance(check, ForeignKey)
        )
        .groupBy("check_name", "missing_key")
        .agg(
            F.sum("rows").alias("orphan_rows"),
            F.count("subject_id").alias("distinct_patients"),
        )
    )


def list_unmapped_codes(diagnoses: DataFrame, icd_dictionary: DataFrame) -> DataFrame:
    """Return each ICD code and version in use that is missing from the dictionary, with the likely cause."""
    code_counts = diagnoses.groupBy(*DIAGNOSIS_KEY).agg(
        F.count("*").alias("diagnosis_rows"),
        F.count_distinct("hadm_id").alias("distinct_admissions"),
    )
    unmapped = orphans(code_counts, icd_dictionary, DIAGNOSIS_KEY).withColumn(
        "tidied", normalize_icd_code()
    )
    normalized_lookup = icd_dictionary.select(
        F.col("icd_code").alias("tidied"),
        "icd_version",
        F.lit("formatting").alias("if_tidied"),
    )
    any_version_lookup = icd_dictionary.select(
        "icd_code", F.lit("other_version").alias("if_any_version")
    )
    joined = skew_safe_join(
        unmapped, normalized_lookup.distinct(), ["tidied", "icd_version"]
    )
    joined = skew_safe_join(joined, any_version_lookup.distinct(), ["icd_code"])
    cause = F.coalesce(
        F.when(~all_not_null(*DIAGNOSIS_KEY), "missing"),
        "if_tidied",
        "if_any_version",
        F.lit("unlisted"),
    )
    return joined.select(
        *DIAGNOSIS_KEY, cause.alias("cause"), "diagnosis_rows", "distinct_admissions"
    )


def measure_linkage(tables: Tables) -> DataFrame:
    """Count the admissions linked to a patient and to each child table, by admission type."""
    known_patients = (
        tables["patients"].select("subject_id", F.lit(True).alias("known")).distinct()
    )
    admissions = (
        skew_safe_join(
            tables["admissions"].filter(all_not_null("hadm_id")),
            known_patients,
            ["subject_id"],
        )
        .groupBy("admission_type", "hadm_id")
        .agg(F.count("known").alias("with_patient"))
    )
    child_counts = count_rows_by_key(
        {link_col: tables[table] for table, link_col in CHILD_LINKS.items()}, "hadm_id"
    )
    link_cols = ["with_patient", *CHILD_LINKS.values()]
    is_linked_ignoring_icu = F.expr(
        "with_patient > 0 AND with_diagnoses > 0 AND with_labs > 0 AND with_transfers > 0"
    )
    return (
        skew_safe_join(admissions, child_counts, ["hadm_id"])
        .groupBy("admission_type")
        .agg(
            F.count("*").alias("admissions"),
            *(
                F.count_if(F.col(link_col) > 0).alias(link_col)
                for link_col in link_cols
            ),
            F.count_if(is_linked_ignoring_icu).alias("fully_linked"),
        )
        .withColumn("fully_linked_pct", percent("fully_linked", "admissions"))
    )


def list_subject_mismatches(tables: Tables) -> DataFrame:
    """Count child rows whose `subject_id` matches no patient on their admission, by table, admission and patient."""
    child_counts = (
        _collect_admission_patient_ids(tables, *CHILD_LINKS)
        .groupBy("table_name", "hadm_id", "subject_id")
        .agg(F.count("*").alias("mismatched_rows"))
    )
    admission_subjects = tables["admissions"].filter(
        all_not_null("hadm_id", "subject_id")
    )
    min_subject_ids = admission_subjects.groupBy("hadm_id").agg(
        F.min("subject_id").alias("admission_subject_id")
    )
    # Nearly all rows match the admission's lowest subject_id, leaving few to check against its other patients.
    candidates = skew_safe_join(
        child_counts, min_subject_ids, ["hadm_id"], "inner"
    ).filter("subject_id <> admission_subject_id")
    return orphans(
        candidates, admission_subjects, ["hadm_id", "subject_id"]
    ).selectExpr(
        "table_name",
        "hadm_id",
        "subject_id AS filed_subject_id",
        "admission_subject_id",
        "mismatched_rows",
    )


def cluster_patient_ids(tables: Tables) -> DataFrame:
    """Cluster patient ids that are connected by shared admissions, directly or transitively."""
    id_pairs = (
        _collect_admission_patient_ids(tables, "admissions", *CHILD_LINKS)
        .select("hadm_id", "subject_id")
        .distinct()
    )
    shared_admissions = (
        id_pairs.groupBy("hadm_id")
        .agg(F.min("subject_id").alias("lead_id"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    # Linking each patient id to the admission's lowest gives the same components as linking every pair.
    edges = materialize(
        skew_safe_join(id_pairs, shared_admissions, ["hadm_id"], "inner").select(
            "subject_id", "lead_id"
        )
    )
    clusters = connected_components(edges.toDF("first", "second")).toDF(
        "subject_id", "cluster_id", "cluster_size"
    )
    return clusters.join(
        edges.groupBy("subject_id").agg(F.count("*").alias("shared_admissions")),
        "subject_id",
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys behind the duplicate checks, distinguishing exact duplicates from conflicting versions."""
    return list_duplicate_keys(read_tables(spark, data_dir))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing parent keys for the six orphan checks."""
    return list_orphan_keys(read_tables(spark, data_dir))


def unmapped_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report diagnosis codes missing from the dictionary, a foreign key the standard checks do not cover."""
    tables = read_tables(spark, data_dir)
    return list_unmapped_codes(tables["diagnoses_icd"], tables["d_icd_diagnoses"])


def admission_linkage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many admissions of each type link to a patient, diagnoses, labs, transfers and ICU stays."""
    return measure_linkage(read_tables(spark, data_dir))


def subject_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows whose patient differs from their admission's. The reports silently include these rows."""
    return list_subject_mismatches(read_tables(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patient ids to review because they may be misassigned or refer to the same person."""
    return cluster_patient_ids(read_tables(spark, data_dir))


def _collect_admission_patient_ids(tables: Tables, *table_names: str) -> DataFrame:
    """Union the admission and patient ids of the given tables, dropping rows where either is null."""
    id_pairs = union_by_name(
        tables[table].select(F.lit(table).alias("table_name"), "hadm_id", "subject_id")
        for table in table_names
    )
    return id_pairs.filter(all_not_null("hadm_id", "subject_id"))
