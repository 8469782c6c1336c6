"""Select, validate and parse the files in each delivery. An invalid delivery does not affect the others."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.csv_text import (
    parse_header,
    first_line,
    split_raw_fields,
    split_records,
    parse_typed_value,
    unquote,
)
from wardlight.sources.parquet import read_table
from wardlight.sources.raw_folder import file_priority, table_name_from_path
from wardlight.sources.schemas import ADMISSIONS, HOSPITAL_TABLES, TableSpec


def select_delivery_files(files: DataFrame) -> DataFrame:
    """Count the candidate files and select the one to load for each delivery and required table."""
    return _summarize_candidate_files(
        files, F.col("file_id"), lambda file_id: file_id.isNotNull()
    ).select(
        "delivery_id",
        "table_name",
        "candidates",
        F.col("chosen.detail").alias("file_id"),
        "chosen.preference.path",
        F.col("all_pass").alias("delivery_complete"),
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Check that the selected file for each delivery and required table has all required columns.

    Headers are validated map-side to avoid shuffling file contents.
    """
    missing = F.col("chosen.detail")
    return _summarize_candidate_files(
        files, _missing_columns(), lambda missing_names: missing_names.eqNullSafe("")
    ).select(
        "delivery_id",
        "table_name",
        F.when(missing.isNull(), "missing_file")
        .when(missing != "", "missing_columns")
        .otherwise("ok")
        .alias("status"),
        F.when(missing != "", missing).alias("missing_columns"),
        F.col("all_pass").alias("delivery_accepted"),
    )


def read_delivered_table(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each delivery's selected file for one table into typed records, skipping files missing required columns."""
    candidates = files.withColumn("table_name", table_name_from_path("path")).filter(
        F.col("table_name") == spec.name
    )
    selected_files = candidates.groupBy("delivery_id").agg(
        F.min_by("file_id", file_priority("path")).alias("file_id")
    )
    raw_records = (
        candidates.join(selected_files.select("file_id"), "file_id", "left_semi")
        .filter(_missing_columns() == "")
        .select("delivery_id", "content", _parse_header().alias("names"))
        .select(
            "delivery_id",
            "content",
            F.array(
                *(
                    F.array_position("names", name).cast("int") - 1
                    for name in spec.columns
                )
            ).alias("places"),
        )
        .select(
            "delivery_id",
            "places",
            F.posexplode(split_records(F.col("content"))).alias(
                "record_number", "record"
            ),
        )
        .filter(F.col("record_number") > 0)
        # Splitting and casting fields dominates the cost, so repartition first to spread large files across tasks.
        .repartition("delivery_id", F.shiftright("record_number", 10))
    )
    untyped_records = raw_records.withColumn(
        "fields", split_raw_fields(F.col("record"))
    ).select(
        "delivery_id",
        F.col("record_number").cast("bigint"),
        *(
            unquote(F.get("fields", F.col("places")[index])).alias(name)
            for index, name in enumerate(spec.columns)
        ),
    )
    return untyped_records.withColumns(
        {
            name: parse_typed_value(name, data_type)
            for name, data_type in spec.columns.items()
        }
    )


def resolve_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the input file for each delivery and required table, and report missing tables."""
    return select_delivery_files(read_table(spark, data_dir, "raw_files"))


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each delivery, listing the required columns missing from its files."""
    return validate_headers(read_table(spark, data_dir, "raw_files"))


def read_admission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered admissions files into one typed table, regardless of their column layout."""
    return read_delivered_table(read_table(spark, data_dir, "raw_files"), ADMISSIONS)


def _summarize_candidate_files(
    files: DataFrame, detail: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per delivery and table with the `candidates` count and the `chosen` file's `detail`.

    `all_pass` is true when that detail satisfies `predicate` for every table in the delivery.
    """
    file_metadata = files.withColumn("table_name", table_name_from_path("path")).select(
        "delivery_id",
        "table_name",
        F.struct(
            file_priority("path").alias("preference"), detail.alias("detail")
        ).alias("file"),
    )
    agg_exprs = (
        f"struct('{spec.name}' AS table_name, count_if(table_name = '{spec.name}') AS candidates, "
        f"min(file) FILTER (WHERE table_name = '{spec.name}') AS chosen)"
        for spec in HOSPITAL_TABLES
    )
    deliveries = file_metadata.groupBy("delivery_id").agg(
        F.array(*map(F.expr, agg_exprs)).alias("choices")
    )
    all_pass = F.forall("choices", lambda choice: predicate(choice["chosen"]["detail"]))
    return deliveries.withColumn("all_pass", all_pass).select(
        "delivery_id", "all_pass", F.inline("choices")
    )


def _parse_header() -> Column:
    return parse_header(first_line(F.col("content")))


def _missing_columns() -> Column:
    """Return the table's required columns that are missing from the file header, as a comma-separated string."""
    required_by_table = F.create_map(
        *(
            F.lit(part)
            for spec in HOSPITAL_TABLES
            for part in (spec.name, ",".join(spec.required))
        )
    )
    return F.array_join(
        F.array_except(
            F.split(required_by_table[F.col("table_name")], ","), _parse_header()
        ),
        ",",
    )
