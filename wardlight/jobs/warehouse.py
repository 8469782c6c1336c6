"""Load the raw CSV tables once into typed catalog tables for the SQL views and downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.joins import union_by_name
from wardlight.sources.catalog import Namespaces, store_tables
from wardlight.sources.raw_folder import read_raw_folder
from wardlight.sources.schemas import HOSPITAL_TABLES


def load_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Overwrite the eight warehouse tables from the raw folder, and return their control totals. No rows are dropped."""
    store_tables(spark, read_raw_folder(spark, raw_dir), warehouse_dir, namespaces)
    return describe_warehouse(spark, namespaces)


def describe_warehouse(
    spark: SparkSession, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Return control totals for reconciliation with the source: row, null and character counts per stored column."""

    def compute_control_totals(name: str) -> DataFrame:
        table = spark.table(namespaces.qualify(name))
        column_stats_sql = ", ".join(
            f"struct('{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({column}) AS null_count, "
            + (
                f"coalesce(sum(length({column})), 0)"
                if dtype == "string"
                else "bigint(NULL)"
            )
            + " AS characters)"
            for column, dtype in table.dtypes
        )
        return table.selectExpr(f"array({column_stats_sql}) AS totals")

    return union_by_name(
        compute_control_totals(spec.name) for spec in HOSPITAL_TABLES
    ).selectExpr("inline(totals)")
