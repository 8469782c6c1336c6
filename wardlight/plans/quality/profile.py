"""Column profiling: completeness and cardinality."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import nan_as_null, sum_or_zero
from wardlight.functions.rounding import percent
from wardlight.operators.ids import id_bit, id_block
from wardlight.operators.joins import union_by_name
from wardlight.sources.literals import create_small_dataframe
from wardlight.sources.parquet import read_table
from wardlight.sources.schemas import HOSPITAL_TABLES

_WIDENED_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, missing, blank and exact distinct counts for every column of the given tables.

    Columns of the same type, across all tables, are unpivoted to (column, value) rows and aggregated together.
    Each column is therefore scanned once, and equal values are pre-aggregated before the shuffle.
    """
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    stack_args_by_type = defaultdict(lambda: defaultdict(list))
    for column_index, (table, name, dtype) in enumerate(columns):
        dtype = _WIDENED_TYPES.get(dtype, dtype)
        stack_args_by_type[dtype][table].append(
            f"{column_index}, CAST(`{name}` AS {dtype})"
        )

    def unpivot_table(table: str, stack_args: list[str]) -> DataFrame:
        return tables[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
        )

    counts = union_by_name(
        _profile_cells(
            union_by_name(map(unpivot_table, args_by_table, args_by_table.values())),
            dtype,
        )
        for dtype, args_by_table in stack_args_by_type.items()
    )
    column_lookup = create_small_dataframe(
        counts.sparkSession,
        (
            (column_index, table, name)
            for column_index, (table, name, _) in enumerate(columns)
        ),
        "number int, table_name string, column_name string",
    )
    profile = column_lookup.join(counts, "number", "left").fillna(0).drop("number")
    return profile.withColumn(
        "complete_pct",
        percent(F.expr("row_count - missing_count - blank_count"), "row_count"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the hospital tables to assess whether it is complete enough for reporting."""
    return profile_columns(
        {spec.name: read_table(spark, data_dir, spec.name) for spec in HOSPITAL_TABLES}
    )


def _profile_cells(cells: DataFrame, dtype: str) -> DataFrame:
    # Integers are bucketed into bitmaps, which keeps the shuffle small even for a column of unique ids.
    group_key = {"bigint": id_block, "double": nan_as_null}.get(dtype, F.col)("value")
    distinct_count = (
        F.bit_count(F.bit_or(id_bit("value"))) if dtype == "bigint" else F.lit(1)
    )
    key_counts = cells.groupBy("number", group_key.alias("key")).agg(
        F.count("*").alias("rows"), distinct_count.alias("different")
    )
    is_missing = F.col("key").isNull()
    is_blank = (F.trim("key") == "") if dtype == "string" else F.lit(False)
    return key_counts.groupBy("number").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(F.when(is_missing, F.col("rows"))).alias("missing_count"),
        sum_or_zero(F.when(is_blank, F.col("rows"))).alias("blank_count"),
        sum_or_zero(F.when(~is_missing, F.col("different"))).alias("distinct_values"),
    )
