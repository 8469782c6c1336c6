"""I/O for CSV files with headers: reading raw tables, and writing and reading published outputs."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.csv_text import BYTE_ORDER_MARK, parse_typed_value
from wardlight.functions.times import TIME_FORMAT
from wardlight.sources.folders import escape_glob
from wardlight.sources.schemas import TableSpec

# Quotes in a quoted field are escaped by doubling. Backslashes and leading or trailing whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def conform_to_schema(
    df: DataFrame, spec: TableSpec, source: str = "The input"
) -> DataFrame:
    """Select the columns of `spec` by name, in their declared order and types. Strings are parsed as raw CSV values.

    Raises `MissingColumnsError` if required columns are missing. Missing optional columns are filled
    with null, and undeclared columns are dropped.
    """
    spec.require_columns(df.columns, source)
    source_types = dict(df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        if source_types.get(name) == "string":
            return parse_typed_value(name, data_type)
        return (F.col(name) if name in source_types else F.lit(None)).try_cast(
            data_type
        )

    return df.select(
        *(
            cast_column(name, data_type).alias(name)
            for name, data_type in spec.columns.items()
        )
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a raw table, or an empty list if the input is empty."""
    first_row = (
        spark.read.text(escape_glob(path), lineSep="\n")
        .filter(~F.col("value").isin("", "\r"))
        .first()
    )
    return (
        next(csv.reader([first_row.value.removesuffix("\r").replace("\r", " ")]))
        if first_row
        else []
    )


def read_raw_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a plain or gzipped CSV file, or a folder of part files with the same header, as a typed DataFrame.

    The same content yields the same rows in every form, and each record may end in LF or CRLF. Fields may be
    multiline, so files are not splittable and each is read by one task. Supply very large tables as a folder
    of part files and convert them to Parquet once.
    """
    header = read_header(spark, path)
    spec.require_columns(header, path)
    raw_cols = [f"_c{index}" for index in range(len(header) + 1)]
    # The extra column makes records shorter than the schema, so Spark puts their raw text in the corrupt record column.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", columnNameOfCorruptRecord="record"
    )
    raw_df = reader.csv(
        escape_glob(path),
        ", ".join(f"{name} string" for name in [*raw_cols, "record"]),
        header=False,
    )
    cleaned_df = _strip_line_endings(
        _drop_header_rows(raw_df, raw_cols, header, path), raw_cols
    )
    renamed_df = cleaned_df.select(
        *(
            F.col(raw_cols[header.index(name)]).alias(name)
            for name in spec.columns
            if name in header
        )
    )
    return conform_to_schema(renamed_df, spec, path)


def write_output(df: DataFrame, path: str) -> None:
    """Write `df` as a folder of CSV part files, preserving row order and overwriting any existing output."""
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, timestampNTZFormat=TIME_FORMAT
    ).csv(path)


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_output`, keeping nulls and empty strings distinct. Fail on a schema mismatch."""
    # An unquoted empty field is null for any nullValue; an unused sentinel preserves "" as an empty string.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", nullValue="\0null\0"
    )
    strict_reader = reader.options(
        timestampNTZFormat=TIME_FORMAT, enforceSchema=False, mode="FAILFAST"
    )
    return strict_reader.csv(escape_glob(path), schema)


def _strip_line_endings(df: DataFrame, raw_cols: list[str]) -> DataFrame:
    """Drop empty lines and strip the trailing CR that CRLF leaves on a record's last field, unless it is quoted.

    Records are split on LF only, because Spark would otherwise normalize a CRLF inside quotes to LF.
    """
    record = F.ltrim("record", F.lit(f"{BYTE_ORDER_MARK}\r\n"))
    last_value = f"coalesce({', '.join(reversed(raw_cols))})"
    is_unquoted = f"endswith(concat(',', record, '\\r'), concat(',', {last_value}))"
    last_col_cases = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'" for name in reversed(raw_cols)
    )
    return (
        df.withColumn("record", record)
        .filter(~F.col("record").eqNullSafe(""))
        .withColumn(
            "cut",
            F.expr(
                f"if(endswith({last_value}, '\\r') AND {is_unquoted}, CASE {last_col_cases} END, NULL)"
            ),
        )
        .selectExpr(
            *(
                f"if(cut = '{name}', left({name}, length({name}) - 1), {name}) AS {name}"
                for name in raw_cols
            )
        )
    )


def _drop_header_rows(
    df: DataFrame, raw_cols: list[str], header: list[str], path: str
) -> DataFrame:
    """Drop each part file's header (any record with two or more column names). Fail if it differs from `header`."""
    header_names = F.lit(list(filter(None, header)))
    first, *middle, last, extra = map(F.col, raw_cols)
    values = [
        F.trim(first, F.lit(f'{BYTE_ORDER_MARK}"')),
        *middle,
        F.rtrim(last, F.lit("\r")),
    ]
    is_header = (
        sum(
            F.when(F.array_contains(header_names, value), 1).otherwise(0)
            for value in values
        )
        >= 2
    )
    matches_header = F.array(*values, extra) == F.lit(
        [name or None for name in [*header, ""]]
    )
    mismatch_error = F.raise_error(
        f"The parts of {path} do not all have the same header."
    )
    return df.filter(
        F.when(~is_header, True).when(matches_header, False).otherwise(mismatch_error)
    )
