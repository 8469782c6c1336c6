"""Recursive discovery and loading of the eight raw tables under a folder."""

import logging
import re
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.sources.csv_files import read_header, read_raw_table
from wardlight.sources.folders import Folder
from wardlight.sources.literals import create_small_dataframe
from wardlight.sources.schemas import (
    HOSPITAL_TABLES,
    InputError,
    MissingColumnsError,
    TableSpec,
)

log = logging.getLogger(__name__)

T = TypeVar("T")

_CSV_NAME = re.compile(r"\.csv(\.gz)?\Z", re.IGNORECASE)


class RawFolderNotFound(InputError):
    pass


class NoCsvFiles(InputError):
    pass


class MissingTables(InputError):
    pass


def table_name_from_path(path_col: str) -> Column:
    """Extract the table name from a slash-separated path ending in `<table>.csv[.gz]` (case-insensitive), or null."""
    name_pattern = "|".join(spec.name for spec in HOSPITAL_TABLES)
    table_name = F.regexp_extract(
        F.lower(F.substring_index(path_col, "/", -1)),
        rf"\A({name_pattern})\.csv(?:\.gz)?\z",
        1,
    )
    return F.nullif(table_name, F.lit(""))


def file_priority(path_col: str) -> Column:
    """Build a sort key for the candidate files of `table_name`: expected folder first, then shortest path."""
    folders = F.create_map(
        *(
            F.lit(item)
            for spec in HOSPITAL_TABLES
            for item in (spec.name, f"/{spec.folder}/")
        )
    )
    in_expected_folder = F.lower(F.concat(F.lit("/"), path_col)).contains(
        folders[F.col("table_name")]
    )
    return F.struct(
        (~in_expected_folder).alias("misplaced"),
        F.length(path_col).alias("length"),
        F.col(path_col).alias("path"),
    )


def find_raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, str]:
    """Return the input path for each table: a CSV file, or a folder of part files that is named like one."""
    root = Folder(spark, raw_dir)
    if not root.exists():
        raise RawFolderNotFound(f"There is no raw folder at {raw_dir}")
    paths = list(root.find(_CSV_NAME))
    if not paths:
        raise NoCsvFiles(f"The raw folder {raw_dir} holds no .csv or .csv.gz file")
    files_df = create_small_dataframe(spark, zip(paths), "path string").withColumn(
        "table_name", table_name_from_path("path")
    )
    path_by_table = dict(
        files_df.groupBy("table_name")
        .agg(F.min(file_priority("path"))["path"])
        .collect()
    )
    if missing := [
        spec.name for spec in HOSPITAL_TABLES if spec.name not in path_by_table
    ]:
        raise MissingTables(
            f"The raw folder {raw_dir} has no file for: {', '.join(missing)}"
        )
    return {
        spec.name: f"{raw_dir}/{path_by_table[spec.name]}" for spec in HOSPITAL_TABLES
    }


def check_raw_folder(spark: SparkSession, raw_dir: str) -> dict[str, str]:
    """Validate every header and return the paths from `find_raw_tables`. One error reports all missing columns."""

    def validate_header(path: str, spec: TableSpec) -> str:
        spec.require_columns(read_header(spark, path), path)
        return path

    return _load_tables(spark, raw_dir, validate_header)


def read_raw_folder(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Read the eight typed tables. Raises the same `InputError` as `check_raw_folder` before loading any rows."""
    return _load_tables(spark, raw_dir, partial(read_raw_table, spark))


def _load_tables(
    spark: SparkSession, raw_dir: str, load_table: Callable[[str, TableSpec], T]
) -> dict[str, T]:
    """Load all tables concurrently and report their missing columns in a single error."""
    paths = find_raw_tables(spark, raw_dir)

    def try_load(spec: TableSpec) -> T | MissingColumnsError:
        log.info("Taking %s from %s", spec.name, paths[spec.name])
        try:
            return load_table(paths[spec.name], spec)
        except MissingColumnsError as error:
            return error

    results = run_concurrently(spark, try_load, HOSPITAL_TABLES)
    if errors := [
        str(result) for result in results if isinstance(result, MissingColumnsError)
    ]:
        raise MissingColumnsError("\n".join(errors))
    return dict(zip(paths, results, strict=True))
