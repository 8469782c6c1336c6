"""Helpers for reading corpus tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.sources.folders import escape_glob
from wardlight.sources.parquet import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(escape_glob(data_dir), table_name))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return a predicate that selects the rows in `fold`.

    A row's fold is the CRC-32 of its `doc_id` as a string, modulo `num_folds`. Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in `tokenizer_dir` (default: `$TOKENIZER_DIR`). Only the driver needs to read it."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}, or pass the file's path."
        )
    return Path(tokenizer_dir, filename)
