"""Helpers for running vectorized code in Spark tasks on size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wardlight.llm.arrays import slices_by_budget, find_runs

BLOCK_SIZE = 2**21

Columns = Sequence[pa.Array | np.ndarray | list]


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most `max_size` bytes or list elements in `column`.

    A row that exceeds the limit gets its own block.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for row_slice in slices_by_budget(
            length_fn(batch[column]).fill_null(0).to_numpy(), max_size
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` to about `target_bytes` per batch, without splitting a key across batches."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(buffered.nbytes for buffered in pending) >= target_bytes:
            combined = pa.concat_batches(pending)
            last_group_start = int(find_runs(combined[key].to_numpy())[0][-1])
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, casting the columns it yields to the types in `schema`."""
    output_schema = StructType.fromDDL(schema)
    types = to_arrow_schema(output_schema).types
    names = output_schema.names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(_cast_columns(columns, types), names)

    return df.mapInArrow(process_partition, output_schema)


def add_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    drop: Sequence[str] = (),
    sized_by: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Append the columns `func` returns for each block, dropping input columns with the same name or in `drop`."""
    added_schema = StructType.fromDDL(schema)
    names = df.columns
    types = to_arrow_schema(added_schema).types
    dropped_names = {name.lower() for name in (*added_schema.names, *drop)}
    keep_indices = [
        i for i, name in enumerate(names) if name.lower() not in dropped_names
    ]
    # Temporarily rename columns by position so that any column name is supported.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    output_schema = StructType(
        [StructField(f"_{i}", df.schema[i].dataType) for i in keep_indices]
        + added_schema.fields
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(
            (batch.rename_columns(names) for batch in batches), sized_by, block_size
        ):
            yield pa.record_batch(
                block.select(keep_indices).columns + _cast_columns(func(block), types),
                output_schema.names,
            )

    return positional_df.mapInArrow(process_partition, output_schema).toDF(
        *(names[i] for i in keep_indices), *added_schema.names
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package using cloudpickle.

    By default Spark pickles the class by reference, and executors may not be able to import it.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _cast_columns(columns: Columns, types: Sequence[pa.DataType]) -> list[pa.Array]:
    pairs = zip(columns, types, strict=True)
    return [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in pairs
    ]
