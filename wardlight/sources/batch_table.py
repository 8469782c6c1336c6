"""Parquet tables updated atomically in named batches, each applied exactly once.

Each batch is written to a new folder along with the resulting table metadata, then committed by creating
an empty marker file that names the folder. A failure at any point therefore leaves the batch either fully
applied or not applied at all, and only the latest marker matters. Concurrent writers are not supported. To
use a table format such as Delta Lake or Iceberg instead, only this module needs to change.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.sources.folders import Folder, ManagedFolder, escape_glob

_METADATA_FILE = "_table.json"


class Part(NamedTuple):
    folder: str
    batch: str


class BatchTable:
    """A snapshot of the table as of when it was opened, plus any batches committed through this instance.

    `batches` tracks all batch names, or only the last `memory` names if set, which is sufficient for streaming.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        memory: int | None = None,
        fan_in: int = 16,
    ):
        self._spark = spark
        self._path = str(path)
        self._schema = StructType.fromDDL(schema)
        self._memory, self._fan_in = memory, fan_in
        self._markers = Folder(spark, f"{path}/_commits")
        self._made: dict[str, ManagedFolder] = {}
        self._commits = 0
        self.batches: list[str] = []
        self.parts: list[Part] = []
        for latest_marker in self._markers.names()[-1:]:
            version, folder = latest_marker.split(".")
            self.batches, parts = json.loads(
                Folder(spark, f"{path}/{folder}").read_text(_METADATA_FILE)
            )
            self._commits = int(version)
            self.parts = [Part(*part) for part in parts]

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the whole table, or only the given `parts`."""
        paths = [
            escape_glob(f"{self._path}/{part.folder}")
            for part in (self.parts if parts is None else parts)
        ]
        if not paths:
            return self._spark.range(0).to(self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def parts_to_fold(self) -> list[Part]:
        """Return the most recent parts that should be compacted with the next appended batch.

        Tiered compaction merges every `fan_in` parts of the same tier into one, so each row is rewritten only
        a logarithmic number of times and few parts are left to read.
        """
        num_retained = len(self.parts)
        counter = self._commits + 1
        while counter % self._fan_in == 0:
            num_retained = num_retained - (self._fan_in - 1)
            counter = counter // self._fan_in
        return self.parts[num_retained:]

    def replace(self, batch_id: str, df: DataFrame, num_retained: int = 0) -> None:
        """Replace all but the first `num_retained` parts with `df`, which may be derived from `read()`.

        Replaced parts stay on disk until the next batch so in-flight reads can finish. They and old markers
        are then deleted if this instance wrote them; files from earlier runs are left in place.
        """
        part = ManagedFolder(self._spark, self._path, "part")
        df.to(self._schema).write.mode("append").parquet(part.uri)
        batches = [*self.batches, batch_id][-(self._memory or 0) :]
        parts = [*self.parts[:num_retained], Part(part.name, batch_id)]
        part.write_text(_METADATA_FILE, json.dumps([batches, parts]))
        self._markers.remove_touched(keep_newest=1)
        for name in self._made.keys() - {folder for folder, _ in self.parts}:
            self._made.pop(name).remove()
        self._markers.touch(f"{self._commits + 1:012d}.{part.name}")
        self._commits, self.batches, self.parts, self._made[part.name] = (
            self._commits + 1,
            batches,
            parts,
            part,
        )


class MergeOnReadTable(BatchTable):
    """A keyed merge-on-read table whose write cost scales with the batch size rather than the table size.

    Changes are appended, and `merge_fn` reduces them to the current rows on read and during compaction.
    It must be associative and commutative. Each part is sorted by `sort_columns`, if given, so that
    readers can use Parquet statistics for data skipping on key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        sort_columns: Sequence[str] = (),
        **options: int | None,
    ):
        super().__init__(spark, path, schema, **options)
        self._fold, self._order = merge_fn, sort_columns

    def merge(self, batch_id: str, df: DataFrame) -> None:
        """Apply the changes in `df`, unless `batch_id` is already in the tracked batch history."""
        if batch_id in self.batches:
            return
        df = df.to(self._schema)
        if to_compact := self.parts_to_fold():
            df = self._fold(self.read(to_compact).unionByName(df))
        self.replace(
            batch_id,
            df.orderBy(*self._order) if self._order else df,
            len(self.parts) - len(to_compact),
        )

    def read_merged(self) -> DataFrame:
        return self._fold(self.read())
