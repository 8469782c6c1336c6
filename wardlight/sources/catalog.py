"""Spark catalog access to the hospital tables by qualified name, with admission times parsed as timestamps."""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlight.concurrency import run_concurrently
from wardlight.functions.times import valid_time_sql
from wardlight.sources.folders import Folder
from wardlight.sources.parquet import table_path
from wardlight.sources.schemas import (
    ADMISSION_TIME_COLUMNS,
    ADMISSIONS,
    HOSPITAL_TABLES,
    TABLE_SPECS,
    InputError,
    Tables,
    LazyTables,
    TableSpec,
)

_ATTACHED_PROPERTY = "wardlight.attached"


@dataclass(frozen=True)
class Namespaces:
    hospital: str = "hosp"
    icu: str = "icu"
    analytics: str = "analytics"

    @classmethod
    def unique(cls) -> "Namespaces":
        """Generate unique namespace names to isolate a trial run."""
        run_id = uuid.uuid4().hex[:12]
        return cls(f"hosp_{run_id}", f"icu_{run_id}", f"analytics_{run_id}")

    def qualify(self, name: str) -> str:
        """Return the qualified name of a base table. Any other name is treated as an analytics view."""
        if name not in TABLE_SPECS:
            return f"{self.analytics}.{name}"
        return (
            f"{self.icu if TABLE_SPECS[name].folder == 'icu' else self.hospital}.{name}"
        )


def create_namespaces(spark: SparkSession, *names: str) -> None:
    for name in names:
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})


def store_tables(
    spark: SparkSession, tables: Tables, warehouse_dir: str, namespaces: Namespaces
) -> None:
    """Write the eight tables as Parquet under `warehouse_dir` and register them, overwriting existing versions."""
    create_namespaces(spark, namespaces.hospital, namespaces.icu)
    location = Folder(spark, warehouse_dir).uri

    def save_table(spec: TableSpec) -> None:
        writer = (
            tables[spec.name].selectExpr(*_typed_columns(spec)).write.mode("overwrite")
        )
        writer.saveAsTable(
            namespaces.qualify(spec.name),
            "parquet",
            path=f"{location}/{spec.folder}/{spec.name}",
        )

    run_concurrently(spark, save_table, HOSPITAL_TABLES)


def attach_tables(
    spark: SparkSession, data_dir: str, namespaces: Namespaces, names: Iterable[str]
) -> None:
    """Register tables in a Parquet data folder as external tables, without copying the data.

    Tables previously attached from another folder are repointed to this one. If a name is used by any other
    kind of table, such as a loaded one, `InputError` is raised before any table is changed.
    """
    create_namespaces(spark, namespaces.hospital, namespaces.icu)
    targets = {
        name: namespaces.qualify(name) + "_as_text" * (name == ADMISSIONS.name)
        for name in names
    }
    existing = set(
        filter(
            spark.catalog.tableExists,
            {*targets.values(), *map(namespaces.qualify, targets)},
        )
    )
    for table in sorted(existing):
        if _ATTACHED_PROPERTY not in dict(
            spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
        ):
            raise InputError(
                f"{table} is in use by a table that was not attached from a data folder."
            )
    props = f"TBLPROPERTIES ('{_ATTACHED_PROPERTY}' = 'true')"
    for name, table in targets.items():
        location = re.sub(
            r"(['\\])", r"\\\1", Folder(spark, table_path(data_dir, name)).uri
        )
        if table in existing:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            spark.sql(
                f"CREATE TABLE {table} ({TABLE_SPECS[name].ddl}) USING parquet LOCATION '{location}' {props}"
            )
        if name == ADMISSIONS.name:
            columns = ", ".join(_typed_columns(ADMISSIONS))
            spark.sql(
                f"CREATE VIEW IF NOT EXISTS {namespaces.qualify(name)} {props} AS SELECT {columns} FROM {table}"
            )


def read_catalog_tables(
    spark: SparkSession, namespaces: Namespaces = Namespaces()
) -> Tables:
    """Return catalog tables by unqualified name, for use with any plan. Columns are validated on first access."""

    def load_and_validate(name: str) -> DataFrame:
        df = spark.table(namespaces.qualify(name))
        TABLE_SPECS[name].require_columns(df.columns, namespaces.qualify(name))
        return df

    return LazyTables(load_and_validate)


def _typed_columns(spec: TableSpec) -> list[str]:
    return [
        f"{valid_time_sql(name)} AS {name}" if name in ADMISSION_TIME_COLUMNS else name
        for name in spec.columns
    ]
