"""Schemas of the input tables. Primary and foreign keys are not enforced; the quality checks report violations."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

TIMESTAMP_TYPE = "timestamp_ntz"


class LazyTables(dict):
    """Loads each table on first access, so only the tables that a plan reads need to exist."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        super().__init__()
        self._open_table = open_table

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._open_table(name))


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: Mapping[str, str]
    folder: str = "hosp"
    """Subdirectory of a delivery that is expected to contain the table's file."""
    optional: tuple[str, ...] = ()
    """Columns that may be missing from a raw file."""
    message_id: str | None = None
    """Column holding the source-assigned row ID. Rows with the same ID are redeliveries, and so exact duplicates."""

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def require_columns(self, actual_columns: Iterable[str], source: str) -> None:
        """Raise `MissingColumnsError` listing any required columns that are missing from `actual_columns`."""
        actual_columns = set(actual_columns)
        if missing := [name for name in self.required if name not in actual_columns]:
            raise MissingColumnsError(
                f"{source} lacks required columns of {self.name}: {', '.join(missing)}"
            )


class InputError(Exception):
    """The input cannot be loaded. Jobs raise this before they write anything."""


class MissingColumnsError(InputError):
    pass


PATIENTS = TableSpec(
    "patients",
    {
        "subject_id": "bigint",
        "gender": "string",
        "anchor_age": "int",
        "anchor_year": "int",
        "anchor_year_group": "string",
    },
)

# Admission times stay raw strings so the quality checks can distinguish missing from unparseable values.
ADMISSIONS = TableSpec(
    "admissions",
    {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "admittime": "string",
        "dischtime": "string",
        "admission_type": "string",
        "admission_location": "string",
        "discharge_location": "string",
        "insurance": "string",
        "language": "string",
        "marital_status": "string",
        "race": "string",
        "hospital_expire_flag": "int",
    },
)
ADMISSION_TIME_COLUMNS = ("admittime", "dischtime")

DIAGNOSES = TableSpec(
    "diagnoses_icd",
    {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "seq_num": "int",
        "icd_code": "string",
        "icd_version": "int",
    },
)

DIAGNOSIS_TITLES = TableSpec(
    "d_icd_diagnoses",
    {"icd_code": "string", "icd_version": "int", "long_title": "string"},
)

LABS = TableSpec(
    "labevents",
    {
        "labevent_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "itemid": "bigint",
        "charttime": TIMESTAMP_TYPE,
        "storetime": TIMESTAMP_TYPE,
        "valuenum": "double",
        "flag": "string",
        "comments": "string",
    },
    optional=("labevent_id", "storetime", "comments"),
    message_id="labevent_id",
)

LAB_ITEMS = TableSpec(
    "d_labitems",
    {"itemid": "bigint", "label": "string", "fluid": "string", "category": "string"},
)

TRANSFERS = TableSpec(
    "transfers",
    {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "transfer_id": "bigint",
        "eventtype": "string",
        "careunit": "string",
        "intime": TIMESTAMP_TYPE,
        "outtime": TIMESTAMP_TYPE,
    },
    optional=("careunit",),
    message_id="transfer_id",
)

ICU_STAYS = TableSpec(
    "icustays",
    {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "stay_id": "bigint",
        "first_careunit": "string",
        "intime": TIMESTAMP_TYPE,
        "outtime": TIMESTAMP_TYPE,
        "los": "double",
    },
    folder="icu",
    optional=("first_careunit",),
)

ADMISSION_UPDATES = TableSpec(
    "admission_updates",
    {
        "update_id": "bigint",
        "recorded_at": TIMESTAMP_TYPE,
        "change_type": "string",
        **ADMISSIONS.columns,
    },
    message_id="update_id",
)

RAW_FILES = TableSpec(
    "raw_files",
    {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "path": "string",
        "content": "string",
    },
)

HOSPITAL_TABLES = (
    PATIENTS,
    ADMISSIONS,
    DIAGNOSES,
    DIAGNOSIS_TITLES,
    LABS,
    LAB_ITEMS,
    TRANSFERS,
    ICU_STAYS,
)
"""The eight tables that make up one delivery of hospital records."""

TABLE_SPECS = {
    spec.name: spec for spec in (*HOSPITAL_TABLES, ADMISSION_UPDATES, RAW_FILES)
}
