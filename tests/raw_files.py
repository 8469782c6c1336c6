"""Helpers for writing raw CSV directories with Python's csv module and computing the expected parsed rows."""

import csv
import gzip
import math
from collections.abc import Mapping
from pathlib import Path

from tests.made_up import Rows
from wardlight.functions.csv_text import NULL_TOKENS
from wardlight.sources.schemas import HOSPITAL_TABLES


def write_raw_folder(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write one CSV per table with reversed columns and an extra column, alternating compression and line endings."""
    for i, spec in enumerate(HOSPITAL_TABLES):
        path = (
            folder
            / "site [1]"
            / spec.folder
            / (f"{spec.name}.csv" if i % 3 else f"{spec.name.upper()}.CSV.GZ")
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        with (open if i % 3 else gzip.open)(
            path, "wt", newline="", encoding="utf-8"
        ) as file:
            header = [*reversed(spec.columns), "checked, by"]
            writer = csv.DictWriter(
                file, header, lineterminator="\n" if i % 2 else "\r\n"
            )
            writer.writeheader()
            writer.writerows(tables.get(spec.name, ()))
    return str(folder)


def normalize_csv_nulls(tables: Mapping[str, Rows]) -> dict[str, Rows]:
    """Replace null tokens and NaN with None, since they are indistinguishable from null in CSV."""

    def normalize(value):
        return (
            None
            if value in NULL_TOKENS or (isinstance(value, float) and math.isnan(value))
            else value
        )

    return {
        spec.name: [
            {name: normalize(value) for name, value in row.items()}
            for row in tables[spec.name]
        ]
        for spec in HOSPITAL_TABLES
    }


def read_published(folder: Path) -> list[list[str]]:
    """Read a published output's CSV part files and return the header followed by all records."""
    parts = []
    for path in sorted(folder.glob("part-*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return [parts[0][0], *(record for part in parts for record in part[1:])]
