"""Synthetic hospital records for tests. No patient, code or result here is real."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlight.sources.schemas import HOSPITAL_TABLES, TABLE_SPECS

Rows = Sequence[Mapping[str, object]]

NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to a single Parquet file with the table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in TABLE_SPECS[table_name].columns.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in TABLE_SPECS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, ties, boundary values and a third of the rows on one hot key.

    Timestamps fall on a coarse grid around the start of daylight saving time, so many are at midnight, in the
    skipped hour, or exactly one, two, three, seven or thirty days apart.
    """
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def skewed_key(upper_bound):
        return 5 if rng.random() < 1 / 3 else rng.randrange(-2, upper_bound)

    def random_timestamp():
        day_offset = pick(
            rng.randrange(8),
            rng.randrange(8),
            rng.randrange(-45, 45),
            pick(-365, -335, 30, 37),
        )
        return datetime(2021, 3, 11) + timedelta(
            days=day_offset, hours=pick(0, 0, 0, 2.5, 12)
        )

    def jittered_timestamp():
        return random_timestamp() + timedelta(microseconds=pick(0, 0, 0, 0, 1, -1))

    def random_duration():
        return timedelta(
            minutes=pick(
                0,
                0,
                180,
                720,
                1440,
                1440,
                2880,
                10_072,
                10_073,
                10_080,
                -60,
                43_200,
                36,
            )
        )

    def random_text():
        return pick(
            "Acute",
            "Acute",
            "Acute",
            "acute ",
            "",
            "  ",
            "N/A",
            None,
            'A, "b"\\',
            "ﬁ",
            "𝔞",
            "two\r\nlines",
        )

    def format_or_corrupt(ts):
        return pick(
            *[str(ts)] * 24,
            None,
            "pending",
            "2021-02-30 10:00:00",
            ts.isoformat(),
            f" {ts}",
            f"{ts}\n",
            f"{ts:%Y-%m-%d} 24:00:00",
            f"{ts:%Y-%m-%d}",
            "0000-01-01 00:00:00",
        )

    def make_admission(hadm_id):
        start = random_timestamp()
        string_fields = {
            name: random_text()
            for name, dtype in TABLE_SPECS["admissions"].columns.items()
            if dtype == "string"
        }
        return string_fields | {
            "subject_id": maybe_null(skewed_key(25)),
            "hadm_id": maybe_null(hadm_id),
            "admittime": format_or_corrupt(start),
            "dischtime": format_or_corrupt(start + random_duration()),
            "hospital_expire_flag": pick(0, 0, 0, 0, 1, 2, None),
        }

    def random_foreign_keys():
        return {
            "subject_id": maybe_null(skewed_key(25)),
            "hadm_id": maybe_null(skewed_key(130)),
        }

    def random_icd_code():
        return {
            "icd_code": pick(
                "0389",
                "0389",
                "A100",
                "A101",
                "B2",
                "B2",
                "a1.00",
                "389",
                "",
                None,
                "ﬁ",
                "𝔞",
                "Z9",
            ),
            "icd_version": maybe_null(pick(9, 10, 10)),
        }

    def random_interval():
        start = jittered_timestamp()
        return {
            "intime": maybe_null(start),
            "outtime": pick(None, *[start + random_duration()] * 4),
        }

    def duplicate_and_shuffle(rows):
        rows = [row for row in rows for _ in range(pick(*[1] * 10, 2, 3))]
        rng.shuffle(rows)
        return rows

    tables = {
        "patients": [
            {
                "subject_id": rng.randrange(-2, 25),
                "gender": pick("F", "M", " f", None),
                "anchor_age": maybe_null(pick(18, 44, 45, 64, 65, 79, 80)),
                "anchor_year": 2021,
                "anchor_year_group": random_text(),
            }
            for _ in range(32)
        ],
        "admissions": [make_admission(pick(*[i] * 9, i - 1)) for i in range(-1, 120)],
        "diagnoses_icd": [
            random_foreign_keys()
            | random_icd_code()
            | {"seq_num": maybe_null(pick(1, 2, 3))}
            for _ in range(1200)
        ],
        "d_icd_diagnoses": [
            random_icd_code()
            | {"long_title": pick("Chronic ache", "SUBCHRONIC", "Mild", None)}
            for _ in range(12)
        ],
        "labevents": [
            random_foreign_keys()
            | pick({}, {}, {"hadm_id": None})
            | {
                "labevent_id": i * pick(1, -1),
                "itemid": maybe_null(skewed_key(20)),
                "charttime": maybe_null(jittered_timestamp()),
                "storetime": maybe_null(jittered_timestamp()),
                "comments": random_text(),
                "valuenum": pick(
                    None,
                    NAN,
                    INFINITY,
                    -INFINITY,
                    0.0,
                    -0.0,
                    -30.0,
                    1.0,
                    2.0,
                    2.0,
                    4.0,
                    400.0,
                    *[rng.uniform(1, 5)] * 8,
                ),
                "flag": pick(
                    None, None, "abnormal", "ABNORMAL", "abnormal ", "delta", ""
                ),
            }
            for i in range(1500)
        ],
        "d_labitems": [
            {
                "itemid": rng.randrange(20),
                "label": random_text(),
                "fluid": random_text(),
                "category": random_text(),
            }
            for _ in range(24)
        ],
        "transfers": [
            random_foreign_keys()
            | random_interval()
            | {
                "transfer_id": i,
                "careunit": pick(random_text(), random_text(), "discharge"),
                "eventtype": pick("admit", "transfer", "discharge", "Discharge", None),
            }
            for i in range(400)
        ],
        "icustays": [
            random_foreign_keys()
            | random_interval()
            | {
                "stay_id": maybe_null(rng.randrange(150)),
                "first_careunit": pick("North", "ﬁ", "𝔞", None),
                "los": pick(
                    None, NAN, 0.125, 1.0, 1.01, 1.125, 2.675, 0.005, -0.125, 7.0, 30.0
                ),
            }
            for _ in range(120)
        ],
        "admission_updates": [
            make_admission(skewed_key(140))
            | {
                "update_id": i,
                "recorded_at": maybe_null(random_timestamp()),
                "change_type": pick(
                    "upsert", "upsert", "upsert", "delete", "UPSERT", None
                ),
            }
            for i in range(150)
        ],
    }
    return {name: duplicate_and_shuffle(rows) for name, rows in tables.items()} | {
        "raw_files": _make_edge_case_files(rng)
    }


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    """Generate deliveries with deliberately misplaced files and malformed CSV content."""

    def pick(*values):
        return rng.choice(values)

    def make_csv_content(spec):
        header = [
            pick(*[name] * 150, f'"{name}"', name.upper(), f" {name}")
            for name in spec.columns
        ]
        header += rng.sample(['"checked, by"', "note", spec.required[0], ""], 2)
        rng.shuffle(header)
        values = (
            "12",
            "12.0",
            " -7 ",
            "+3",
            "12.5",
            "1e3",
            "\t4",
            "99999999999999999999",
            "3000000000",
            "word",
            "",
            "NA",
            '"NULL"',
            "na",
            '""',
            '""""',
            '"a, ""b"""',
            '"x\r\n\ny"',
            " padded ",
            "é\\",
            "a\rb",
            '"5"',
        )
        lines = [",".join(header)] + [
            ",".join(rng.choices(values, k=len(header) + pick(0, 0, 0, -3, 2)))
            for _ in range(pick(0, 1, 6))
        ]
        body = "".join(line + pick("\n", "\r\n", "\n\r\n") for line in lines)
        prefix = pick("", "", "\N{ZERO WIDTH NO-BREAK SPACE}") + pick("", "", "\r\n\n")
        return pick(*[prefix + body] * 20, *[body.rstrip("\r\n")] * 20, "")

    files = {
        (
            delivery_id,
            pick(
                "",
                "hosp/",
                "icu/",
                "x/HOSP/",
                "é/Icu/",
                "𝔞/",
                "ﬁ/",
                "hospital/",
                "hosp/old/",
            )
            + pick(spec.name, spec.name, spec.name.upper())
            + pick(*[".csv", ".CSV.GZ"] * 6, ".csv ", ".csv\n", ".gz"),
        ): make_csv_content(spec)
        for delivery_id in range(30)
        for spec in HOSPITAL_TABLES
        for _ in range(pick(0, *[1, 2, 4] * 8))
    }
    files[99, "readme.txt"] = "Nothing to deliver."
    return [
        {
            "file_id": file_id,
            "delivery_id": delivery_id,
            "path": path,
            "content": content,
        }
        for file_id, ((delivery_id, path), content) in enumerate(files.items())
    ]
