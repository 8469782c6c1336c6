import csv
import gzip
import io
import random
import re

import pytest

from tests.compare import assert_same_rows, connect
from tests.raw_files import normalize_csv_nulls, write_raw_folder
from wardlight.definitions import definition
from wardlight.functions.csv_text import BYTE_ORDER_MARK, NULL_TOKENS
from wardlight.plans.intake.deliveries import read_admission_files
from wardlight.sources.csv_files import (
    conform_to_schema,
    read_output,
    read_raw_table,
    write_output,
)
from wardlight.sources.literals import create_small_dataframe
from wardlight.sources.raw_folder import (
    MissingTables,
    NoCsvFiles,
    RawFolderNotFound,
    find_raw_tables,
    read_raw_folder,
)
from wardlight.sources.schemas import (
    ADMISSIONS,
    DIAGNOSIS_TITLES,
    HOSPITAL_TABLES,
    LABS,
    MissingColumnsError,
)


@pytest.fixture
def split_every(configure):
    """Return a function that sets the input split size, in bytes, for uncompressed files."""
    return lambda size: configure("spark.sql.files.maxPartitionBytes", size)


def test_raw_folder_round_trip_preserves_values(
    spark, tmp_path, awkward_rows, split_every
):
    split_every(3000)
    tables = read_raw_folder(
        spark, write_raw_folder(tmp_path / "raw é{x}", awkward_rows)
    )
    for spec in HOSPITAL_TABLES:
        expected = [
            [row[name] for name in spec.columns]
            for row in normalize_csv_nulls(awkward_rows)[spec.name]
        ]
        assert tables[spec.name].dtypes == list(spec.columns.items())
        assert_same_rows(tables[spec.name], expected)


def test_table_discovery_prefers_expected_folder_then_shortest_path(spark, tmp_path):
    expected = {spec.name: f"{spec.name}.csv" for spec in HOSPITAL_TABLES} | {
        "admissions": "x/HOSP/admissions.csv.gz",
        "patients": "hosp/patients.csv",
        "icustays": "deep/icu/icustays.csv",
    }
    ignored = "admissions.csv hosp/patients.csv.gz hosp/icustays.csv hospital/transfers.csv hosp/labevents.txt".split()
    # The name of the root directory must not count as a match for the expected folder.
    raw_dir = tmp_path / "hosp"
    for path in [*expected.values(), *ignored]:
        (raw_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / path).write_text("" if "patients" in path else "x")
    assert find_raw_tables(spark, raw_dir) == {
        name: f"{raw_dir}/{path}" for name, path in expected.items()
    }


def test_invalid_raw_folders_raise_specific_errors(spark, tmp_path):
    with pytest.raises(RawFolderNotFound):
        read_raw_folder(spark, tmp_path / "absent")
    with pytest.raises(NoCsvFiles):
        read_raw_folder(spark, tmp_path)
    (tmp_path / "wards.csv").write_text("ward\n")
    with pytest.raises(MissingTables, match="patients, admissions, .*icustays"):
        read_raw_folder(spark, tmp_path)
    write_raw_folder(tmp_path, {})
    (tmp_path / "hosp").mkdir()
    (tmp_path / "hosp" / "d_labitems.csv").write_text("itemid,Label,category\n")
    (tmp_path / "hosp" / "d_icd_diagnoses.csv").write_text("icd_code,icd_version\n")
    with pytest.raises(MissingColumnsError, match="long_title\n.*label, fluid"):
        read_raw_folder(spark, tmp_path)


def test_empty_file_reports_all_columns_missing(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(MissingColumnsError, match="icd_code, icd_version, long_title"):
        read_raw_table(spark, f"{tmp_path}/empty.csv", DIAGNOSIS_TITLES)


def assert_reads_all_formats(spark, folder, text, expected):
    """Assert that `text` parses as expected from a plain file, a gzip file and a folder containing both."""
    (folder / "parts.csv").mkdir()
    for parent in (folder, folder / "parts.csv"):
        (parent / "titles.csv").write_bytes(text.encode())
        (parent / "titles.csv.gz").write_bytes(gzip.compress(text.encode()))
    for name, copies in (("titles.csv", 1), ("titles.csv.gz", 1), ("parts.csv", 2)):
        assert_same_rows(
            read_raw_table(spark, f"{folder}/{name}", DIAGNOSIS_TITLES),
            expected * copies,
        )


@pytest.mark.parametrize("start", ["", BYTE_ORDER_MARK, BYTE_ORDER_MARK + "||"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("title", ["plain", 'stray quote of 2"'])
def test_parses_malformed_csv(spark, tmp_path, split_every, start, line_end, title):
    split_every(16)
    # Synthetic, deliberately malformed CSV; | is a placeholder for the line ending.
    text = start + '"icd_code",icd_version,icd_code,long_title|'
    text += f'NA,10,x,{title},surplus|0389,9.0,x," a,""b""\\\r\nc"||#1,ten|007'
    expected = [
        ("0389", 9, ' a,"b"\\\r\nc'),
        ("#1", None, None),
        (None, 10, title),
        ("007", None, None),
    ]
    assert_reads_all_formats(spark, tmp_path, text.replace("|", line_end), expected)


@pytest.mark.parametrize("first_line_end", ["\n", "\r\n"])
def test_strips_only_record_terminators(spark, tmp_path, first_line_end):
    records = 'A,9,one \r\nB,9,"two\r"\nC,9,\r\nD,9,"\r"\r\n\nE\r\n"x\r",9,x\r\nF,9\r\n\r\nG,9,end\r\n'
    assert_reads_all_formats(
        spark,
        tmp_path,
        f"icd_code,icd_version,long_title{first_line_end}{records}",
        [
            ("A", 9, "one "),
            ("B", 9, "two\r"),
            ("C", 9, None),
            ("D", 9, "\r"),
            ("E", None, None),
            ("x\r", 9, "x"),
            ("F", 9, None),
            ("G", 9, "end"),
        ],
    )


def test_parses_multiline_fields(spark, tmp_path, split_every):
    split_every(200)
    rng = random.Random(0)
    tokens = ['"', "\n", "\r\n", "\r", ",", "A,9,x", "é "]
    fields = (
        "y" + "".join(rng.choices(tokens, k=rng.choice([0, 2, 600])))
        for _ in range(3000)
    )
    rows = [(field, 9, field[::-1]) for field in fields]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([DIAGNOSIS_TITLES.columns, *rows])
    assert_reads_all_formats(spark, tmp_path, buffer.getvalue(), rows)


def test_preserves_rows_when_parallelism_changes_after_planning(
    spark, tmp_path, configure, split_every
):
    rows = [(str(i), 9, "two\nlines") for i in range(20_000)]
    with open(tmp_path / "titles.csv", "w", newline="") as file:
        csv.writer(file).writerows([DIAGNOSIS_TITLES.columns, *rows])
    split_every(50_000)
    df = read_raw_table(spark, f"{tmp_path}/titles.csv", DIAGNOSIS_TITLES)
    split_every(7000)
    configure("spark.sql.leafNodeDefaultParallelism", 13)
    assert_same_rows(df, rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_part_files_load_as_one_table_and_require_matching_headers(
    spark, tmp_path, line_end
):
    write_raw_folder(tmp_path, {})
    table_dir = tmp_path / "hosp" / "d_icd_diagnoses.csv"
    table_dir.mkdir(parents=True)
    (table_dir / "part-0.csv").write_text(
        "icd_code,icd_version,long_title\nA,9,first\n", newline=line_end
    )
    (table_dir / "part-1.csv").write_text(
        "icd_code,icd_version,long_title\nB,10,second\n", newline=line_end
    )
    assert_same_rows(
        read_raw_folder(spark, tmp_path)["d_icd_diagnoses"],
        [("A", 9, "first"), ("B", 10, "second")],
    )
    (table_dir / "part-2.csv").write_text(
        "long_title,icd_version,icd_code\nthird,9,C\n"
    )
    with pytest.raises(Exception, match="header"):
        read_raw_folder(spark, tmp_path)["d_icd_diagnoses"].collect()


def test_missing_optional_columns_are_null(spark):
    schema = ", ".join(f"{name} string" for name in LABS.required)
    df = create_small_dataframe(spark, [["1", None, "7.0", None, "2.5", "x"]], schema)
    assert_same_rows(
        conform_to_schema(df, LABS), [(None, 1, None, 7, None, None, 2.5, "x", None)]
    )


def test_output_round_trip_preserves_strings(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "N/A",
        '""',
        'a "b", c\\',
        "two\r\nlines\n",
        "\rx",
        "#first",
        "é𝔞",
    ]
    df = create_small_dataframe(
        spark, zip(values, reversed(values)), "one string, other string"
    )
    write_output(df, str(tmp_path / "output"))
    assert_same_rows(read_output(spark, str(tmp_path / "output"), df.schema), df)


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_admission_file_parsing_matches_csv_module(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect(data_dir) as connection:
        files = connection.sql(f"""
            SELECT delivery_id, content
            FROM ({definition("validate_required_columns")})
            JOIN ({definition("resolve_input_files")}) USING (delivery_id, table_name)
            JOIN raw_files USING (delivery_id, file_id)
            WHERE table_name = 'admissions' AND status = 'ok'""").fetchall()

    def parse_value(text, dtype):
        if dtype == "string" or text in NULL_TOKENS:
            return None if text in NULL_TOKENS else text
        match = re.fullmatch(r" *([+-]?[0-9]+)(\.0+)? *", text)
        return (
            int(match[1])
            if match and int(match[1]).bit_length() < (32 if dtype == "int" else 64)
            else None
        )

    expected = []
    for delivery_id, content in files:
        # Mask bare CRs, which the csv module would treat as record terminators.
        text = re.sub("\r(?!\n)", "\f", content.removeprefix(BYTE_ORDER_MARK))
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        for record_number, record in enumerate(records, 1):
            fields = [field.replace("\f", "\r") for field in record] + [""] * len(
                header
            )
            values = (
                parse_value(fields[header.index(name)], dtype)
                for name, dtype in ADMISSIONS.columns.items()
            )
            expected.append((delivery_id, record_number, *values))
    assert bool(expected) == (tables != "empty")
    assert_same_rows(read_admission_files(spark, data_dir), expected)
