"""Test the clean dataset, change history and site scorecard jobs, including reruns."""

import csv
import io
import re

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.made_up import write_tables
from tests.test_incremental import split_into_batches, fail_at_commit
from wardlight.definitions import definition
from wardlight.functions.csv_text import BYTE_ORDER_MARK, NULL_TOKENS
from wardlight.jobs.change_history import ChangeHistory
from wardlight.jobs.clean_dataset import CleanDataset
from wardlight.jobs.site_scorecards import score_site_deliveries
from wardlight.sources.batch_table import BatchTable
from wardlight.sources.parquet import read_table, read_tables
from wardlight.sources.schemas import HOSPITAL_TABLES, TABLE_SPECS


def test_rebuild_splits_input_into_clean_and_quarantined_rows_and_is_idempotent(
    spark, tmp_path, awkward
):
    tables = read_tables(spark, awkward)
    dataset = CleanDataset(spark, f"{tmp_path}/clean", f"{tmp_path}/private")
    with fail_at_commit(4):
        dataset.rebuild(tables)
    dataset.rebuild(tables)
    clean_tables = {spec.name: dataset.kept()[spec.name] for spec in HOSPITAL_TABLES}
    for name, clean_df in clean_tables.items():
        combined_df = clean_df.union(dataset.held(name).drop("outcome"))
        assert sorted(map(repr, combined_df.collect())) == sorted(
            map(repr, tables[name].collect())
        )
    assert_matches_sql(
        clean_tables["patients"],
        "SELECT DISTINCT ON (subject_id) * FROM patients ORDER BY ALL",
        awkward,
    )

    dataset.rebuild(clean_tables)
    counts = dataset.describe().drop("distinct_patients")
    assert_same_rows(
        counts,
        [(name, "kept", clean_df.count()) for name, clean_df in clean_tables.items()],
    )


def test_change_history_matches_sql_after_each_out_of_order_batch(
    spark, tmp_path, awkward, awkward_rows
):
    received_updates = []

    def merge_and_verify(batch_id, rows):
        history = ChangeHistory(spark, f"{tmp_path}/history")
        history.load(read_table(spark, awkward, "admissions"))
        batch_dir = write_tables(tmp_path / "in", admission_updates=rows)
        history.merge(batch_id, read_table(spark, batch_dir, "admission_updates"))
        received_updates.extend(rows)
        snapshot_dir = write_tables(
            tmp_path / "so_far",
            **awkward_rows | {"admission_updates": received_updates},
        )
        assert_matches_sql(
            history.read(), definition("admission_change_history"), snapshot_dir
        )

    first_batch, second_batch = split_into_batches(awkward_rows["admission_updates"], 2)
    merge_and_verify("a", first_batch)
    with fail_at_commit(2):
        merge_and_verify("b", second_batch)
    merge_and_verify("b", second_batch)
    merge_and_verify("a again", first_batch)


def parse_delivered_file(content: str, table_name: str) -> list[dict]:
    """Parse a delivered file with Python's csv module. Timestamps are left null because no metric uses them."""

    def parse_value(text, dtype):
        if dtype == "string" or text in NULL_TOKENS:
            return None if text in NULL_TOKENS else text
        if dtype == "double":
            return (
                float(text)
                if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
                else None
            )
        match = dtype in ("int", "bigint") and re.fullmatch(
            r" *([+-]?[0-9]+)(\.0+)? *", text
        )
        return (
            int(match[1])
            if match and int(match[1]).bit_length() < (32 if dtype == "int" else 64)
            else None
        )

    text = re.sub("\r(?!\n)", "\f", content.removeprefix(BYTE_ORDER_MARK))
    spec = TABLE_SPECS[table_name]
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    padded = (record + [""] * len(header) for record in records)
    return [
        {
            name: parse_value(row[header.index(name)], spec.columns[name])
            for name in spec.required
        }
        for row in padded
    ]


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_scorecards_match_per_delivery_reports(spark, tmp_path, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect(data_dir) as connection:
        validation_sql = definition("validate_required_columns")
        expected_rejects = connection.sql(
            f"SELECT delivery_id, table_name FROM ({validation_sql}) WHERE status <> 'ok'"
        ).fetchall()
        accepted_deliveries = connection.sql(f"""
            SELECT delivery_id, list((table_name, content))
            FROM ({validation_sql}) JOIN ({definition("resolve_input_files")}) USING (delivery_id, table_name)
            JOIN raw_files USING (delivery_id, file_id)
            WHERE delivery_accepted GROUP BY delivery_id""").fetchall()
    expected = []
    for delivery_id, files in accepted_deliveries:
        with connect(
            write_tables(
                tmp_path / "one",
                **{name: parse_delivered_file(text, name) for name, text in files},
            )
        ) as delivery_connection:
            for report, columns in (
                ("hospital_kpis", "metric, value"),
                ("data_quality_checks", "#1, #4::DOUBLE"),
            ):
                metrics = delivery_connection.sql(
                    f"SELECT {columns} FROM ({definition(report)})"
                ).fetchall()
                expected += [(delivery_id, report, *metric) for metric in metrics]

    assert expected
    assert_same_rows(score_site_deliveries(spark, data_dir, str(tmp_path)), expected)
    rejects_table = BatchTable(
        spark,
        f"{tmp_path}/private/rejected_deliveries",
        "delivery_id long, table_name string",
    )
    assert_same_rows(rejects_table.read(), expected_rejects)


def test_header_only_delivery_is_scored_and_overwritten_on_rerun(
    spark, tmp_path, empty
):
    files = [
        {
            "file_id": file_id,
            "delivery_id": 1,
            "path": f"{spec.name}.csv",
            "content": ",".join(spec.required),
        }
        for file_id, spec in enumerate(HOSPITAL_TABLES)
    ]
    scorecard = score_site_deliveries(
        spark, write_tables(tmp_path, raw_files=files), f"{tmp_path}/out"
    ).collect()
    assert len(scorecard) == 25 and all(
        row.value == (None if row.measure == "median_los_days" else 0)
        for row in scorecard
    )
    assert score_site_deliveries(spark, empty, f"{tmp_path}/out").isEmpty()
