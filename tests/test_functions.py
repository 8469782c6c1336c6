import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.made_up import INFINITY, NAN
from wardlight.functions.clinical import abnormal, age_band
from wardlight.functions.csv_text import (
    NULL_TOKENS,
    split_raw_fields,
    split_records,
    parse_typed_value,
    unquote,
)
from wardlight.functions.nulls import is_finite
from wardlight.functions.rounding import (
    rate,
    round_decimal_sql,
    round_exact,
    round_scaled,
)
from wardlight.functions.times import hours_between, valid_time
from wardlight.sources.literals import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in create_small_dataframe(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_valid_time_rejects_malformed_and_out_of_range_timestamps(evaluate):
    valid = [
        "2152-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "9999-12-31 00:00:00",
        "2021-03-14 02:30:00",
    ]
    invalid = [
        None,
        "",
        "pending",
        "2151-02-29 10:00:00",
        "2150-01-01 24:00:00",
        "2150-01-01 10:00:60",
        "2150-01-01",
        "2150-01-01T10:00:00",
        "2150-1-1 10:00:00.0",
        " 2150-01-01 10:00:00",
        "2150-01-01 10:00:00\n",
        "2150-01-01 10:00:00Z",
        "0000-01-01 00:00:00",
        "01/02/2150 10:00",
        "２150-01-01 10:00:00",
    ]
    expected = [datetime.fromisoformat(text) for text in valid] + [None] * len(invalid)
    assert evaluate(valid_time("t"), "t string", valid + invalid) == expected


def test_hours_between_ignores_dst_transitions(evaluate):
    intervals = [
        (datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 4)),
        (datetime(2021, 11, 8), datetime(2021, 11, 7)),
    ]
    assert evaluate(
        hours_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", intervals
    ) == [1.5, -24.0]


def test_rounding_modes_break_ties_correctly(evaluate):
    values = [i / 1000 for i in range(-3000, 3000, 5)] + [12345.675, 1e15 + 0.125]
    half_up = [
        float(Decimal(f"{value:.15g}").quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate(round_scaled(F.col("x")), "x double", values) == [
        round(value * 100) / 100 for value in values
    ]
    assert evaluate(round_exact(F.col("x")), "x double", values) == [
        round(value, 2) for value in values
    ]
    assert evaluate(F.expr(round_decimal_sql("x")), "x double", values) == half_up


def test_rates_round_the_exact_quotient(evaluate):
    rng = random.Random(0)
    ratios = [
        (rng.randrange(50_000), rng.choice([800, 4000, 20_000, 777]))
        for _ in range(3000)
    ] + [(1, 20_000)]
    expected = [
        round(numerator / denominator * 100, 2) for numerator, denominator in ratios
    ]
    assert evaluate(rate("n", "d"), "n bigint, d bigint", [*ratios, (3, 0)]) == [
        *expected,
        0.0,
    ]


def test_is_finite(evaluate):
    assert evaluate(
        is_finite("x"), "x double", [0.0, -1e308, NAN, INFINITY, -INFINITY, None]
    ) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_abnormal_ignores_case_but_not_whitespace(evaluate):
    assert evaluate(
        abnormal(), "flag string", ["abnormal", "ABNORMAL", "abnormal ", "", None]
    ) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_age_bands(evaluate):
    assert evaluate(age_band(), "anchor_age int", [44, 45, 64, 65, 79, 80, None]) == [
        "under_45",
        "45_64",
        "45_64",
        "65_79",
        "65_79",
        "80_plus",
        None,
    ]


@pytest.mark.parametrize(
    "data_type", ["string", "int", "bigint", "double", "timestamp_ntz"]
)
def test_null_tokens_parse_as_null_for_every_type(evaluate, data_type):
    assert evaluate(parse_typed_value("t", data_type), "t string", NULL_TOKENS) == [
        None
    ] * len(NULL_TOKENS)


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "int",
            {
                "12.0": 12,
                " -7 ": -7,
                "+003.00": 3,
                "12.5": None,
                "1e3": None,
                "\t4": None,
                "3000000000": None,
            },
        ),
        (
            "bigint",
            {
                "9007199254740993.0": 9007199254740993,
                "9223372036854775808": None,
                "٣": None,
                "4\n": None,
            },
        ),
        (
            "double",
            {"1e-3": 0.001, " 2.5 ": 2.5, "-inf": -math.inf, "high": None, "NAN": None},
        ),
        ("string", {"0389": "0389", " NA": " NA", "na": "na", "  ": "  "}),
    ],
)
def test_parse_typed_value(evaluate, data_type, cases):
    assert evaluate(parse_typed_value("t", data_type), "t string", cases) == list(
        cases.values()
    )


def test_large_quoted_field_does_not_overflow_the_stack(evaluate):
    field = 'a",\r\n' * 100_000
    content = 'name\n"' + field.replace('"', '""') + '",next\n'
    first_field = unquote(split_raw_fields(split_records(F.col("content"))[1])[0])
    assert evaluate(first_field, "content string", [content]) == [field]
