"""Unit tests for column expressions."""

import csv
import math
import random
from collections.abc import Callable
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketline.functions.aggregates import median_of_array
from basketline.functions.dates import parse_compact_day, parse_iso_day
from basketline.functions.fields import (
    null_if_missing,
    parse_decimal,
    parse_integer,
    split_fields,
    unquote,
)
from basketline.functions.numbers import is_finite, round_half_even
from basketline.functions.quotes import is_late, is_valid_quote, top_category_id
from tests.support import make_df, make_quote, make_quotes_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(
        data_type: str,
        function: Callable[[Column], Column],
        values,
        column_name: str = "value",
    ) -> list:
        df = make_df(spark, f"place INT, {column_name} {data_type}", enumerate(values))
        return [
            value
            for (value,) in df.orderBy("place")
            .select(function(F.col(column_name)))
            .collect()
        ]

    return evaluate_expression


def test_rounding_matches_numpy_on_ties(evaluate):
    ties = [(i + 0.5) / 10_000 for i in range(20_000)]
    assert (
        evaluate("DOUBLE", lambda value: round_half_even(value, 4), ties)
        == np.round(ties, 4).tolist()
    )
    assert evaluate(
        "DOUBLE", lambda value: round_half_even(value, 2), [0.125, 1.015, None]
    ) == [0.12, 1.01, None]


def test_nan_is_not_finite(evaluate):
    assert evaluate("DOUBLE", is_finite, [1.0, math.nan, -math.inf, None]) == [
        True,
        False,
        False,
        None,
    ]


def test_top_category_id_preserves_bigint_precision(evaluate):
    cases = {
        1101010001: 1101000000,
        2**63 - 1: 9223372036854000000,
        -1010001: -1000000,
        999999: 0,
    }
    assert evaluate("BIGINT", top_category_id, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_integer,
            {"12": 12, "+12.0": 12, "-007": -7, "9007199254740993.0": 2**53 + 1},
            [
                "12.5",
                "12.",
                "1e3",
                " 12",
                "12\n",
                "１２",
                "9223372036854775808",
                "0x1F",
            ],
        ),
        (
            parse_decimal,
            {"1.5": 1.5, "-.5": -0.5, "5.": 5.0, "1.2e+2": 120.0},
            ["1,5", "inf", "Infinity", "1e999", "5f", "0x1p3", " 5", "--", "."],
        ),
        (
            parse_iso_day,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2025-02-29",
                "2025-5-17",
                "2025-05-17 ",
                "2025-05-17T01",
                "0000-01-01",
                "20250517",
            ],
        ),
        (
            parse_compact_day,
            {"20250517": date(2025, 5, 17)},
            ["20251340", "202505", "202505170", ""],
        ),
        (
            null_if_missing,
            {" NA": " NA", "none": "none", " ": " "},
            ["", "NULL", "#N/A N/A", "-1.#QNAN", None],
        ),
    ],
)
def test_fields_are_parsed_strictly(evaluate, parse, readable, unreadable):
    assert evaluate("STRING", parse, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_split_fields_matches_csv_module(evaluate):
    def parse_with_csv_module(line: str) -> list[str] | None:
        records = list(csv.reader([line + "\n", "next line"]))
        return records[0] if len(records) == 2 else None

    rng = random.Random(1)
    lines = [
        "".join(rng.choices('"",,a 米\\$', k=rng.randint(1, 9))) for _ in range(3000)
    ]
    actual = evaluate(
        "STRING", lambda line: F.transform(split_fields(line), unquote), lines
    )
    assert actual == list(map(parse_with_csv_module, lines))


def test_flags_invalid_and_late_quotes(spark):
    quotes = [
        make_quote(1, 1, 5.0, received_at=datetime(2025, 5, 18, 0, 59, 59, 999999)),
        make_quote(1, None, 5.0, received_at=datetime(2025, 5, 18, 1)),
        *(make_quote(1, 1, price) for price in (None, 0.0, math.nan, math.inf)),
    ]
    flags_df = (
        make_quotes_df(spark, quotes)
        .orderBy("quote_id")
        .select(is_valid_quote(), is_late())
    )
    assert flags_df.collect() == [(True, False), (False, True), *[(False, False)] * 4]


@pytest.mark.parametrize(
    ("values", "median"), [([], None), ([3], 3), ([9, 1], 5), ([9, 1, 2], 2)]
)
def test_median_of_array(spark, values, median):
    assert (
        spark.range(1)
        .select(median_of_array(F.lit(values).cast("array<double>")))
        .first()[0]
        == median
    )
