import re
import unicodedata
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.functions.dates import format_date, monday_of, parse_date
from starloom.functions.numbers import (
    parse_number,
    parse_whole_number,
    to_nullable_double,
    to_nullable_int,
)
from starloom.functions.text import name_key
from starloom.functions.values import is_identifier, key_hash, sentinel_to_null
from starloom.sources.tables import create_small_df
from tests.tables import INF, NAN

DAY = date(2023, 1, 15)


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values of a given type."""

    def evaluate(func, dtype: str, values) -> list:
        df = create_small_df(spark, [(value,) for value in values], f"cell {dtype}")
        return df.select(func(F.col("cell"))).toArrow()[0].to_pylist()

    return evaluate


def test_parse_date_accepts_default_formats(apply):
    inputs = ["20230115", "20230115.0", "2023-01-15", "2023-01-15 23:59:59"]
    assert apply(parse_date, "string", inputs) == [DAY] * 4


def test_parse_date_returns_null_for_invalid_strings(apply):
    inputs = [
        *[
            None,
            "",
            "abc",
            "45000",
            "2023115",
            "15/01/2023",
            "2023-1-15",
            "20230115.00",
        ],
        *[" 20230115", "20230115 ", "20230115\n", "２０２３０１１５", "+2023-01-15"],
        *["20230230", "2023-02-29", "20231301", "00000101"],
        *[
            "2023-01-15 24:00:00",
            "2023-01-15 10:00:60",
            "2023-01-15T10:00:00",
            "2023-01-15 10:00",
        ],
    ]
    assert apply(parse_date, "string", inputs) == [None] * len(inputs)


def test_parse_date_handles_calendar_edge_cases(apply):
    dates = [
        date.min,
        date(1582, 10, 10),
        date(2011, 12, 30),
        date(2024, 2, 29),
        date.max,
    ]
    assert apply(parse_date, "string", [day.isoformat() for day in dates]) == dates


@pytest.mark.parametrize(
    "cell",
    [
        "20230115L",
        "20230115.0D",
        "20230115.000BD",
        "DATE '2023-01-15'",
        "TIMESTAMP_NTZ '2023-01-15 23:00:00.5'",
        "TIMESTAMP '2023-01-15 00:00:00.5'",
    ],
)
def test_parse_date_accepts_numeric_and_temporal_types(spark, cell):
    assert spark.range(1).select(parse_date(expr(cell))).first()[0] == DAY


def test_parse_date_falls_back_to_extra_formats(apply):
    inputs = ["15/01/2023", "20230115", "30/02/2023"]
    assert apply(lambda col: parse_date(col, ["dd/MM/yyyy"]), "string", inputs) == [
        DAY,
        DAY,
        None,
    ]


def test_format_date_uses_iso_format(apply):
    assert apply(format_date, "date", [DAY, date.min, None]) == [
        "2023-01-15",
        "0001-01-01",
        None,
    ]


def test_weeks_begin_on_monday(apply):
    monday = date(2023, 1, 9)
    assert apply(monday_of, "date", [monday, DAY]) == [monday, monday]


@pytest.mark.parametrize(
    ("kind", "cells", "expected"),
    [
        ("bigint", [88881231, 1, None], [None, 1, None]),
        ("double", [88881231.0, 0.5], [None, 0.5]),
        ("string", ["88881231", "88881231.0", "abc"], [None, None, "abc"]),
    ],
)
def test_sentinel_to_null_handles_numeric_and_string_types(
    apply, kind, cells, expected
):
    assert apply(lambda col: sentinel_to_null(col, 88881231), kind, cells) == expected


def test_parse_number_accepts_only_decimal_and_scientific_notation(apply):
    valid = {"1": 1.0, "-1.": -1.0, "+.5": 0.5, "2E3": 2000.0, "007": 7.0, "1e999": INF}
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "1,5",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        ".",
        "1e",
        "٣",
    ]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert apply(parse_number, "string", [*valid, *invalid]) == expected


def test_parse_whole_number_preserves_64_bit_precision(apply):
    expected = {
        "2.0": 2,
        "2e3": 2000,
        "-0": 0,
        "0e999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9007199254740992.5": None,
        "2.5": None,
        "1e-30": None,
        "1e999": None,
        "1.99999999999999999999": None,
        "2.00000000000000000001": None,
        "1e-400": None,
        "2." + "0" * 60: 2,
        "1" + "0" * 60 + "e-59": 10,
        "-.00250e4": -25,
        "250e-2": None,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        "+007": 7,
    }
    assert apply(parse_whole_number, "string", expected) == list(expected.values())


def test_to_nullable_int_casts_integral_doubles_and_maps_nan_to_null(apply):
    inputs = [2.0, -0.0, NAN, None, -(2.0**63), 2.0**62]
    expected = [2, 0, None, None, -(2**63), 2**62]
    actual = apply(
        lambda col: to_nullable_int(col, "double", "n_ejes"), "double", inputs
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("kind", "cell"),
    [("double", 2.5), ("double", INF), ("double", 2.0**63), ("string", "abc")],
)
def test_to_nullable_int_raises_with_column_name_on_invalid_value(apply, kind, cell):
    with pytest.raises(PySparkException, match="n_ejes is not a whole number"):
        apply(lambda col: to_nullable_int(col, kind, "n_ejes"), kind, [cell])


def test_to_nullable_double_raises_on_non_numeric_string(apply):
    with pytest.raises(PySparkException, match="alto is not a number: tall"):
        apply(
            lambda col: to_nullable_double(col, "string", "alto"),
            "string",
            ["3.5", "tall"],
        )


def test_is_identifier_rejects_placeholders(apply):
    inputs = ["A-100", "S/N", "00000000", "", None]
    assert apply(lambda _: is_identifier("cell"), "string", inputs) == [
        True,
        *[False] * 4,
    ]


def test_key_hash_distinguishes_null_positions(spark):
    keys_df = create_small_df(
        spark, [("x", None), (None, "x"), ("x", "")], "a string, b string"
    )
    assert keys_df.select(key_hash(["a", "b"])).distinct().count() == 3


def test_name_key_matches_unicode_decomposition(apply):
    unicode_chars = "".join(
        chr(code) for code in range(1, 0x20000) if not 0xD800 <= code < 0xE000
    )
    names = ["Camión  S.A.", "Straße ﬁ", "...", unicode_chars]
    keys = [
        re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", n)).upper()
        for n in names
    ]
    assert apply(name_key, "string", names) == [key or None for key in keys]
