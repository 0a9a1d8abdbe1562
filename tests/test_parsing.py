"""Tests for parsing numbers and dates from strings. The malformed values are synthetic."""

import re
import string
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playtally.functions.parsing import to_date, to_decimal, to_double, to_int
from tests.compare import collect_tuples
from tests.samples import create_dataframe


def read(spark, parser, texts):
    df = create_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(1)
    return dict(collect_tuples(df.select("text", parser(F.col("text")))))


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_cast_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


@pytest.mark.usefixtures("either_cast_mode")
def test_to_int(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "-0": 0,
        " \t007\r\n": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        "1.0",
        "#7",
        "1e2",
        "2147483648",
        "- 1",
        "1 2",
        "٧",
        "7\x00",
        "\xa07",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read(spark, to_int, expected) == expected


@pytest.mark.usefixtures("either_cast_mode")
def test_to_date(spark):
    valid = {
        "2009": date(2009, 1, 1),
        " 2009-07\x0b": date(2009, 7, 1),
        "2012-02-29": date(2012, 2, 29),
        "0001": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "N/A",
        "98",
        "0000",
        "2009.0",
        "2011-02-30",
        "2009-7",
        "+2009",
        "20091",
        "2009-01-01 9:00",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read(spark, to_date, expected) == expected


@pytest.mark.usefixtures("either_cast_mode")
def test_to_decimal(spark):
    valid = {
        "0": "0",
        "2.": "2",
        ".5": "0.5",
        " +0.10\n": "0.1",
        "1.3E-01": "0.13",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "1.005": "1.01",
        "0.00499999999999999999999": "0",
        "0e99": "0",
        "1e-999999999": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "NaN",
        "Infinity",
        "<0.01",
        "0,25",
        "1.2.3",
        "1d",
        "0x1",
        "１",
        "\x001",
    ]
    out_of_range = [
        "1e16",
        "-1e16",
        "9999999999999999.995",
        "1e999999999",
        "1e2147483647",
        "1e99999999999",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid + out_of_range
    )
    assert read(spark, to_decimal, expected) == expected


def test_parses_custom_scale_decimals_and_doubles(spark):
    assert read(spark, lambda text: to_decimal(text, DecimalType(18, 4)), ["5e-5"]) == {
        "5e-5": Decimal("0.0001")
    }
    assert read(spark, to_double, ["0.125", "NaN", "1f"]) == {
        "0.125": 0.125,
        "NaN": None,
        "1f": None,
    }


def parse_reference_decimal(text):
    text = text.strip(string.whitespace)
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        or abs(float(text)) >= 1e16
    ):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=40))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("0015599..eE+- \td", max_size=7), min_size=50, max_size=200)
)
def test_to_decimal_matches_python_decimal(spark, texts):
    assert read(spark, to_decimal, texts) == {
        text: parse_reference_decimal(text) for text in texts
    }
