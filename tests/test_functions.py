"""Tests for year, measure and label column expressions."""

from datetime import date

from pyspark.sql import functions as F

from playtally.functions.labels import normalize_label, lookup, trim_to_null
from playtally.functions.measures import group_total, row_sum_skip_nulls, ratio, row_sum
from playtally.functions.predicates import all_of, all_not_null
from playtally.functions.years import (
    date_contains,
    format_year,
    in_year,
    since_year,
    truncate_to_year,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import create_dataframe


def test_year_functions(spark):
    dates_df = create_dataframe(
        spark,
        [(date(2009, 12, 31),), (date(2010, 1, 1),), (date(98, 5, 5),), (None,)],
        "day date",
    )
    day = F.col("day")
    year = truncate_to_year(day)
    result_df = dates_df.select(
        year,
        format_year(day),
        in_year(year, 2009),
        since_year(day, 2010),
        date_contains(day, "-12-"),
    )
    assert collect_tuples(result_df) == [
        (date(2009, 1, 1), "2009", True, False, True),
        (date(2010, 1, 1), "2010", False, True, False),
        (date(98, 1, 1), "0098", False, False, False),
        (None, None, False, None, None),
    ]


def test_sum_functions_differ_in_null_handling(spark):
    df = create_dataframe(
        spark, [("a", 1, 2), ("a", 4, None), ("b", 8, None)], "key string, x int, y int"
    )
    columns = ["x", "y"]
    totals_df = df.groupBy("key").agg(
        F.sum(row_sum(columns)),
        group_total(columns),
        F.sum(row_sum_skip_nulls(columns)),
    )
    assert_same_rows(totals_df, [("a", 3, 7, 7), ("b", None, None, 8)])


def test_ratio_returns_null_for_zero_denominator_or_null_input(spark):
    df = create_dataframe(spark, [(1, 4), (1, 0), (None, 2), (1, None)], "x int, y int")
    assert collect_tuples(df.select(ratio(F.col("x"), F.col("y")))) == [
        (0.25,),
        (None,),
        (None,),
        (None,),
    ]


def test_null_predicate_filters_out_row(spark):
    df = create_dataframe(spark, [(1, 1), (1, None), (0, 1)], "x int, y int")
    assert collect_tuples(df.filter(all_of([F.col("x") == 1, F.col("y") == 1]))) == [
        (1, 1)
    ]
    assert collect_tuples(df.filter(all_not_null("x", "y"))) == [(1, 1), (0, 1)]


def test_label_functions(spark):
    labels_df = create_dataframe(
        spark, [("Wii",), (" É A\xa0b\t",), (" \n",), (None,)], "label string"
    )
    label = F.col("label")
    result_df = labels_df.select(
        normalize_label(label),
        trim_to_null(label),
        lookup(label, {"Wii": "blue"}),
        lookup(label, {}),
    )
    assert collect_tuples(result_df) == [
        ("wii", "Wii", "blue", None),
        ("Éa\xa0b\t", "É A\xa0b", None, None),
        ("\n", None, None, None),
        (None, None, None, None),
    ]
