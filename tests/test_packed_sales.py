"""Tests that packing curated rows for shuffles is lossless. The titles are synthetic."""

import random
import re

import pytest

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans.cleaning import apply_types
from playtally.plans.curation import curate
from playtally.queries.curation_sql import CURATE_SALES_TABLE
from playtally.queries.inputs import typed_sales
from tests.compare import assert_matches_sql
from tests.samples import landed, sale, write_dataset


@pytest.mark.usefixtures("as_if_large")
def test_curate_matches_sql_with_hot_keys_and_packing_overflow(spark, tmp_path):
    rng = random.Random(8)
    labels = ["A", "A", "B", "", "a\tb", "é", None]
    sales_values = [
        "0",
        "0",
        "0",
        "0.29",
        "1.13",
        "327",
        "327.68",
        "-0.01",
        "3e7",
        "4e7",
        "-3e7",
        "-4e7",
        None,
    ]
    rows = [
        sale(
            rng.choice(["Busy", "Busy", None, f"Title {rng.randrange(700)}"]),
            rng.choice(labels),
            rank=rng.choice([None, -(2**31), -1, 0, 1, 2, 2**31 - 1]),
            year=rng.choice(["0001", "1500", "2001-05", "9999", None]),
            **{column: rng.choice(labels) for column in ("genre", "publisher")},
            **{
                region: rng.choice(sales_values)
                for region in ("eu_sales", "jp_sales", "other_sales")
            },
        )
        for _ in range(6_000)
    ]
    dataset_dir = write_dataset(tmp_path, rows)
    assert_matches_sql(
        cast_decimals_to_double(curate(typed_sales(spark, dataset_dir))),
        CURATE_SALES_TABLE,
        dataset_dir,
    )


@pytest.mark.usefixtures("as_if_large")
def test_title_totals_do_not_reshuffle_ranked_rows(spark, capsys):
    curate(
        apply_types(landed(spark, [sale("Moss Road"), sale("Paper Comet")]))
    ).explain()
    assert not re.search(r"hashpartitioning\(\w*name#", capsys.readouterr().out)
