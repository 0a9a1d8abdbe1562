"""Tests for the plan that joins titles to their series in a large table. The titles are synthetic."""

import pytest

from playtally.plans.titles import assign_franchises
from tests.compare import assert_same_rows
from tests.samples import create_cleaned_dataframe, sale


@pytest.mark.usefixtures("as_if_large")
def test_assign_franchises_uses_one_shuffle_join(spark, capsys):
    franchises_df = assign_franchises(
        create_cleaned_dataframe(
            spark, map(sale, ["Moss Road", "Moss Road, Lantern Edition", "Solo"])
        )
    )
    franchises_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 1
    assert_same_rows(
        franchises_df.select("name", "series", "derived"),
        [
            ("Moss Road", "mossroad", False),
            ("Moss Road, Lantern Edition", "mossroad", True),
            ("Solo", "solo", False),
        ],
    )
