"""Tests for the plan that applies revisions to a large landed table. The titles are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playtally.plans.revisions import apply_revisions
from playtally.sources.scratch import materialize
from tests.compare import collect_tuples
from tests.samples import landed, sale


@pytest.mark.usefixtures("as_if_large")
def test_unrevised_rows_are_not_shuffled(spark):
    materialized_df = materialize(
        landed(spark, [sale(f"Title {number}") for number in range(200)]).coalesce(1),
        "sales",
    )
    delete_metadata = {
        "revision_id": F.lit(1),
        "revised_at": F.lit(datetime(2021, 1, 1)),
        "change_kind": F.lit("delete"),
    }
    revised_df = apply_revisions(
        materialized_df, landed(spark, [sale("Title 0")]).withColumns(delete_metadata)
    )
    names, partition_ids = zip(
        *collect_tuples(revised_df.select("name", F.spark_partition_id()))
    )
    assert sorted(names) == sorted(f"Title {number}" for number in range(1, 200))
    assert len(set(partition_ids)) == 1
