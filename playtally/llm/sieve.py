"""Bloom-filtered joins that avoid shuffling most documents when only some have a match.

The right side's join keys are hashed into a fixed 8 MB bitmap, which is broadcast. Rows whose bit is unset have no
match and skip the shuffle. The rest go through a regular join, so false positives never affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators import sieve

_PAGES = 2_048


def split_by_bitmap(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may occur in ``lookup`` and those whose key definitely does not.

    ``lookup`` should be a materialised table. If it has more rows than the bitmap has bits, all rows may match.
    """
    return sieve.split_by_bloom_filter(rows, lookup, key, pages=_PAGES)


def join_on_doc_id(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to the materialised table ``annotations`` on ``doc_id``. ``how`` is ``inner`` or ``left``."""
    candidates, unmatched = split_by_bitmap(docs, annotations, "doc_id")
    # Force a sort-merge join: arrays are far larger in memory than on disk, so a broadcast based on file size is unsafe.
    joined = candidates.join(annotations.hint("merge"), "doc_id", how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in the materialised table ``excluded_ids``, preserving all columns."""
    candidates, unmatched = split_by_bitmap(docs, excluded_ids, "doc_id")
    wrapped = candidates.select("doc_id", F.struct("*").alias("row"))
    return (
        wrapped.join(excluded_ids.select("doc_id"), "doc_id", "left_anti")
        .select("row.*")
        .union(unmatched)
    )
