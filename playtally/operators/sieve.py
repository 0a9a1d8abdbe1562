"""Bloom filter that reduces the shuffle for joins in which only some rows have a match.

The other side's join keys are hashed into a broadcast bitmap of at most 16 MB. A row whose bit is unset has no
match and skips the shuffle. The rest go through a regular join, so false positives never affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.sources.scratch import materialize

_PAGE_BITS = 32_768
_MAX_PAGES = 4_096
_BITS_PER_KEY = 64


def split_by_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    *keys: str,
    pages: int | None = None,
    reused: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose ``keys`` may occur in ``build_df`` and rows whose keys definitely do not.

    ``build_df`` should be materialized. If it has more rows than the bitmap has bits, every row is a possible match.
    By default the number of 4 KB ``pages`` scales with its row count. Set ``reused`` to materialize the bitmap when
    several jobs read the results.
    """
    build_count = build_df.count()
    pages = pages or min(build_count * _BITS_PER_KEY // _PAGE_BITS + 1, _MAX_PAGES)
    if build_count > pages * _PAGE_BITS:
        return probe_df, probe_df.limit(0)
    positions_df = build_df.select(*_bitmap_position(keys, pages)).distinct()
    bitmap_df = (
        positions_df.repartition("page")
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    bitmap_df = bitmap_df.select("page", _words(F.col("bits")).alias("words"))
    bitmap_df = materialize(bitmap_df, "bitmap") if reused else bitmap_df

    hashed_df = probe_df.select(
        F.struct("*").alias("row"), *_bitmap_position(keys, pages)
    )
    # Words are big-endian, so XOR with 56 reverses the byte index.
    is_set = F.getbit(
        F.get("words", F.shiftright("bit", 6)), (F.col("bit") % 64).bitwiseXOR(56)
    ).eqNullSafe(1)
    joined_df = hashed_df.join(F.broadcast(bitmap_df), "page", "left")
    return joined_df.filter(is_set).select("row.*"), joined_df.filter(~is_set).select(
        "row.*"
    )


def _words(page: Column) -> Column:
    """Split a bitmap page into 64-bit words so one word can be read without copying the whole page."""
    starts = F.sequence(F.lit(1), F.lit(_PAGE_BITS // 8), F.lit(8))
    return F.transform(
        starts,
        lambda start: F.conv(F.hex(page.substr(start, F.lit(8))), 16, -10).cast(
            "bigint"
        ),
    )


def _bitmap_position(keys: Sequence[str], pages: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    page = F.pmod(F.shiftright(key_hash, 32), F.lit(pages))
    bit = F.pmod(key_hash, F.lit(_PAGE_BITS)).cast("int")
    return page.alias("page"), bit.alias("bit")
