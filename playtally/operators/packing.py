"""Pack columns to reduce shuffle size, since each column takes eight bytes however small its value."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class Packing(NamedTuple):
    """A lossless column encoding: ``packed`` expressions encode the columns and ``restored`` ones decode them.

    Packed rows are range-partitioned by the ``range_keys`` of the restored columns, which may tie where the columns
    differ. ``lead`` is a bigint sort prefix that is consistent with the sort order and resolves most comparisons.
    """

    packed: Mapping[str, Column]
    restored: Mapping[str, Column]
    range_keys: Mapping[str, Column]
    lead: Column

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the restorable columns with the packed columns."""
        return df.withColumns(dict(self.packed)).drop(*self.restored)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Undo `pack`. The restored columns come last."""
        return df.withColumns(dict(self.restored)).drop(*self.packed)
