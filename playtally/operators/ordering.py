"""Sort orders as plain values, reusable across sorts, windows and threshold filters."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SortKey(NamedTuple):
    """One column of a sort order. Strings sort by code point."""

    column: str
    descending: bool = False
    nulls_first: bool = False


Order = Sequence[SortKey]

_SORT_FUNCTIONS = {
    (False, False): F.asc_nulls_last,
    (False, True): F.asc_nulls_first,
    (True, False): F.desc_nulls_last,
    (True, True): F.desc_nulls_first,
}


def ascending(*columns: str) -> list[SortKey]:
    """Build an ascending sort order on ``columns``, with nulls last."""
    return [SortKey(column) for column in columns]


def descending_by(column: str, *tiebreakers: str) -> list[SortKey]:
    """Build a sort order on ``column`` descending, then ``tiebreakers`` ascending, all with nulls last."""
    return [SortKey(column, descending=True), *ascending(*tiebreakers)]


def sort_columns(
    order: Order, computed_cols: Mapping[str, Column] | None = None
) -> list[Column]:
    """Convert ``order`` to ``orderBy`` arguments. ``computed_cols`` supplies expressions for missing columns."""
    columns = computed_cols or {}
    return [
        _SORT_FUNCTIONS[key.descending, key.nulls_first](
            columns.get(key.column, key.column)
        )
        for key in order
    ]
