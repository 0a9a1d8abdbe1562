"""Arithmetic on sales measures.

The two kinds of total handle nulls differently. `row_sum` is null if any input is null. `group_total` sums
each column over the group first, so a row with a null in one column still contributes its other values.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.predicates import all_of


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Sum columns row-wise, returning null if any value is null."""
    return reduce(
        operator.add,
        (F.col(column) if isinstance(column, str) else column for column in columns),
    )


def row_sum_skip_nulls(columns: Iterable[Column | str]) -> Column:
    """Sum columns row-wise, treating nulls as zero."""
    zero = F.lit(0)
    return row_sum(F.coalesce(column, zero) for column in columns)


def group_total(columns: Sequence[Column | str]) -> Column:
    """Aggregate the columns into one total per group, skipping nulls. Return null if any column is entirely null."""
    # Decimal sums are expensive and counts are cheap, so use a single sum for all columns.
    return F.when(
        all_of(F.count(column) > 0 for column in columns),
        F.sum(row_sum_skip_nulls(columns)),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
