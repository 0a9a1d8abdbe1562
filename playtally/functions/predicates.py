"""Multi-column predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. As a filter, this drops rows where any condition is null."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return all_of(F.isnotnull(column) for column in columns)
