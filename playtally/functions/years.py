"""Column expressions for release years.

The predicates compare the column directly with date literals, which allows predicate pushdown on stored typed
tables. On landed string columns, only `may_be_year` is pushed down.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_year(date_col: Column) -> Column:
    """Truncate a date to 1 January of its year."""
    return F.trunc(date_col, "year")


def format_year(date_col: Column) -> Column:
    """Format a date as a four-digit year."""
    return F.date_format(date_col, "yyyy")


def year_start(year: int) -> Column:
    """Return a date literal for 1 January of ``year``."""
    return F.lit(date(year, 1, 1).isoformat()).cast("date")


def in_year(release_year: Column, year: int) -> Column:
    """Check whether a date already truncated to 1 January is in ``year``."""
    return release_year.eqNullSafe(year_start(year))


def may_be_year(text: Column, year: int) -> Column:
    """Check whether a landed string contains the four-digit ``year``, as any date in that year must."""
    return text.contains(f"{year:04d}")


def since_year(date_col: Column, year: int) -> Column:
    """Check whether the date is in ``year`` or later."""
    return date_col >= year_start(year)


def date_contains(date_col: Column, text: str) -> Column:
    """Check whether the date, formatted as ``yyyy-mm-dd``, contains ``text``. Use `in_year` to match a full year."""
    return date_col.cast("string").contains(text)
