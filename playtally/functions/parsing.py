"""Parse landed strings as numbers and dates. Malformed values become null, regardless of ANSI mode.

Spark's casts are more permissive than the source format: they accept non-ASCII digits, control
characters and a time after a date. Values are therefore validated with a regex before casting, which
also avoids an internal exception for every ``N/A``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playtally.schema import SALES_TYPE

_INTEGER = r"^\s*[+-]?\d+\s*\z"
_DATE = r"^\s*(?!0000)\d{4}(?:-\d\d){0,2}\s*\z"
_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Fast path: almost all values match this much cheaper pattern. Java matches listed digits faster than a range.
_PLAIN_NUMBER = r"^[0123456789.]+\z"


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(text.rlike(_INTEGER), text).try_cast("int")


def to_date(text: Column) -> Column:
    """Parse a valid ``yyyy``, ``yyyy-mm`` or ``yyyy-mm-dd`` date. A missing month or day defaults to 1."""
    return F.when(text.rlike(_DATE), text).try_cast("date")


def to_double(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, without rounding."""
    return F.when(text.rlike(_NUMBER), text).try_cast("double")


def to_decimal(text: Column, data_type: DecimalType = SALES_TYPE) -> Column:
    """Parse a number in the `to_double` format as ``data_type``, rounding half away from zero."""
    # Handle extreme exponents first: the cast would reject 0e99 and fail the job on some other values.
    magnitude = F.abs(to_double(text))
    bounded_text = F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)
    parsed = (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .otherwise(bounded_text)
        .try_cast(data_type)
    )
    # Fast path for "0", the most common value because most releases have no sales in some region.
    return F.when(text == "0", F.lit(0).cast(data_type)).otherwise(parsed)
