"""Array literals."""

from collections.abc import Iterable
from numbers import Number

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_array(values: Iterable[Number], element_type: str) -> Column:
    """Build a numeric array literal, sending the values in one JVM call (``lit`` makes one call per element)."""
    serialized = ",".join(map(str, values))
    return (F.split(F.lit(serialized), ",") if serialized else F.array()).cast(
        f"array<{element_type}>"
    )
