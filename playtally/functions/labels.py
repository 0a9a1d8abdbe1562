"""Column expressions for names, platforms, genres and publishers."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(label: Column) -> Column:
    """Lowercase ASCII letters and remove spaces, leaving all other characters unchanged."""
    return F.translate(label, string.ascii_uppercase + " ", string.ascii_lowercase)


def trim_to_null(label: Column) -> Column:
    """Trim leading and trailing ASCII whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(label, F.lit(string.whitespace)), F.lit(""))


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small static ``mapping``, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.try_element_at(map_col.cast("map<string,string>"), key)
