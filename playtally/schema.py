"""Column names and schemas of the sales tables.

A *title* is a ``name`` and a *release* is a title on a platform. Rows pass through four stages:

landed
    The eleven raw columns of a delivery, all strings.
typed
    Values are cast to numbers and dates; unparseable values become null.
repaired
    ``year`` is truncated to 1 January and ``global_sales`` is the sum of regional sales.
curated
    ``rank`` is recomputed and four group total columns are added.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REGIONS = ("na_sales", "eu_sales", "jp_sales", "other_sales")
MEASURES = (*REGIONS, "global_sales")
LABELS = ("name", "platform", "genre", "publisher")
RELEASE_KEY = ("name", "platform")
COLUMNS = ("rank", "name", "platform", "year", "genre", "publisher", *MEASURES)

# Maps each dimension to its group total column in the curated table.
GROUP_TOTAL_COLUMNS = {
    "name": "game_total_sales",
    "publisher": "publisher_total_sales",
    "platform": "platform_total_sales",
    "genre": "genre_total_sales",
}

# Sales (in millions) use decimals so that sums and ties do not depend on the order of
# addition. They are cast to double only on output.
SALES_TYPE = DecimalType(18, 2)
# Each of the three additions in a row total adds one digit of precision.
ROW_TOTAL_TYPE = DecimalType(21, 2)


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_STRING_TYPES = dict.fromkeys(COLUMNS, StringType())
_PARSED_TYPES = (
    _STRING_TYPES
    | {"rank": IntegerType(), "year": DateType()}
    | dict.fromkeys(MEASURES, DoubleType())
)

LANDED_SCHEMA = _build_schema(_STRING_TYPES)
PUBLISHED_SCHEMA = _build_schema(_PARSED_TYPES)
REPAIRED_SCHEMA = _build_schema(
    _PARSED_TYPES
    | dict.fromkeys(REGIONS, SALES_TYPE)
    | {"global_sales": ROW_TOTAL_TYPE}
)
EXPORT_SCHEMA = _build_schema(
    _PARSED_TYPES
    | {"rank": LongType()}
    | dict.fromkeys(GROUP_TOTAL_COLUMNS.values(), DoubleType())
)
MERGED_SCHEMA = _build_schema(
    _STRING_TYPES
    | {
        "revision_id": LongType(),
        "revised_at": TimestampNTZType(),
        "change_kind": StringType(),
    }
)
LINE_SCHEMA = _build_schema(
    {"line_id": LongType(), "file_id": LongType(), "line": StringType()}
)
PALETTE_SCHEMA = _build_schema({"platform": StringType(), "color": StringType()})
TRANSLATION_SCHEMA = _build_schema(
    {"name": StringType(), "original_name": StringType()}
)
REVISION_SCHEMA = _build_schema(
    {
        "revision_id": LongType(),
        "revised_at": TimestampNTZType(),
        "received_at": TimestampNTZType(),
        "change_kind": StringType(),
    }
    | _STRING_TYPES
)
