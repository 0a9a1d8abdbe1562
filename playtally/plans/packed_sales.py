"""Compact shuffle encoding for cleaned rows: three labels and the year in one string, regional sales in one bigint.

Values that cannot be packed, such as nulls, labels with a tab and negative or large amounts, fall back to a struct.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from playtally.functions.measures import group_total, row_sum_skip_nulls, row_sum
from playtally.functions.predicates import all_of, all_not_null
from playtally.operators.packing import Packing
from playtally.schema import REGIONS, SALES_TYPE

_PACKED_LABELS = ("publisher", "genre", "platform")
_SEPARATOR = "\t"
_REGION_BITS = 15
_MAX_HUNDREDTHS = 2**_REGION_BITS - 1
# The sort prefix distinguishes totals and ranks up to this magnitude.
_SORT_PREFIX_RANGE = 2**31


def build_sales_packing(sales: DataFrame, crowded: Column) -> Packing:
    """Build the `Packing` used for ranking.

    Rows with the same total, rank and name stay in one partition unless ``crowded`` flags that key as skewed.
    """
    has_sales_type = all(
        sales.schema[region].dataType == SALES_TYPE for region in REGIONS
    )
    in_range = all_of(
        F.col(region).between(0, _MAX_HUNDREDTHS // 100) for region in REGIONS
    )
    can_pack_amounts = F.lit(has_sales_type) & in_range.eqNullSafe(True)
    shifted_amounts = (
        F.shiftleft(_to_hundredths(F.col(region)), _region_bit_offset(region))
        for region in REGIONS
    )
    can_pack_text = all_not_null(*_PACKED_LABELS, "year") & all_of(
        ~F.col(label).contains(_SEPARATOR) for label in _PACKED_LABELS
    )
    packed = {
        "_odd_texts": F.when(~can_pack_text, F.struct(*_PACKED_LABELS, "year")),
        "_odd_figures": F.when(~can_pack_amounts, F.struct(*REGIONS)),
        "_figures": F.when(can_pack_amounts, row_sum(shifted_amounts)),
        "_texts": F.when(
            can_pack_text,
            F.concat_ws(
                _SEPARATOR, *_PACKED_LABELS, F.unix_date("year").cast("string")
            ),
        ),
    }

    dtypes = dict(sales.dtypes)
    text_fields = {
        label: _unpack_text_field(index) for index, label in enumerate(_PACKED_LABELS)
    }
    text_fields["year"] = F.date_from_unix_date(
        _unpack_text_field(len(_PACKED_LABELS)).cast("int")
    )
    tiebreakers = {
        name: F.coalesce(field, f"_odd_texts.{name}")
        for name, field in text_fields.items()
    }
    for region, fallback in zip(REGIONS, _fallback_region_columns()):
        tiebreakers[region] = F.coalesce(
            _from_hundredths(_unpack_hundredths(region)).cast(dtypes[region]), fallback
        )
    total = _from_hundredths(_total_hundredths()).cast(dtypes["global_sales"])
    totals = {"global_sales": F.coalesce(total, row_sum(_fallback_region_columns()))}
    range_keys = totals | {
        name: F.when(crowded, value) for name, value in tiebreakers.items()
    }
    return Packing(
        packed,
        totals | tiebreakers,
        range_keys,
        _sort_prefix() if has_sales_type else F.lit(0).cast("bigint"),
    )


def packed_group_total(sales: DataFrame, window: WindowSpec) -> Column:
    """Compute the `group_total` of the regional sales over a ``window`` of packed rows."""
    fallback_columns = _fallback_region_columns()
    packed_hundredths = F.sum(_total_hundredths()).over(window)
    fallback_total = F.sum(
        F.when(all_not_null("_odd_figures"), row_sum_skip_nulls(fallback_columns))
    ).over(window)
    non_null_mask = F.bit_or(
        row_sum(
            F.when(column.isNotNull(), 1 << index).otherwise(0)
            for index, column in enumerate(fallback_columns)
        )
    )
    is_complete = packed_hundredths.isNotNull() | (
        non_null_mask.over(window) == 2 ** len(fallback_columns) - 1
    )
    total_type = sales.select(group_total(REGIONS)).dtypes[0][1]
    return F.when(
        is_complete,
        row_sum_skip_nulls([_from_hundredths(packed_hundredths), fallback_total]),
    ).cast(total_type)


def _sort_prefix() -> Column:
    """Build a sort prefix that orders by total descending, then source rank ascending, with nulls last."""
    limit = F.lit(_SORT_PREFIX_RANGE)
    fallback_hundredths = row_sum(_fallback_region_columns()) * 100
    clamped = (
        F.when(fallback_hundredths > limit, limit)
        .when(fallback_hundredths < -limit, -limit)
        .otherwise(fallback_hundredths.cast("bigint"))
    )
    total = F.coalesce(_total_hundredths(), clamped, -limit - 1)
    rank = F.greatest(F.least("rank", limit - 1), F.lit(0))
    return -total * limit + F.when(F.abs(total) == limit, 0).otherwise(rank)


def _unpack_text_field(index: int) -> Column:
    return F.substring_index(
        F.substring_index("_texts", _SEPARATOR, index + 1), _SEPARATOR, -1
    )


def _fallback_region_columns() -> list[Column]:
    return [F.col("_odd_figures")[region] for region in REGIONS]


def _region_bit_offset(region: str) -> int:
    return REGIONS.index(region) * _REGION_BITS


def _unpack_hundredths(region: str) -> Column:
    return F.shiftright("_figures", _region_bit_offset(region)).bitwiseAND(
        _MAX_HUNDREDTHS
    )


def _total_hundredths() -> Column:
    return row_sum(map(_unpack_hundredths, REGIONS))


def _to_hundredths(amount: Column) -> Column:
    """Convert an amount to integer hundredths. This is exact for amounts small enough to be packed."""
    return F.rint(amount.cast("double") * 100).cast("bigint")


def _from_hundredths(hundredths: Column) -> Column:
    return hundredths * F.expr("0.01")
