"""How much better or worse the same title sells on each platform.

The model is ``ln(sales) = title effect + platform effect``, fitted by least squares. Whatever the platform
effects are, a title's best effect is the mean of what they leave over, so the titles drop out and one
equation per platform remains. Both solvers return its solution of least row-weighted norm. That is the one
in which effects average 0, weighted by rows, within each set of platforms that titles connect.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.predicates import all_not_null
from playtally.operators.joins import attach_aggregates, left_join
from playtally.sources.scratch import materialize

# Up to this many platforms, the equations fit in an 8 MB matrix and are solved directly.
MAX_DIRECT_PLATFORMS = 1_000
_TOLERANCE = 1e-11


def platform_lift(
    sales: DataFrame, max_direct_platforms: int = MAX_DIRECT_PLATFORMS
) -> DataFrame:
    """Per platform: ``row_count``, its releases with positive sales, and ``lift``, the factor it brings."""
    # The logarithm is null unless the sales are positive.
    log_sales = F.log(F.col("global_sales").cast("double"))
    grouped = (
        sales.filter(all_not_null("name", "platform"))
        .select("name", "platform", log_sales.alias("value"))
        .groupBy("name", "platform")
        .agg(F.count("value").alias("rows"), F.sum("value").alias("value"))
    )
    releases = materialize(grouped.filter(F.col("rows") > 0), "releases")
    platforms = releases.groupBy("platform").agg(
        F.sum("rows").alias("row_count"), F.sum("value").alias("value")
    )

    few = platforms.limit(max_direct_platforms + 1).toArrow()
    if few.num_rows <= max_direct_platforms:
        effects = _solve_directly(releases, few)
    else:
        effects = _solve_by_conjugate_gradients(releases, platforms)
    return effects.select("platform", "row_count", F.exp("effect").alias("lift"))


def _solve_directly(releases: DataFrame, platforms: pa.Table) -> DataFrame:
    index = {
        platform: number
        for number, platform in enumerate(platforms["platform"].to_pylist())
    }
    coupling = np.zeros((len(index), len(index)))
    unexplained = platforms["value"].to_numpy().copy()
    for cell in _normal_equations(releases).collect():
        if cell.first == cell.second:
            unexplained[index[cell.first]] -= cell.explained
        else:
            coupling[index[cell.first], index[cell.second]] = cell.coupling

    scale = 1 / np.sqrt(platforms["row_count"].to_numpy())
    matrix = (np.diag(coupling.sum(axis=1)) - coupling) * np.outer(scale, scale)
    effects = scale * (
        np.linalg.pinv(matrix, rcond=1e-13, hermitian=True) @ (scale * unexplained)
    )
    return releases.sparkSession.createDataFrame(
        platforms.append_column("effect", pa.array(effects))
    )


def _normal_equations(releases: DataFrame) -> DataFrame:
    """The matrix cells: how tightly titles tie two platforms, and what the titles' means explain of the first.

    A title's line-up is no longer than the checked number of platforms. Titles with the same line-up are
    summed first, so that cells are spelled out per distinct line-up and not per title.
    """
    titles = releases.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("platform", "rows"))).alias("line_up"),
        F.sum("rows").alias("rows"),
        F.sum("value").alias("value"),
    )
    line_ups = titles.groupBy("line_up").agg(
        F.sum(1 / F.col("rows")).alias("weight"),
        F.sum(F.col("value") / F.col("rows")).alias("means"),
    )
    return (
        line_ups.select("*", F.inline("line_up").alias("first", "first_rows"))
        .select("*", F.inline("line_up").alias("second", "second_rows"))
        .groupBy("first", "second")
        .agg(
            F.sum(F.col("weight") * F.col("first_rows") * F.col("second_rows")).alias(
                "coupling"
            ),
            F.sum(F.col("means") * F.col("first_rows")).alias("explained"),
        )
    )


def _solve_by_conjugate_gradients(
    releases: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Every vector is a column of a table with one row per platform; only dot products are collected."""
    residual = F.col("residual")
    direction = F.col("direction")
    image = F.col("image")
    scaled = residual / F.col("row_count")

    start = platforms.drop("value").join(
        _sum_demeaned_by_platform(releases, "residual"), "platform"
    )
    state = materialize(
        start.withColumns({"effect": F.lit(0.0), "direction": scaled}), "effects"
    )
    error, rows, unknowns = state.agg(
        F.sum(residual * scaled), F.sum("row_count"), F.count("*")
    ).first()

    # Exact arithmetic would need one step per unknown at most; rounding may cost some more.
    for _ in range(2 * unknowns + 10):
        if error <= _TOLERANCE**2 * rows:
            return state
        moved = left_join(releases, state.select("platform", "direction"), ["platform"])
        images = _sum_demeaned_by_platform(
            moved.withColumn("value", F.col("rows") * direction), "image"
        )
        state = materialize(state.join(images, "platform"), "effects")
        step = error / state.agg(F.sum(direction * image)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * image,
            }
        )
        error, last_error = state.agg(F.sum(residual * scaled)).first()[0], error
        state = state.withColumn(
            "direction", scaled + (error / last_error) * direction
        ).drop("image")
    raise RuntimeError("the platform effects did not converge")


def _sum_demeaned_by_platform(releases: DataFrame, out: str) -> DataFrame:
    """Per platform, the sum of its rows' values once each title's mean is taken off."""
    centred = attach_aggregates(
        releases, ["name"], {"mean": F.sum("value") / F.sum("rows")}
    )
    return centred.groupBy("platform").agg(
        F.sum(F.col("value") - F.col("rows") * F.col("mean")).alias(out)
    )
