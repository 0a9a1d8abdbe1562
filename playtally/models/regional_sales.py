"""Estimate a release's sales in one region from its sales in the others."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.measures import row_sum
from playtally.functions.predicates import all_not_null
from playtally.functions.years import since_year
from playtally.operators.reshaping import filter_without_pushdown
from playtally.schema import REGIONS

# In millions. The floor keeps the weight finite for releases with near-zero sales. The ceiling caps a
# release's influence, so a single outlier cannot dominate the fit.
_SIZE_FLOOR, _SIZE_CEILING = 0.05, 10.0


def fit(history: DataFrame, target: str) -> dict[str, float]:
    """Regress ``target`` on the other regions and return their coefficients, all 0 if ``history`` is empty.

    Uses weighted least squares with no intercept. Errors grow with a release's total sales, so each row is
    weighted by the inverse of that total. Spark aggregates the normal equations in one pass, and only those
    twelve values are collected.
    """
    features = [region for region in REGIONS if region != target]
    sales_cols = {region: F.col(region).cast("double") for region in REGIONS}
    # The size is null if any region is null, which excludes the row from every sum.
    size = row_sum(map(F.abs, sales_cols.values())) + _SIZE_FLOOR
    weighted = history.withColumn(
        "weight", F.least(size, F.lit(_SIZE_CEILING)) / (size * size)
    )
    moments = [
        F.coalesce(
            F.sum(F.col("weight") * sales_cols[first] * sales_cols[second]), F.lit(0.0)
        )
        for first in features
        for second in (*features, target)
    ]
    equations = np.array(weighted.agg(*moments).first()).reshape(len(features), -1)
    coefficients = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0]
    # Round so that results are reproducible regardless of floating-point summation order.
    return dict(zip(features, coefficients.round(8).tolist()))


def predict_sales(coefficients: Mapping[str, float]) -> Column:
    """Return the predicted sales, floored at 0. Null regional sales are treated as 0."""
    terms = (
        F.coalesce(region, F.lit(0.0)) * coefficient
        for region, coefficient in coefficients.items()
    )
    return F.greatest(row_sum(terms), F.lit(0.0))


def backtest(sales: DataFrame, target: str, split_year: int) -> DataFrame:
    """Train on releases before ``split_year`` and predict those from then on, skipping rows with a null region."""
    is_recent = since_year(F.col("year"), split_year)
    prediction = predict_sales(fit(sales.filter(~is_recent), target)).alias(
        f"estimated_{target}"
    )
    holdout = filter_without_pushdown(sales.filter(is_recent), all_not_null(*REGIONS))
    return holdout.select("name", "platform", "year", target, prediction)
