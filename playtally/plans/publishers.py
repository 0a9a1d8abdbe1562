"""Publisher scorecards, sales growth and forecasts. All functions take cleaned rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.measures import ratio
from playtally.functions.predicates import all_not_null
from playtally.operators.quantiles import weighted_median
from playtally.operators.totals import sum_by


def _yearly_sales(sales: DataFrame) -> DataFrame:
    keys = ["publisher", "year"]
    return sum_by(
        sales.filter(all_not_null(*keys)), keys, {"global_sales": "total_sales"}
    )


def yearly_growth(sales: DataFrame) -> DataFrame:
    """Return sales by publisher and release year, with year-over-year growth and a running total."""
    window = Window.partitionBy("publisher").orderBy("year")
    total = F.col("total_sales")
    previous = F.col("previous_sales")
    is_consecutive_year = F.year(F.lag("year").over(window)) == F.year("year") - 1
    return (
        _yearly_sales(sales)
        .withColumns(
            {
                "previous_sales": F.when(
                    is_consecutive_year, F.lag(total).over(window)
                ),
                "running_sales": F.sum(total).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .withColumn("growth", F.when(previous > 0, ratio(total - previous, previous)))
        .select(
            "publisher",
            "year",
            "total_sales",
            "previous_sales",
            "growth",
            "running_sales",
        )
    )


def trend_forecast(sales: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each publisher's yearly sales and forecast the year after its last observation.

    Years without sales data are excluded from the fit rather than treated as zero.
    """
    observations = _yearly_sales(sales).filter(F.isnotnull("total_sales"))
    year = F.year("year")
    total = F.col("total_sales").cast("double")
    slope = F.regr_slope(total, year)
    next_year = F.max(year) + 1
    return (
        observations.groupBy("publisher")
        .agg(
            F.count("*").alias("year_count"),
            slope.alias("slope"),
            next_year.alias("forecast_year"),
            (F.avg(total) + slope * (next_year - F.avg(year))).alias("forecast_sales"),
        )
        .filter(F.col("year_count") >= min_years)
    )


def build_scorecard(sales: DataFrame) -> DataFrame:
    """Return each publisher's title and platform counts, active years, total and median sales, and best-selling title.

    A single scan pre-aggregates by title, by platform and by sales amount. The title and platform groups are then
    rolled up, so only a publisher's distinct sales amounts have to be processed in one task.
    """
    keys = ["name", "platform", "figure"]
    rows = sales.filter(all_not_null("publisher")).withColumn(
        "figure", F.col("global_sales")
    )
    pre_aggregated = rows.groupingSets(
        [["publisher", key] for key in keys], "publisher", *keys
    ).agg(
        F.count("*").alias("rows"),
        F.sum("global_sales").alias("sales"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    # Keys outside a row's grouping set are null, so the title and platform rows have a null `figure`.
    title_sort_key = F.when(
        all_not_null("name", "sales"), F.struct(-F.col("sales"), "name")
    )
    histogram = pre_aggregated.groupBy("publisher", "figure").agg(
        F.count("name").alias("titles"),
        F.count("platform").alias("platforms"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.min(title_sort_key).alias("best"),
        F.sum(F.when(all_not_null("figure"), F.col("rows"))).alias("rows"),
    )
    metrics = {
        "title_count": F.sum("titles"),
        "platform_count": F.sum("platforms"),
        "first_year": F.min("first_year"),
        "last_year": F.max("last_year"),
        "total_sales": F.sum(F.col("figure") * F.col("rows")),
    }
    aggregates = *(expr.alias(name) for name, expr in metrics.items()), F.min("best")[
        "name"
    ].alias("best_title")
    scorecards = weighted_median(
        histogram, ["publisher"], "figure", "rows", "median_sales", *aggregates
    )
    return scorecards.select("publisher", *metrics, "median_sales", "best_title")
