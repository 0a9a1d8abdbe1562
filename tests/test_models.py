"""Tests for the models against a dense least squares reference, held-out rows and degenerate input."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtally.models import hits, regional_sales, taste
from playtally.models.platform_lift import platform_lift
from playtally.models.release_year import estimate_years
from playtally.models.taste import SHARES, taste_clusters
from playtally.operators.reshaping import cast_decimals_to_double
from playtally.queries import models
from playtally.queries.inputs import read_repaired_sales
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import create_cleaned_dataframe, sale


def to_pandas(df):
    return cast_decimals_to_double(df).toArrow().to_pandas()


def compute_lifts_by_dense_least_squares(sales_df):
    """Regress log sales on one-hot titles and platforms, centring platform effects per connected component."""
    sales_pdf = (
        to_pandas(sales_df)
        .dropna(subset=["name", "platform"])
        .query("global_sales > 0")
    )
    platforms = pd.get_dummies(sales_pdf.platform, dtype=float)
    titles = pd.get_dummies(sales_pdf.name, dtype=float)
    effects = np.linalg.lstsq(
        np.hstack([platforms, titles]), np.log(sales_pdf.global_sales)
    )[0][: platforms.shape[1]]
    incidence = platforms.values.T @ titles.values
    connected = np.linalg.matrix_power(incidence @ incidence.T > 0, len(effects))
    weights = connected * platforms.sum().values
    lifts = np.exp(effects - weights @ effects / weights.sum(axis=1))
    return {
        name: (platforms[name].sum(), pytest.approx(lift, rel=1e-8))
        for name, lift in zip(platforms, lifts)
    }


def collect_lifts(lifts_df):
    return {
        platform: (count, lift) for platform, count, lift in collect_tuples(lifts_df)
    }


@pytest.mark.parametrize("folder", ["data_dir", "messy_dir"])
def test_platform_lift_matches_least_squares_solution(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = compute_lifts_by_dense_least_squares(read_repaired_sales(spark, folder))
    assert collect_lifts(models.platform_sales_lift(spark, folder)) == expected


@pytest.mark.parametrize("max_direct_platforms", [100, 0], ids=["direct", "iterative"])
def test_platform_lift_handles_chains_and_disconnected_components(
    spark, max_direct_platforms
):
    rng = random.Random(4)
    title_platforms = ["AB"] * 30 + ["BC", "CD", "DDE", "XY", "XXY", "Z", "ZZ"]
    rows = [
        sale(f"Title {n}", code, rng.randint(1, 900) / 100)
        for n, codes in enumerate(title_platforms)
        for code in codes
    ]
    invalid_rows = [
        sale("Title 0", "Z", 0),
        sale("Title 1", "X", -1),
        sale(None, "A"),
        sale("Title 2", None),
    ]
    sales_df = create_cleaned_dataframe(spark, rows + invalid_rows)
    assert collect_lifts(
        platform_lift(sales_df, max_direct_platforms)
    ) == compute_lifts_by_dense_least_squares(sales_df)


@pytest.mark.parametrize(
    ("folder", "most_spread_left"), [("larger_data_dir", 0.1), ("messy_dir", 0.6)]
)
def test_taste_clusters_converge_with_low_within_cluster_variance(
    spark, request, folder, most_spread_left
):
    titles_pdf = to_pandas(
        models.regional_taste_clusters(spark, request.getfixturevalue(folder))
    )
    points = titles_pdf[list(SHARES)].values
    centroids = titles_pdf.groupby("cluster")[list(SHARES)].mean()
    assert titles_pdf.name.is_unique and list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(points.sum(axis=1), 1) and points.min() >= 0
    distances = ((points[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), titles_pdf.cluster]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert (
        assigned_distances.sum()
        <= most_spread_left * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("mixes", [1, 2, 4])
def test_nearly_equal_regional_shares_form_separate_clusters(spark, mixes):
    rows = [
        sale(f"Title {n}", total=1_000, eu_sales=(1 + n % mixes) / 100)
        for n in range(21)
    ]
    invalid_rows = [
        sale("Negative", eu_sales=-0.5),
        sale("Nothing", total=0),
        sale("Gap", jp_sales=None),
        sale(None),
    ]
    titles_pdf = to_pandas(
        taste_clusters(create_cleaned_dataframe(spark, rows + invalid_rows))
    )
    assert len(titles_pdf) == len(rows)
    assert (
        titles_pdf.cluster.nunique()
        == len(titles_pdf.groupby(["eu_share", "cluster"]))
        == mixes
    )


def test_taste_clusters_raise_on_non_convergence(spark, data_dir, monkeypatch):
    monkeypatch.setattr(taste, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        models.regional_taste_clusters(spark, data_dir)


def test_eu_sales_estimates_beat_median_baseline_on_later_releases(
    spark, larger_data_dir
):
    predictions_pdf = to_pandas(models.estimate_eu_sales(spark, larger_data_dir))
    error = predictions_pdf.eu_sales - predictions_pdf.estimated_eu_sales
    baseline_error = predictions_pdf.eu_sales - predictions_pdf.eu_sales.median()
    assert error.abs().mean() <= 0.75 * baseline_error.abs().mean()


def test_backtest_recovers_linear_relationship_from_training_rows_only(spark):
    train_rows = [
        sale("Old", total=na, jp_sales=jp, eu_sales=na / 2 + 2 * jp)
        for na in (1, 2, 7)
        for jp in (0, 3)
    ]
    holdout_rows = [
        sale("New", total=4, jp_sales=1, eu_sales=99, year=2010),
        sale("Refunds", total=-4, year=2011),
    ]
    excluded_rows = [
        sale("Gap", jp_sales=None, eu_sales=50, year=year) for year in (2000, 2010)
    ]
    excluded_rows.append(sale("Undated", year=None))
    result_df = regional_sales.backtest(
        create_cleaned_dataframe(spark, train_rows + holdout_rows + excluded_rows),
        "eu_sales",
        2010,
    )
    assert_same_rows(
        result_df.select("name", "estimated_eu_sales"), [("New", 4.0), ("Refunds", 0.0)]
    )


def test_regional_sales_fit_is_robust_to_single_outlier(spark):
    inliers = [sale("Old", total=4, eu_sales=2)] * 500
    coefficients = regional_sales.fit(
        create_cleaned_dataframe(spark, [*inliers, sale("Typo", total="1e15")]),
        "eu_sales",
    )
    assert coefficients["na_sales"] == pytest.approx(0.5, abs=0.01)


def test_year_estimates_beat_median_baseline_on_held_out_rows(spark, larger_data_dir):
    sales_df = read_repaired_sales(spark, larger_data_dir).withColumn(
        "true_year", F.year("year")
    )
    masked_df = sales_df.withColumn(
        "year", F.when(F.xxhash64("name") > 0, F.col("year"))
    )
    predictions_pdf = to_pandas(
        estimate_years(masked_df).where("known_year IS NULL AND true_year IS NOT NULL")
    )
    error = predictions_pdf.true_year - predictions_pdf.estimated_year
    baseline_error = predictions_pdf.true_year - predictions_pdf.true_year.median()
    assert error.abs().mean() <= 0.55 * baseline_error.abs().mean()


def test_year_estimates_fall_back_to_coarser_groups(spark):
    dated_rows = [
        sale("Dated", "P1", year=year, genre=genre)
        for year, genre in [(1990, "A"), (1992, "A"), (2000, "B")]
    ]
    dated_rows += [sale("Dated", "P2", year=2010)] * 4
    group_keys = [("P1", "A"), ("P1", "B"), ("P9", "A"), (None, None)]
    undated_rows = [
        sale(f"{platform} {genre}", platform, year=None, genre=genre)
        for platform, genre in group_keys
    ]
    estimates_df = estimate_years(
        create_cleaned_dataframe(spark, dated_rows + undated_rows), min_peers=2
    ).where("known_year IS NULL")
    expected = [("P1 A", 1991), ("P1 B", 1992), ("P9 A", 2010), ("None None", 2010)]
    assert_same_rows(estimates_df.select("name", "estimated_year"), expected)


def test_hit_probabilities_meet_auc_threshold_on_later_releases(spark, larger_data_dir):
    predictions_pdf = to_pandas(models.predict_million_sellers(spark, larger_data_dir))
    positive_ranks = predictions_pdf.hit_probability.rank()[predictions_pdf.is_hit]
    num_negatives = (~predictions_pdf.is_hit).sum()
    area_under_curve = (
        positive_ranks.mean() - (len(positive_ranks) + 1) / 2
    ) / num_negatives
    assert area_under_curve >= 0.8


@pytest.mark.usefixtures("as_if_large")
def test_hit_probabilities_have_no_target_leakage(spark):
    train_rows = [sale("Old", total=2, publisher="Big")] * 9 + [
        sale("Old", total=0.5, publisher="Small")
    ] * 9

    def predict_probabilities(total):
        holdout_rows = [
            sale("New", total=total, year=2010, publisher=publisher)
            for publisher in ("Big", "Small", "Unseen", None)
        ]
        return dict(
            collect_tuples(
                hits.backtest(
                    create_cleaned_dataframe(spark, train_rows + holdout_rows), 2010
                ).select("publisher", "hit_probability")
            )
        )

    probabilities = predict_probabilities(0)
    assert probabilities == predict_probabilities(50)
    assert (
        0
        < probabilities["Small"]
        < probabilities["Unseen"]
        == probabilities[None]
        < probabilities["Big"]
        < 1
    )


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (models.estimate_eu_sales, "estimated_eu_sales", 1e18),
        (models.estimate_release_years, "estimated_year", 9999),
        (models.predict_million_sellers, "hit_probability", 1),
        (models.platform_sales_lift, "lift", 1e18),
        (models.regional_taste_clusters, "cluster", 3),
    ],
)
def test_models_handle_messy_and_empty_input(
    spark, messy_dir, empty_dir, query, column, highest
):
    assert to_pandas(query(spark, messy_dir))[column].between(0, highest).all()
    assert query(spark, empty_dir).isEmpty()


def test_predictions_use_defaults_without_training_data(spark):
    sales_df = create_cleaned_dataframe(spark, [sale("First", year=2015)])
    assert (
        regional_sales.backtest(sales_df, "eu_sales", 2010).first().estimated_eu_sales
        == 0
    )
    assert hits.backtest(sales_df, 2010).first().hit_probability == 0.5
    assert (
        estimate_years(create_cleaned_dataframe(spark, [sale("Undated", year=None)]))
        .first()
        .estimated_year
        is None
    )
