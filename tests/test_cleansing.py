"""Tests for the cleansing job against a pure Python reference implementation of its four stages."""

import re
from collections import Counter, defaultdict

import pytest

from playtally.plans.cleaning import apply_types
from playtally.queries.curation import cleanse_sales_catalog
from playtally.schema import COLUMNS, GROUP_TOTAL_COLUMNS, REGIONS
from playtally.sources.dataset import landed_sales
from tests.compare import assert_same_rows
from tests.test_titles import cluster_brute_force


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    groups.pop(None, None)
    return groups.values()


def get_most_common_value(rows, column):
    counts = Counter(row[column] for row in rows if row[column] is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def normalize_label(label):
    return label and re.sub("[A-Z]", lambda match: match[0].lower(), label).replace(
        " ", ""
    )


def sum_or_null(values):
    return None if None in values else sum(values)


def standing(row):
    values = [
        row["global_sales"] and -row["global_sales"],
        *(row[column] for column in COLUMNS),
    ]
    return [(value is None, value) for value in values]


def standardize_labels(rows):
    canonical_names = {
        name: cluster
        for name, cluster, *_ in cluster_brute_force([row["name"] for row in rows])
    }
    for row in rows:
        row["name"] = canonical_names.get(row["name"])
    for column in ("platform", "genre", "publisher"):
        for group in group_rows(
            rows, lambda row, column=column: normalize_label(row[column])
        ):
            canonical_label = get_most_common_value(group, column)
            for row in group:
                row[column] = canonical_label


def fill_missing_years(rows):
    for row in rows:
        null_regions = [region for region in REGIONS if row[region] is None]
        remainder = sum_or_null(
            [
                row["global_sales"],
                *(-row[region] for region in REGIONS if region not in null_regions),
            ]
        )
        if len(null_regions) == 1 and remainder is not None and remainder >= 0:
            row[null_regions[0]] = remainder
        row["global_sales"] = sum_or_null([row[region] for region in REGIONS])
        row["year"] = row["year"] and row["year"].replace(month=1, day=1)
    for title_rows in group_rows(rows, lambda row: row["name"]):
        year = get_most_common_value(title_rows, "year")
        for row in title_rows:
            row["year"] = row["year"] or year


def build_expected_curated_rows(rows):
    release_groups = group_rows(
        rows,
        lambda row: id(row) if None in (key := (row["name"], row["platform"])) else key,
    )
    deduplicated = [
        min(release_rows, key=standing) | {"row_count": len(release_rows)}
        for release_rows in release_groups
    ]
    for group_column, total_column in GROUP_TOTAL_COLUMNS.items():
        for group in group_rows(
            deduplicated, lambda row, group_column=group_column: row[group_column]
        ):
            region_totals = [
                sum_or_null(
                    [row[region] for row in group if row[region] is not None] or [None]
                )
                for region in REGIONS
            ]
            for row in group:
                row[total_column] = sum_or_null(region_totals)
    for rank, row in enumerate(sorted(deduplicated, key=standing), 1):
        measures = map(row.get, [*COLUMNS[6:], *GROUP_TOTAL_COLUMNS.values()])
        doubles = (None if measure is None else float(measure) for measure in measures)
        yield rank, *map(row.get, COLUMNS[1:6]), *doubles, row["row_count"]


@pytest.mark.parametrize("folder", ["data_dir", "messy_dir"])
def test_catalog_matches_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = apply_types(landed_sales(spark, folder)).toArrow().to_pylist()
    standardize_labels(rows)
    fill_missing_years(rows)
    assert_same_rows(
        cleanse_sales_catalog(spark, folder), build_expected_curated_rows(rows)
    )


@pytest.mark.usefixtures("as_if_large")
def test_catalog_matches_reference_when_lookups_are_too_large_to_broadcast(
    spark, messy_dir
):
    rows = apply_types(landed_sales(spark, messy_dir)).toArrow().to_pylist()
    standardize_labels(rows)
    fill_missing_years(rows)
    assert_same_rows(
        cleanse_sales_catalog(spark, messy_dir), build_expected_curated_rows(rows)
    )
