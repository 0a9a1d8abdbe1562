"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from playtally.plans import market as market_plans
from playtally.plans import reports as report_plans
from playtally.queries import curation, market, quality, reports
from playtally.queries.inputs import read_repaired_sales
from playtally.sources.partitioned import write_partitioned
from tests.samples import sale, write_dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reports.top_ranked_releases, 0),
        (reports.top_releases_on_platform, 0),
        (reports.top_titles_all_time, 1),
        (reports.top_titles_released_in_year, 1),
        (reports.top_titles_in_genre_year, 1),
    ],
)
def test_top_ten_reports_scan_once_without_join_or_global_sort(
    spark, data_dir, plan_of, query, shuffles
):
    operators = extract_plan_operators(plan_of(query(spark, data_dir)))
    assert "TakeOrderedAndProject" in operators
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)


def test_reports_use_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    assert "EqualTo(platform,PS4)" in plan_of(
        reports.top_releases_on_platform(spark, data_dir)
    )
    assert "EqualTo(publisher,Activision)" in plan_of(
        reports.publisher_sales_trend(spark, data_dir)
    )
    assert "StringContains(genre,Action)" in plan_of(
        reports.top_action_by_supplied_rank(spark, data_dir)
    )
    assert "ReadSchema: struct<name:string,year:string>" in plan_of(
        reports.releases_per_year(spark, data_dir)
    )


def test_year_filters_push_down_to_raw_scan_and_match_all_valid_formats(
    spark, plan_of, tmp_path
):
    formats = {
        "plain": "{}",
        "padded": " {}\t",
        "month": "{}-07",
        "day": "{}-12-31",
        "decimal": "{}.0",
        "longer": "1{}",
    }
    rows = [
        sale(name, year=template.format(year))
        for name, template in formats.items()
        for year in (2010, 2012)
    ]
    dataset_dir = write_dataset(tmp_path, rows)
    for query, year in [
        (reports.top_titles_in_genre_year, 2010),
        (reports.top_titles_in_region_year, 2012),
    ]:
        report_df = query(spark, dataset_dir)
        assert re.search(
            rf"PushedFilters: .*StringContains\(year,{year}\)", plan_of(report_df)
        )
        assert [row.name for row in report_df.collect()] == [
            "day",
            "month",
            "padded",
            "plain",
        ]


def test_year_report_uses_partition_pruning(spark, data_dir, plan_of, tmp_path):
    write_partitioned(read_repaired_sales(spark, data_dir), f"{tmp_path}/sales", "year")
    report_df = report_plans.top_in_region_year(
        spark.read.parquet(f"{tmp_path}/sales"), "eu_sales", 2012
    )
    assert re.search(r"PartitionFilters: \[.*2012-01-01", plan_of(report_df))


def test_filter_on_parsed_sales_does_not_repeat_parsing(spark, data_dir, plan_of):
    parse_pattern = re.compile(r"RLIKE\(na_sales")
    baseline_count = len(
        parse_pattern.findall(plan_of(curation.type_sales_columns(spark, data_dir)))
    )
    assert (
        len(
            parse_pattern.findall(plan_of(quality.total_mismatch_rows(spark, data_dir)))
        )
        == baseline_count
        > 0
    )


@pytest.mark.parametrize(
    "query",
    [
        market.top_releases_every_platform,
        market.top_titles_every_genre_year,
        market.top_titles_every_region_year,
        market.top_titles_every_release_year,
        curation.deduplicate_releases,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, data_dir)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        curation.curate_sales_table,
        curation.rerank_with_shift,
        curation.repair_missing_values,
        market.title_cumulative_share,
        market.publisher_scorecard,
        market.platform_title_overlap,
        market.sales_cube,
    ],
)
def test_full_table_queries_avoid_single_partition_cross_joins_and_python_udfs(
    spark, data_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InPandas",
        plan_of(query(spark, data_dir)),
    )


@pytest.mark.parametrize("titles", [300, 900])
def test_cube_partition_count_scales_with_title_count(
    spark, plan_of, tmp_path, monkeypatch, titles
):
    monkeypatch.setattr(market_plans, "_CUBE_ENTRIES_PER_TASK", 8)
    dataset_dir = write_dataset(
        tmp_path, [sale(f"Title {number}") for number in range(titles)]
    )
    assert re.search(
        rf"hashpartitioning\(name#\d+, {titles}\)",
        plan_of(market.sales_cube(spark, dataset_dir)),
    )
