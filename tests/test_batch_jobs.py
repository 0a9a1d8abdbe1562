"""Tests for batch job outputs and rerun behavior."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans import ingest
from playtally.plans.cleansing import cleanse_catalog
from playtally.plans.etl import EtlJob, publish_dashboard, run_etl, run_etl_with_reports
from playtally.plans.reports import REPORT_NAMES, ReportOptions
from playtally.plans.revisions import merge_revisions, read_merged_rows
from playtally.schema import LINE_SCHEMA, MERGED_SCHEMA, REVISION_SCHEMA
from playtally.sources.dataset import landed_sales
from playtally.sources.scratch import unique_name
from playtally.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    HEADER,
    SALES_CSV,
    create_dataframe,
    landed,
    make_revision,
    sale,
)


@pytest.fixture
def job(tmp_path):
    (tmp_path / "source").mkdir()
    (tmp_path / "source/sales.csv").write_text(SALES_CSV)
    return EtlJob(
        f"{tmp_path}/source",
        unique_name("sales"),
        f"{tmp_path}/export",
        f"{tmp_path}/landed",
    )


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_rerun_preserves_table_and_overwrites_export(spark, job):
    first_run_rows = collect_tuples(run_etl(spark, job))
    landed_mtimes = get_part_file_mtimes(job.location)
    Path(job.source, "more.csv").write_text(
        f"{HEADER}\n11,Iota,P1,2020,Puzzle,Acme,1,1,1,1,4\n"
    )
    Path(job.export, "part-stale.csv").write_text("rank\n99\n")

    assert_same_rows(run_etl(spark, job), first_run_rows)
    assert get_part_file_mtimes(job.location) == landed_mtimes
    assert all(
        path.read_text().startswith("rank,name,platform,")
        for path in get_part_file_mtimes(job.export)
    )
    assert (
        spark.sql(f"SELECT * FROM {ingest.delivery_view_name(job.table)}").count() == 11
    )
    assert (
        run_etl(spark, replace(job, mode="overwrite", complete_rows_only=True)).count()
        == 7
    )


@pytest.mark.parametrize("kept", ["source", "location"])
def test_export_cannot_overwrite_input(spark, job, kept):
    with pytest.raises(ValueError, match="separate folders"):
        run_etl(spark, replace(job, export=getattr(job, kept)))
    assert Path(job.source, "sales.csv").exists()


def test_reports_respect_options(spark, job):
    options = ReportOptions(
        k=1, platform="P3", region="jp_sales", region_year=2001, title="Eta"
    )
    reports = run_etl_with_reports(spark, job, options)
    assert tuple(reports) == REPORT_NAMES
    assert collect_tuples(reports["top_releases_on_platform"]) == [
        ("Delta, Part 2", "P3", 4.0)
    ]
    assert reports["top_titles_in_region_year"].first().asDict() == {
        "name": "Alpha",
        "total_jp_sales": 2.0,
    }
    assert collect_tuples(reports["title_release_years"]) == [("Eta", date(2009, 1, 1))]
    assert get_part_file_mtimes(job.export)
    for leaderboard in (
        "top_titles_all_time",
        "genre_leaderboard",
        "top_platforms",
        "top_publishers",
    ):
        assert all("/summaries_" in file for file in reports[leaderboard].inputFiles())


def test_publish_is_idempotent_and_removes_stale_year_partitions(spark, job, tmp_path):
    table = unique_name("curated")
    folder = f"{tmp_path}/tables"
    tables = [
        table,
        *(
            f"{table}_{chart_type}"
            for chart_type in publish_dashboard(spark, job, table, folder).charts
        ),
    ]
    first_run_rows = [
        collect_tuples(spark.sql(f"SELECT * FROM {name}")) for name in tables
    ]
    publish_dashboard(spark, job, table, folder)
    for name, rows in zip(tables, first_run_rows):
        assert_same_rows(spark.table(name), rows)

    Path(job.source, "sales.csv").write_text(
        f"{HEADER}\n1, Iota ,P1,2020,Puzzle,Acme,1,1,1,1,4\n"
    )
    curated = publish_dashboard(
        spark, replace(job, mode="overwrite"), table, folder
    ).curated
    assert len(curated.columns) == 15 and collect_tuples(
        curated.select("rank", "name")
    ) == [(1, " Iota ")]
    with pytest.raises(ValueError, match="separate folders"):
        publish_dashboard(spark, job, table, job.source)


def test_cleansing_standardizes_labels_fills_nulls_and_quarantines_duplicates(
    spark, tmp_path
):
    rows = [
        sale("Moss Road", "P1", 2, year=2001, rank=7),
        sale("Moss Road", "P1", 2, year=2001, rank=7),
        sale("moss rod", "p 1", None, year="TBA", genre="ACTION", global_sales=5),
        sale("Moss Road 2", "P1", 1, rank=9, publisher="acme"),
        sale(None, "P1", 1, rank=8),
        sale(None, "P1", 1, rank=8),
    ]
    catalog, review = cleanse_catalog(
        landed(spark, rows), unique_name("catalog"), str(tmp_path)
    )
    select_exprs = ["rank", "name", "platform", "year(year)", "genre", "publisher"]
    select_exprs += ["global_sales", "genre_total_sales", "row_count"]
    assert_same_rows(
        cast_decimals_to_double(catalog).selectExpr(*select_exprs),
        [
            (1, "Moss Road", "P1", 2001, "Action", "Acme", 5.0, 8.0, 3),
            (2, None, "P1", 2000, "Action", "Acme", 1.0, 8.0, 1),
            (3, None, "P1", 2000, "Action", "Acme", 1.0, 8.0, 1),
            (4, "Moss Road 2", "P1", 2000, "Action", "Acme", 1.0, 8.0, 1),
        ],
    )
    duplicate_row = (
        "7",
        "Moss Road",
        "P1",
        "2001",
        "Action",
        "Acme",
        "2",
        "0",
        "0",
        "0",
        None,
        "Moss Road",
        "P1",
    )
    assert collect_tuples(review) == [duplicate_row] * 2


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_cleansing_accounts_for_every_row(spark, request, tmp_path, folder):
    sales = landed_sales(spark, request.getfixturevalue(folder))
    catalog, review = cleanse_catalog(sales, unique_name("catalog"), str(tmp_path))
    counts = dict(collect_tuples(catalog.select("rank", "row_count")))
    assert sorted(counts) == list(range(1, len(counts) + 1))
    assert sum(counts.values()) == len(counts) + review.count() == sales.count()
    assert review.select(*sales.columns).exceptAll(sales).isEmpty()


def test_every_line_is_loaded_or_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic lines; all but the first are deliberately invalid.
    expected_errors = {
        "1, ,P1,2001-05,Action,N/A,1,1,1,1,9": None,
        "2,Beta,P1,2001,Action,Bolt, Inc.,1,1,1,1,4": ("wrong_field_count", None),
        "3,Wide,P1,2001,Action,Acme,1,1,1,1,4"
        + "," * 200_000: ("wrong_field_count", None),
        ",Gamma,P1,N/A,Action,Acme,1,-,1,1,4": ("unreadable_value", "year"),
        '4,Delta,"",2001,Action,Acme,1,1,1,1,': ("missing_value", "platform"),
    }
    lines = create_dataframe(
        spark,
        [(line_id, 1, line) for line_id, line in enumerate(expected_errors)],
        LINE_SCHEMA,
    )
    result = ingest.load_with_quarantine(lines, f"{tmp_path}/load")
    accepted = result.accepted.select("line_id", "rank", "name", "year", "global_sales")
    assert collect_tuples(accepted) == [(0, 1, " ", date(2001, 5, 1), Decimal(9))]
    expected_quarantined = [
        (line, *error) for line, error in expected_errors.items() if error
    ]
    assert_same_rows(
        result.quarantine.select("line", "verdict", "bad_column"), expected_quarantined
    )


def test_reload_preserves_other_year_partitions(spark, tmp_path):
    path = tmp_path / "by_year"
    ingest.write_partitioned_by_year(
        landed(spark, [sale("Old", year=year) for year in (2009, 2010, 2011, None)]),
        str(path),
    )
    expected_mtimes = {
        file: mtime
        for file, mtime in get_part_file_mtimes(path).items()
        if file.parent.name != "year=2010-01-01"
    }
    incoming = landed(
        spark, [sale("New", year=year) for year in (2009, "2010-06", 2012, None)]
    )

    for _ in range(2):
        table = ingest.reload_years(incoming, str(path), since=2010).selectExpr(
            "name", "year(year)"
        )
        assert_same_rows(
            table,
            [("Old", 2009), ("New", 2010), ("Old", 2011), ("New", 2012), ("Old", None)],
        )
    assert (
        len(expected_mtimes) == 3
        and expected_mtimes.items() <= get_part_file_mtimes(path).items()
    )


@pytest.mark.parametrize(
    "pieces",
    [
        [slice(None)] * 2,
        [slice(0, None, 2), slice(1, None, 2)],
        [slice(1, None, 2), slice(0, None, 2)],
    ],
    ids=["whole feed twice", "halves", "halves reversed"],
)
def test_merge_is_idempotent_and_independent_of_batching(spark, tmp_path, pieces):
    table = VersionedTable(spark, str(tmp_path), MERGED_SCHEMA)
    table.replace(
        landed(
            spark,
            [
                sale(name)
                for name in ("Kept", "Kept", "Restated", "Restated", "Gone", None)
            ],
        )
    )
    change_feed = [
        make_revision(2, sale("Restated", total=3), hour=5),
        make_revision(1, sale("Restated", total=2), hour=5),
        make_revision(3, sale("Restated"), hour=1, kind="delete"),
        make_revision(4, sale("Gone"), hour=1, kind="delete"),
        make_revision(5, sale("New"), hour=1, kind=None),
        make_revision(6, sale(None, total=9), hour=1),
        make_revision(7, sale("Gone", total=7), hour=0),
    ]
    for batch_slice in pieces[:-1]:
        merge_revisions(
            table, create_dataframe(spark, change_feed[batch_slice], REVISION_SCHEMA)
        )
    for _ in range(2):
        merge_revisions(
            table, create_dataframe(spark, change_feed[pieces[-1]], REVISION_SCHEMA)
        )
        assert_same_rows(
            read_merged_rows(table).select("name", "na_sales", "revision_id"),
            [
                ("Kept", "1", None),
                ("Kept", "1", None),
                (None, "1", None),
                ("Restated", "3", 2),
                ("New", "1", 5),
            ],
        )
