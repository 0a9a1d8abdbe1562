"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from playtally.cli import main, get_available_queries
from playtally.plans.reports import REPORT_NAMES
from playtally.schema import LANDED_SCHEMA
from playtally.sources.scratch import unique_name
from tests.compare import collect_tuples
from tests.samples import sale, write_parquet


def test_etl_writes_export_and_reports(spark, sheet_dir, tmp_path):
    path_args = [
        "--source",
        sheet_dir,
        "--export",
        f"{tmp_path}/export",
        "--reports",
        f"{tmp_path}/reports",
    ]
    main(["etl", "--table", unique_name("sales"), *path_args, "--k", "1"])
    assert spark.read.csv(f"{tmp_path}/export", header=True).count() == 10
    (run_dir,) = (tmp_path / "reports").iterdir()
    assert {folder.name for folder in run_dir.iterdir()} == set(REPORT_NAMES)
    assert collect_tuples(spark.read.parquet(f"{run_dir}/top_titles_all_time")) == [
        ("Alpha", 15.0)
    ]


def test_publish_writes_year_partitioned_curated_table_and_chart_tables(
    spark, sheet_dir, tmp_path
):
    curated_table = unique_name("curated")
    folder = tmp_path / "tables"
    path_args = [
        "--source",
        sheet_dir,
        "--export",
        f"{tmp_path}/export",
        "--folder",
        str(folder),
    ]
    main(
        [
            "publish",
            "--table",
            unique_name("sales"),
            "--curated-table",
            curated_table,
            *path_args,
            "--k",
            "1",
        ]
    )
    suffixes = {path.name.removeprefix(curated_table) for path in folder.iterdir()}
    assert suffixes == {"", "_bar", "_ranked_bar", "_pie", "_line"}
    assert (folder / curated_table / "year=2001-01-01").is_dir()
    bars = spark.read.parquet(f"{folder}/{curated_table}_bar").filter(
        "chart = 'top_titles_all_time'"
    )
    assert collect_tuples(bars) == [("top_titles_all_time", 1, "Alpha", 15.0)]


def test_cleanse_writes_catalog_and_review_tables(spark, tmp_path):
    table = unique_name("catalog")
    write_parquet(tmp_path / "landed.parquet", [sale("Alpha")] * 3, LANDED_SCHEMA)
    main(["cleanse", "--landed", f"{tmp_path}/landed.parquet", "--table", table])
    assert (spark.table(table).count(), spark.table(f"{table}_review").count()) == (
        1,
        2,
    )


def test_watch_processes_available_files_and_exits(spark, sheet_dir, tmp_path):
    main(
        [
            "watch",
            "--source",
            sheet_dir,
            "--table",
            f"{tmp_path}/table",
            "--progress",
            f"{tmp_path}/progress",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 10


def test_stream_resumes_between_calls(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for expected_count, name in enumerate(["A", "B"], 1):
        write_parquet(
            tmp_path / f"in/{name}.parquet", [sale("A"), sale(name)], LANDED_SCHEMA
        )
        path_args = [
            "--source",
            f"{tmp_path}/in",
            "--folder",
            f"{tmp_path}/job",
            "--output",
            f"{tmp_path}/{name}",
        ]
        main(["stream", "releases_per_year", *path_args])
        assert (
            spark.read.parquet(f"{tmp_path}/{name}").first().games_released
            == expected_count
        )


def test_stream_reports_missing_landed_option():
    with pytest.raises(SystemExit, match="--landed"):
        main(["stream", "top_titles", "--source", "in", "--folder", "job"])


def test_query_prints_or_writes_result(spark, data_dir, tmp_path, capsys):
    main(["query", "top_platforms", data_dir])
    assert "platform_total_sales" in capsys.readouterr().out
    main(["query", "top_platforms", data_dir, "--output", f"{tmp_path}/top"])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_available_queries()
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(
        get_available_queries()
    )


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "typed_sales", "anywhere"])
