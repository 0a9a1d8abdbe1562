"""Micro-batch tests for the streaming jobs, covering restarts, replays, duplicates and late data."""

import os
import re
import time
from datetime import date
from pathlib import Path

import pytest

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.queries import streams_sql
from playtally.schema import LANDED_SCHEMA, LINE_SCHEMA, REVISION_SCHEMA
from playtally.sources import storage
from playtally.sources.dataset import landed_sales, revision_feed
from playtally.streaming.backfill import backfill, backfill_delivery
from playtally.streaming.buckets import TitleBuckets
from playtally.streaming.ingest import read_ingested, start_ingest
from playtally.streaming.monitoring import DailyRevisions, RevisionAlerts
from playtally.streaming.releases import CurrentReleases, TopTitles
from playtally.streaming.totals import DimensionTotals, ReleasesPerYear
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.samples import (
    HEADER,
    SALES_CSV,
    create_dataframe,
    landed,
    make_revision,
    sale,
    write_parquet,
)


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run(spark, tmp_path):
    """Return a factory for job runners that write one input file and return a new job instance's result.

    Every batch is replayed, as after a crash, to check that processing is idempotent.
    """
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()

    def make_runner(job_type, schema, *job_args):
        def run_job():
            job = job_type(spark, str(job_dir), *job_args)
            job.catch_up(spark.readStream.schema(schema).parquet(str(input_dir)))
            return collect_tuples(cast_decimals_to_double(job.result()))

        def process_batch(*rows):
            write_parquet(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet", rows, schema
            )
            result = run_job()
            delete_last_commit(job_dir / "progress")
            assert_same_rows(run_job(), result)
            return result

        return process_batch

    return make_runner


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "watched"
    table_path = f"{tmp_path}/table"
    checkpoint_dir = f"{tmp_path}/progress"
    input_dir.mkdir()

    def ingest_and_count():
        start_ingest(
            spark, str(input_dir), table_path, checkpoint_dir, availableNow=True
        ).awaitTermination()
        return read_ingested(spark, table_path).count()

    (input_dir / "first.csv").write_text(SALES_CSV)
    assert ingest_and_count() == 10
    delete_last_commit(checkpoint_dir)
    (input_dir / "second.csv").write_text(SALES_CSV)
    assert ingest_and_count() == 20
    assert ingest_and_count() == 20


def test_files_are_ingested_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "watched"
    table_path = f"{tmp_path}/table"
    checkpoint_dir = f"{tmp_path}/progress"
    input_dir.mkdir()
    for name, modified_at in [("recent", time.time()), ("archived", 1e9)]:
        (input_dir / name).write_text(SALES_CSV)
        os.utime(input_dir / name, (modified_at, modified_at))
        start_ingest(
            spark, str(input_dir), table_path, checkpoint_dir, availableNow=True
        ).awaitTermination()
    assert read_ingested(spark, table_path).count() == 20


def test_backfill_stages_files_with_one_move_per_batch(spark, tmp_path, monkeypatch):
    targets, original_move = [], storage.move
    monkeypatch.setattr(
        storage, "move", lambda *args: (targets.append(args[-1]), original_move(*args))
    )
    lines = [
        (2 * n + offset, n, line)
        for n in range(40)
        for offset, line in enumerate([HEADER, f"{n},Title"])
    ]
    ingested_df = backfill_delivery(
        create_dataframe(spark, lines, LINE_SCHEMA),
        f"{tmp_path}/table",
        f"{tmp_path}/progress",
        3,
    )
    assert_same_rows(ingested_df.select("rank"), [(n,) for n in range(40)])
    assert sum("/inbox/" in target for target in targets) == 3


@pytest.mark.parametrize(
    ("job_type", "source", "sql"),
    [
        pytest.param(
            DimensionTotals,
            landed_sales,
            streams_sql.STREAM_DIMENSION_TOTALS,
            id="totals",
        ),
        pytest.param(
            ReleasesPerYear,
            landed_sales,
            streams_sql.STREAM_RELEASES_PER_YEAR,
            id="years",
        ),
        pytest.param(
            CurrentReleases,
            revision_feed,
            streams_sql.STREAM_CURRENT_RELEASES,
            id="releases",
        ),
        pytest.param(
            DailyRevisions, revision_feed, streams_sql.STREAM_DAILY_REVISIONS, id="days"
        ),
        pytest.param(
            TopTitles, revision_feed, streams_sql.STREAM_TOP_TITLES, id="titles"
        ),
        pytest.param(
            RevisionAlerts,
            revision_feed,
            streams_sql.STREAM_REVISION_ALERTS,
            id="alerts",
        ),
    ],
)
def test_snapshots_between_batches_do_not_affect_results(
    spark, monkeypatch, tmp_path, messy_dir, job_type, source, sql
):
    monkeypatch.setattr(job_type, "snapshot_every", 2)
    job_args = (
        [landed_sales(spark, messy_dir)]
        if job_type in (TopTitles, RevisionAlerts)
        else []
    )
    result_df = backfill(
        job_type(spark, str(tmp_path), *job_args),
        source(spark, messy_dir),
        instalments=3,
    )
    assert_matches_sql(cast_decimals_to_double(result_df), sql, messy_dir)


def test_total_is_null_until_every_region_has_a_value(run):
    process_batch = run(DimensionTotals, LANDED_SCHEMA)
    null_dimensions = {"genre": None, "publisher": None}
    assert process_batch(sale("A", total=1, jp_sales=None, **null_dimensions)) == [
        ("platform", "P1", 1, None)
    ]
    assert process_batch(sale("B", total=None, jp_sales=-3, **null_dimensions)) == [
        ("platform", "P1", 2, -2.0)
    ]


def test_titles_are_deduplicated_per_year_across_batches(spark, run):
    process_batch = run(ReleasesPerYear, LANDED_SCHEMA)
    assert process_batch(sale("A"), sale("A", "P2"), sale(None, year=1990)) == [
        (date(2000, 1, 1), 1)
    ]
    updated_counts = process_batch(
        sale("A", year="2000-06"), sale("B"), sale("A", year="N/A")
    )
    assert_same_rows(updated_counts, [(date(2000, 1, 1), 2), (None, 1)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stale_revision_does_not_overwrite_newer_row_or_undo_delete(run):
    process_batch = run(CurrentReleases, REVISION_SCHEMA)
    initial_rows = process_batch(
        make_revision(1, sale("A", total=5), hour=9),
        make_revision(2, sale("B"), hour=9, kind="delete"),
    )
    assert initial_rows == [("A", "P1", 1, date(2000, 1, 1), "Action", "Acme", 5.0)]
    assert (
        process_batch(
            make_revision(3, sale("A"), hour=1), make_revision(4, sale("B"), hour=1)
        )
        == initial_rows
    )
    final_rows = process_batch(
        make_revision(5, sale("A"), hour=9, kind="delete"),
        make_revision(6, sale("B", genre=None), hour=10),
    )
    assert final_rows == [("B", "P1", 6, date(2000, 1, 1), None, "Acme", 1.0)]


def test_unrevised_titles_are_reranked_when_top_titles_lose_sales(spark, run):
    landed_rows = [
        sale("A", "P1", 4),
        sale("A", "P1", 4),
        sale("A", None, 1),
        sale("B", total=7),
        sale("C", total=3),
    ]
    process_batch = run(
        TopTitles,
        REVISION_SCHEMA,
        landed(spark, [*landed_rows, sale("D", total=None)]),
        2,
    )
    after_increase = process_batch(
        make_revision(1, sale("New", total=8), hour=5),
        make_revision(2, sale("B", "P2", 3), hour=5),
    )
    assert_same_rows(after_increase, [(1, "B", 10.0), (2, "A", 9.0)])
    after_decrease = process_batch(
        make_revision(3, sale("A", "P1", 1), hour=6),
        make_revision(4, sale("New"), hour=6, kind="delete"),
        make_revision(5, sale("B", "P2", 50), hour=0),
    )
    assert_same_rows(after_decrease, [(1, "B", 10.0), (2, "C", 3.0)])
    releases = [sale("B", "P1"), sale("B", "P2"), sale("C")]
    after_delete = process_batch(
        *(
            make_revision(6 + n, row, hour=7, kind="delete")
            for n, row in enumerate(releases)
        )
    )
    assert_same_rows(after_delete, [(1, "A", 2.0), (2, "D", None)])


def test_daily_revisions_use_event_date_and_ignore_duplicates(run):
    process_batch = run(DailyRevisions, REVISION_SCHEMA)
    on_time_revision = make_revision(1, sale("A"), hour=23.9, delay=24)
    later_revision = make_revision(2, sale("A", None), hour=24 * 60)
    process_batch(on_time_revision, on_time_revision, later_revision)
    counts = process_batch(
        on_time_revision,
        make_revision(3, sale("B"), hour=0, kind="delete", delay=24 * 61),
    )
    assert_same_rows(
        counts, [(date(2021, 1, 1), "P1", 2, 1, 1), (date(2021, 3, 2), None, 1, 0, 0)]
    )


def test_each_alert_is_emitted_exactly_once(spark, run):
    process_batch = run(
        RevisionAlerts,
        REVISION_SCHEMA,
        landed(spark, [sale("A", total=2), sale("A", total=5)]),
    )
    decrease_revision = make_revision(1, sale("A", total=4), hour=0)
    assert process_batch(
        decrease_revision, make_revision(2, sale("A", total=9), hour=1)
    ) == [(1, "A", "P1", "decrease", 4.0, 5.0)]
    alerts = process_batch(
        decrease_revision,
        make_revision(3, sale("A", total=5), hour=2),
        make_revision(4, sale("A", None, None), hour=2),
        make_revision(5, sale("A", total="-"), hour=2),
        make_revision(6, sale(None), hour=2, kind="delete"),
    )
    assert_same_rows(
        alerts,
        [
            (1, "A", "P1", "decrease", 4.0, 5.0),
            (4, "A", None, "no_key", None, None),
            (5, "A", "P1", "no_total", None, 5.0),
        ],
    )


@pytest.mark.parametrize(
    ("job_type", "arguments", "expected"),
    [
        (RevisionAlerts, [], [(2, "T39", "P1", "decrease", 1.0, 39.0)]),
        (TopTitles, [1], [(1, "T38", 38.0)]),
    ],
)
def test_subsequent_batch_reads_only_affected_buckets(
    spark, tmp_path, run, job_type, arguments, expected
):
    table_path = tmp_path / "landed.parquet"
    write_parquet(
        table_path, [sale(f"T{n}", total=n) for n in range(40)], LANDED_SCHEMA
    )
    landed_df = spark.read.parquet(str(table_path))
    process_batch = run(job_type, REVISION_SCHEMA, landed_df, *arguments)
    process_batch(make_revision(1, sale("T0", total=2), hour=0))

    affected_bucket = (
        TitleBuckets(f"{tmp_path}/job/buckets", landed_df)
        .assign(landed(spark, [sale("T39")]))
        .first()
        .bucket
    )
    other_bucket_files = [
        file
        for file in tmp_path.glob("job/landed_*/*/bucket=*/part-*")
        if file.parent.name != f"bucket={affected_bucket}"
    ]
    assert len(other_bucket_files) > 3
    for file in (table_path, *other_bucket_files):
        # Corrupt the file so that the batch fails if it is read.
        file.write_bytes(b"unreadable")
    assert process_batch(make_revision(2, sale("T39", total=1), hour=1)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_hot_release_key_is_aggregated_before_shuffle(spark, tmp_path, capsys):
    job = RevisionAlerts(spark, str(tmp_path), landed(spark, [sale("A")]))
    revisions_df = create_dataframe(
        spark, [make_revision(n, sale("A"), hour=n) for n in range(50)], REVISION_SCHEMA
    )
    job.landed_totals_of(revisions_df).explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange .*\n.*HashAggregate\(keys=\[name#\d+, platform#\d+\].*\n.*Scan", plan
    )
