"""Tests for queries against hand-computed results, including null handling and tie-breaking. All data is synthetic."""

from datetime import date, datetime

import pytest

from playtally.queries import curation, loading, market, quality, revisions
from tests.compare import assert_same_rows
from tests.samples import HEADER, make_revision, sale, write_dataset

Y2000, Y2001, Y2002, Y2003, Y2005 = (
    date(year, 1, 1) for year in (2000, 2001, 2002, 2003, 2005)
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *sales, **tables: query(
        spark, write_dataset(tmp_path, sales, **tables)
    )


def test_delivery_diff(run):
    old_rows = [sale("Same"), sale("Gap", jp_sales=None), sale("Filled", jp_sales=None)]
    old_rows += [sale("Moved"), sale("Split", total=2)]
    new_lines = [
        "Same,P1,,,,1.00,0,0,0",
        "Gap,P1,,,,1,0,-,0",
        "Filled,P1,,,,1,0,0,0",
        "Moved,P1,,,,0,1,0,0",
    ]
    new_lines += ["Split,P1,,,,1,0,0,0"] * 2 + [
        "same,P1,,,,3,0,0,0",
        "No platform,,,,,1,0,0,0",
    ]
    lines = [
        (line_id, 1, line)
        for line_id, line in enumerate([HEADER, *(f",{line}" for line in new_lines)])
    ]
    assert_same_rows(
        run(
            loading.delivery_diff, *old_rows, sale("Gone"), sale(None), lines=lines
        ).drop("platform"),
        [
            ("Same", "same", 1, 1, 1.0, 1.0),
            ("Gap", "same", 1, 1, None, None),
            ("Filled", "changed", 1, 1, None, 1.0),
            ("Moved", "changed", 1, 1, 1.0, 1.0),
            ("Split", "changed", 1, 2, 2.0, 2.0),
            ("same", "added", 0, 1, None, 3.0),
            ("Gone", "missing", 1, 0, 1.0, None),
        ],
    )


def test_repair_missing_values(run):
    rows = [
        *(sale("Tie", year=year) for year in (2002, "2001-06", "N/A")),
        *(sale("Most", year=year) for year in (2001, 2003, 2003, None)),
        sale(None, year=2001),
        sale(None, year=None),
        sale("One gap", year=None, eu_sales="-", global_sales=3),
        sale("Negative", eu_sales=None, global_sales=0.5),
        sale("Two gaps", eu_sales=None, jp_sales=None, global_sales=3),
    ]
    assert_same_rows(
        run(curation.repair_missing_values, *rows).select(
            "name", "year", "eu_sales", "year_filled", "region_filled"
        ),
        [
            *(
                ("Tie", year, 0.0, filled, False)
                for year, filled in [(Y2002, False), (Y2001, False), (Y2001, True)]
            ),
            *(("Most", year, 0.0, False, False) for year in (Y2001, Y2003, Y2003)),
            ("Most", Y2003, 0.0, True, False),
            (None, Y2001, 0.0, False, False),
            (None, None, 0.0, False, False),
            ("One gap", None, 2.0, False, True),
            ("Negative", Y2000, None, False, False),
            ("Two gaps", Y2000, None, False, False),
        ],
    )


def test_release_revision_history(run):
    change_feed = [
        make_revision(9, sale("A", total=1), hour=0, delay=99),
        make_revision(3, sale("A", total=2), hour=1),
        *[make_revision(2, sale("A", total=5), hour=1)] * 2,
        make_revision(4, sale("A", total=7), hour=2, kind="delete"),
        make_revision(5, sale("A", total=8), hour=3, kind="DELETE"),
        make_revision(6, sale("A", None), hour=0),
    ]
    timestamps = [datetime(2021, 1, 1, hour) for hour in range(4)]
    assert_same_rows(
        run(revisions.release_revision_history, revisions=change_feed).drop(
            "name", "platform"
        ),
        [
            (9, 1, timestamps[0], timestamps[1], False, 1.0, None),
            (2, 2, timestamps[1], timestamps[1], False, 5.0, 4.0),
            (3, 3, timestamps[1], timestamps[2], False, 2.0, -3.0),
            (4, 4, timestamps[2], timestamps[3], True, None, None),
            (5, 5, timestamps[3], None, False, 8.0, None),
        ],
    )


def test_publisher_scorecard(run):
    rows = [
        *[sale("b", "P1", 1, year=2003)] * 2,
        sale("Z", "P2", 2, year="2001-05"),
        sale(None, None, 9, year=None),
        sale("No figure", "P2", None, year=2002),
        sale("Unsold", None, None, year=None, publisher="Bolt"),
        sale("Orphan", publisher=None),
    ]
    assert_same_rows(
        run(market.publisher_scorecard, *rows),
        [
            ("Acme", 3, 2, Y2001, Y2003, 13.0, 1.5, "Z"),
            ("Bolt", 1, 0, None, None, None, None, None),
        ],
    )


def test_publisher_yearly_growth(run):
    totals = [
        (2000, None),
        (2001, 0),
        (2002, 1),
        (2002, 1),
        (2003, 3),
        (2005, 4),
        (None, 9),
    ]
    rows = [sale("A", total=total, year=year) for year, total in totals]
    assert_same_rows(
        run(market.publisher_yearly_growth, *rows, sale("A", publisher=None)).drop(
            "publisher"
        ),
        [
            (Y2000, None, None, None, None),
            (Y2001, 0.0, None, None, 0.0),
            (Y2002, 2.0, 0.0, None, 2.0),
            (Y2003, 3.0, 2.0, 0.5, 5.0),
            (Y2005, 4.0, None, None, 9.0),
        ],
    )


def test_publisher_trend_forecast(run):
    points = [(2000, 3), (2000, 3), (2001, 4), (2009, None), (2003, 0)]
    declining_sales = [sale("A", total=total, year=year) for year, total in points]
    short_history = [
        sale("A", total=total, year=year, publisher="Bolt")
        for year, total in points[:-1]
    ]
    assert_same_rows(
        run(market.publisher_trend_forecast, *declining_sales, *short_history),
        [("Acme", 3, -2.0, 2004, -2.0)],
    )


def test_platform_share_by_year(run):
    rows = [
        sale("A", *release)
        for release in [("P1", 2), ("P2", 2), ("P3", 1), ("P4", None), (None, 9)]
    ]
    rows += [
        sale("A", "P1", 1, year=2001),
        sale("A", "P2", -1, year=2001),
        sale("A", year=None),
    ]
    assert_same_rows(
        run(market.platform_share_by_year, *rows),
        [
            (Y2000, "P1", 2.0, 0.4, 1),
            (Y2000, "P2", 2.0, 0.4, 1),
            (Y2000, "P3", 1.0, 0.2, 3),
            (Y2000, "P4", None, None, None),
            (Y2001, "P1", 1.0, None, 1),
            (Y2001, "P2", -1.0, None, 2),
        ],
    )


def test_platform_title_overlap(run):
    releases = [("A", "Z"), ("A", "Z"), ("A", "a"), ("B", "Z"), ("C", "a"), ("D", "a")]
    releases += [("b", "M"), (None, "M"), (None, "Z")]
    overlap = run(
        market.platform_title_overlap,
        *(sale(*release) for release in releases),
        sale("B", None),
    )
    assert_same_rows(overlap, [("Z", "a", 2, 3, 1, 0.25)])


def test_totals_reconciliation(run):
    rows = [
        sale("A", "P1", 1),
        sale("B", "P1", 2, jp_sales=None, genre=None),
        sale(None, "P2", 4, eu_sales="-"),
    ]
    assert_same_rows(
        run(quality.totals_reconciliation, *rows),
        [
            ("name", 7.0, 1.0, 4.0, 2.0, 1.0),
            ("platform", 7.0, 3.0, 0.0, 4.0, 1.0),
            ("genre", 7.0, 5.0, 2.0, 0.0, 1.0),
            ("publisher", 7.0, 7.0, 0.0, 0.0, 1.0),
        ],
    )


def test_label_spelling_variants(run):
    rows = [sale("a b", "ab"), sale("a b", "P1"), sale("AB", "p1")]
    rows += [sale("É", None), sale("é", None), sale("a\xa0b", None)]
    assert_same_rows(
        run(quality.label_spelling_variants, *rows),
        [
            ("name", "a b", "ab", 2, "a b"),
            ("name", "AB", "ab", 1, "a b"),
            ("platform", "P1", "p1", 1, "P1"),
            ("platform", "p1", "p1", 1, "P1"),
        ],
    )


def test_repeated_release_keys(run):
    rows = [sale("Copied", total=None)] * 2 + [
        sale("Varied", total=total) for total in (1, "1.0", 3, None)
    ]
    rows += [sale("Once"), sale("once"), sale(None), sale(None)]
    expected = [("Copied", "P1", 2, 1, None, None), ("Varied", "P1", 4, 4, 1.0, 3.0)]
    assert_same_rows(run(quality.repeated_release_keys, *rows), expected)


def test_column_cast_report_and_unreadable_values(run):
    rows = [
        sale("N/A", total="NaN", rank="1.0", year=""),
        sale(None, total="NaN", rank=" 2 ", year=None),
        sale(""),
    ]
    assert_same_rows(
        run(quality.column_cast_report, *rows)
        .filter("source_type = 'string' AND row_count = 3")
        .drop("source_type", "row_count"),
        [
            ("rank", "int", 1, 1),
            ("name", "string", 1, 0),
            ("year", "date", 1, 1),
            ("na_sales", "double", 0, 2),
            ("global_sales", "double", 3, 0),
            *((label, "string", 0, 0) for label in ("platform", "genre", "publisher")),
            *(
                (region, "double", 0, 0)
                for region in ("eu_sales", "jp_sales", "other_sales")
            ),
        ],
    )
    expected = [("rank", "1.0", 1), ("year", "", 1), ("na_sales", "NaN", 2)]
    assert_same_rows(run(quality.unreadable_value_counts, *rows), expected)


def test_deduplicate_releases(run):
    rows = [
        sale("A", total=total, rank=rank)
        for total, rank in [(None, 1), (2, 2), (3, None), (3, 9), (3, 8)]
    ]
    assert_same_rows(
        run(
            curation.deduplicate_releases, *rows, sale("B", None), sale("B", None)
        ).select("name", "rank", "row_count"),
        [("A", 8, 5), ("B", None, 1), ("B", None, 1)],
    )


def test_december_release_totals(run):
    totals = [
        ("2001-12", 1),
        ("2001-12-31", 2),
        ("2001-11-12", 4),
        ("2012", 8),
        ("0999-12-01", None),
        (None, 16),
    ]
    rows = [sale("A", total=total, year=year) for year, total in totals]
    assert_same_rows(
        run(market.december_release_totals, *rows),
        [("2001", 2, 3.0), ("0999", 1, None)],
    )


def test_sales_cube_returns_only_grand_total_for_empty_input(run):
    assert_same_rows(run(market.sales_cube), [(7, None, None, None, 0, 0, None)])
