"""Tests for title variant clustering (checked against brute force) and franchise grouping. Titles are fictional."""

import random
import re
from collections import Counter
from datetime import date
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from playtally.functions.franchise import franchise_name
from playtally.operators import components, near_matches
from playtally.operators.components import connected_components
from playtally.operators.near_matches import one_edit_links
from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans.titles import franchise_leaderboard, cluster_name_variants
from playtally.queries import titles
from playtally.schema import TRANSLATION_SCHEMA
from playtally.sources.dataset import landed_sales
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    create_dataframe,
    create_cleaned_dataframe,
    sale,
    write_dataset,
)


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def is_within_one_edit(left, right):
    if abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def cluster_brute_force(names):
    counts = Counter(name for name in names if name is not None)
    normalized = {
        name: re.sub("[A-Z]", lambda match: match[0].lower(), name).replace(" ", "")
        for name in counts
    }
    digits = {name: re.findall("[0-9]", name) for name in counts}
    pairs = combinations(counts, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if digits[a] == digits[b] and is_within_one_edit(normalized[a], normalized[b])
    ]
    return [
        (
            name,
            min(members, key=lambda member: (-counts[member], member)),
            len(members),
            sum(map(counts.get, members)),
        )
        for name, members in find_connected_components(counts, edges).items()
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(250, 350)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    roots = {
        node: min(members)
        for node, members in find_connected_components(range(700), edges).items()
    }
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        connected_components(
            create_dataframe(spark, edges, "a bigint, b bigint"), "a", "b"
        ),
        expected,
    )


@pytest.mark.parametrize("share_left", [0, 0.9])
def test_partial_components_are_merged_across_tasks(spark, monkeypatch, share_left):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 60)
    monkeypatch.setattr(components, "_MAX_SHARE_LEFT", share_left)
    rng = random.Random(4)
    nodes = [f"{rng.choice('aé～🎲')}{number}" for number in range(300)]
    edges = [
        *zip(nodes[:99], nodes[1:]),
        *(tuple(rng.choices(nodes[100:], k=2)) for _ in range(80)),
    ]
    roots = {
        node: min(members)
        for node, members in find_connected_components(nodes, edges).items()
    }
    actual_df = components.contracted_components(
        create_dataframe(spark, edges, "a string, b string"), "a", "b"
    )
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_clustering_pass_count_is_independent_of_chain_length(spark, monkeypatch):
    passes = Counter()
    materialize = components.materialize
    for length in (2, 200):
        monkeypatch.setattr(
            components,
            "materialize",
            lambda *args, n=length: passes.update([n]) or materialize(*args),
        )
        names = [
            "a" * num_edits + "b" * (200 - num_edits) for num_edits in range(length)
        ]
        clusters_df = cluster_name_variants(
            create_dataframe(spark, [(name,) for name in names], "name string")
        )
        assert_same_rows(
            clusters_df, [(name, names[-1], length, length) for name in names]
        )
    assert passes[200] == passes[2]


def test_names_match_across_hash_batches(spark, monkeypatch):
    monkeypatch.setattr(near_matches, "_CHARACTERS_AT_ONCE", 7)
    names = ["mossroad", "saga1", "", None, "saga2", "é", "mosroad"]
    edges_df = one_edit_links(
        create_dataframe(spark, [(name,) for name in names], "name string").coalesce(1),
        "name",
    )
    assert set(collect_tuples(edges_df)) == {("mossroad", "mosroad"), ("é", "")}


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_on_edge_case_names(spark):
    rng = random.Random(5)
    names = [
        "".join(rng.choices("abcdAé🎲 12", k=rng.randint(3, 6))) for _ in range(250)
    ]
    long = "".join(rng.choices("abcdefg", k=2_000))
    names += [
        None,
        "",
        " ",
        "z",
        "É",
        "Saga 1",
        "Saga 2",
        "Saga 12",
        "Saga",
        long,
        long[:-1] + "z",
        "zz" + long,
    ]
    names += rng.choices(names, k=100)
    names_df = create_dataframe(spark, [(name,) for name in names], "name string")
    assert_same_rows(cluster_name_variants(names_df), cluster_brute_force(names))


def test_single_edit_is_detected_at_every_position_of_long_name(spark):
    rng = random.Random(6)
    pairs = []
    for length in (64, 65, 129):
        for index in range(length):
            for replacement in ("", "z"):
                name = "".join(rng.choices("abcdé🎲", k=length))
                pairs.append((name, name[:index] + replacement + name[index + 1 :]))
    edges_df = one_edit_links(
        create_dataframe(
            spark, [(name,) for pair in pairs for name in pair], "name string"
        ),
        "name",
    )
    assert set(map(frozenset, collect_tuples(edges_df))) == set(map(frozenset, pairs))


def test_clusters_match_brute_force_on_sample_data(spark, data_dir):
    names = [
        name for (name,) in collect_tuples(landed_sales(spark, data_dir).select("name"))
    ]
    assert_same_rows(
        titles.title_variant_clusters(spark, data_dir), cluster_brute_force(names)
    )


def test_merging_spelling_variants_can_change_top_title(spark, tmp_path):
    sales = [sale("Moss Road", total=2)] * 2 + [
        sale("moss rod", total=2),
        sale("Moss Road 2", total=5),
        sale(None),
    ]
    top_titles_df = titles.top_titles_merged_spellings(
        spark, write_dataset(tmp_path, sales)
    )
    assert collect_tuples(top_titles_df) == [
        ("Moss Road", 6.0),
        ("Moss Road 2", 5.0),
        (None, None),
    ]


def test_extracts_franchise_name_from_title(spark):
    variants = [
        "Moss Road",
        " Moss\xa0 Road™ 2 ",
        "Moss Road XIV",
        "Moss Road, Part 2",
        "Moss Road 2004",
        "Moss Road 3: The Return",
        "Moss Road – Winter",
        "Moss Road, Game of the Year Edition 2",
        "Moss Road II Gold Edition",
        "Moss Road 2 HD Collection (Paper Engine, 冒険)",
        "Moss Road Game of the Year Edition",
        "Moss Road 10th Anniversary Edition",
        "Moss Road 1 & 2",
        "Moss Road I, II and IV",
        "Moss Road + Moss Road 2",
        "Moss Road Double Pack",
    ]
    unchanged = [
        "1942",
        "X",
        "Collection",
        "Mix",
        "Moss Roadster",
        "Night Expedition",
        "苔の道",
        "(Untitled)",
        "",
    ]
    expected = dict.fromkeys(variants, "Moss Road") | {name: name for name in unchanged}
    names_df = create_dataframe(spark, [(name,) for name in expected], "name string")
    assert (
        dict(collect_tuples(names_df.select("name", franchise_name(F.col("name")))))
        == expected
    )


def test_editions_bundles_misspellings_and_translations_map_to_existing_franchise(
    spark,
):
    members = [
        "Moss Road",
        "Moss Road Game of the Year Edition",
        "Moss Road 10th Anniversary Edition",
        "Moss Road Edition",
        "Moss Road 2 Paper Comet Edition",
        "Moss Road, Lantern Edition 2",
        "Moss Road 1 & 2",
        "Moss Road + Moss Road 2",
        "The Moss Road Collection",
        "Moss Road Double Pack",
        "Moss Road 2 Winter",
        "Mos Road",
        "苔の道 (Moss Road) 3",
        "Moosweg",
        "Moosweg 2",
        "Route de Mousse",
    ]
    unrelated = [
        "Moss Roadster",
        "Moss",
        "Paper Comet, Lantern Edition",
        "Paper Comet, Harbour Edition",
        "Cold 4 Ever",
    ]
    original_titles = {
        "Route de Mousse": "Moosweg",
        "Moosweg": " MOSS  ROAD",
        "Moss": "Moss",
    }
    original_titles |= {"Moss Roadster": " ", "Lost": None}
    translations_df = create_dataframe(
        spark, [*original_titles.items(), ("Cold 4 Ever", " ")], TRANSLATION_SCHEMA
    )
    leaderboard_df = franchise_leaderboard(
        create_cleaned_dataframe(
            spark, map(sale, [*members, *unrelated, "Moosweg", "Moosweg"])
        ),
        translations_df,
    )
    expected = [
        ("Moss Road", len(members), len(members) + 2),
        *((name, 1, 1) for name in unrelated),
    ]
    assert_same_rows(
        leaderboard_df.select("franchise", "title_count", "row_count"), expected
    )


def test_franchises_are_ranked_by_total_sales(spark):
    sales = [
        sale("Café Rush", "P1", 1, year=1999),
        sale("Café Rush", "P2", 1, year=None),
        sale("CAFE\u0301-RUSH 2", total=3, year=2005),
        sale("Cafe Rush: Late Shift", total=4, jp_sales=None),
        sale("Solo", total=5),
        sale("Unknown Figures", total=None),
        sale(None, total=99),
    ]
    default_year = date(2000, 1, 1)
    assert_same_rows(
        cast_decimals_to_double(
            franchise_leaderboard(create_cleaned_dataframe(spark, sales))
        ),
        [
            (
                1,
                "Café Rush",
                3,
                4,
                date(1999, 1, 1),
                date(2005, 1, 1),
                9.0,
                "CAFE\u0301-RUSH 2",
            ),
            (2, "Solo", 1, 1, default_year, default_year, 5.0, "Solo"),
            (
                3,
                "Unknown Figures",
                1,
                1,
                default_year,
                default_year,
                None,
                "Unknown Figures",
            ),
        ],
    )


def test_every_named_row_belongs_to_exactly_one_franchise(spark, data_dir):
    name_counts_df = landed_sales(spark, data_dir).agg(
        F.count("name"), F.count_distinct("name")
    )
    leaderboard_df = titles.franchise_leaderboard(spark, data_dir)
    assert collect_tuples(
        leaderboard_df.agg(F.sum("row_count"), F.sum("title_count"))
    ) == collect_tuples(name_counts_df)


@pytest.mark.parametrize(
    "query",
    [
        titles.title_variant_clusters,
        titles.top_titles_merged_spellings,
        titles.franchise_leaderboard,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
