"""Entity resolution for titles: cluster spelling variants and group titles into franchises."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.franchise import (
    franchise_name,
    match_key,
    candidate_base_names,
)
from playtally.functions.labels import normalize_label
from playtally.functions.measures import row_sum
from playtally.functions.predicates import all_not_null
from playtally.operators.components import contracted_components
from playtally.operators.joins import attach_aggregates, left_join, sparse_left_join
from playtally.operators.near_matches import one_edit_links
from playtally.operators.ordering import descending_by
from playtally.operators.ranking import global_rank
from playtally.operators.sieve import split_by_bloom_filter
from playtally.plans.quality import find_spelling_variants
from playtally.schema import LABELS, REGIONS, TRANSLATION_SCHEMA
from playtally.sources.scratch import materialize, materialize_each


def cluster_name_variants(df: DataFrame) -> DataFrame:
    """Return each distinct name with its cluster's most frequent name, name count and row count.

    Names match if, ignoring case and spaces, they differ by at most one edit. Edits to digits are excluded
    so that numbered sequels stay separate. Clusters are the connected components of these matches.
    """
    name_counts = df.filter(all_not_null("name")).groupBy("name").count()
    names = materialize(
        name_counts.withColumn("node", normalize_label(F.col("name"))), "names"
    )
    nodes = materialize(names.groupBy("node").count(), "forms")
    components = contracted_components(one_edit_links(nodes, "node"), "text", "partner")

    # Most clusters are singletons, which need no aggregation or lookup.
    roots = components.select("root").union(nodes.filter("count > 1").select("node"))
    node_roots = (
        components.union(roots.select("root", "root"))
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    node_roots = materialize(node_roots, "placed")
    members = materialize(
        sparse_left_join(names, node_roots, ["node"])
        .filter(all_not_null("root"))
        .drop("node"),
        "members",
    )
    cluster_aggs = {
        "cluster_name": F.min(F.struct(-F.col("count"), "name"))["name"],
        "cluster_size": F.count("*"),
        "cluster_rows": F.sum("count"),
    }
    clustered = materialize(
        attach_aggregates(members, ["root"], cluster_aggs).select(
            "name", *cluster_aggs
        ),
        "clustered",
    )
    return sparse_left_join(names.drop("node"), clustered, ["name"]).select(
        "name",
        F.coalesce("cluster_name", "name").alias("cluster_name"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        F.coalesce("cluster_rows", "count").alias("cluster_rows"),
    )


def canonicalize_names(df: DataFrame) -> DataFrame:
    """Replace each name with the most frequent name in its cluster (see `cluster_name_variants`)."""
    corrections = (
        cluster_name_variants(df)
        .filter(F.col("name") != F.col("cluster_name"))
        .select("name", "cluster_name")
    )
    corrected = sparse_left_join(df, materialize(corrections, "corrections"), ["name"])
    return corrected.withColumn("name", F.coalesce("cluster_name", "name")).drop(
        "cluster_name"
    )


def canonicalize_labels(df: DataFrame) -> DataFrame:
    """Apply `canonicalize_names` and map every other label to its most frequent case or spacing variant."""
    dimensions = [label for label in LABELS if label != "name"]
    variants = find_spelling_variants(df, dimensions).filter(
        F.col("label") != F.col("usual_label")
    )
    corrections = materialize_each(
        variants.drop("folded"), "labels", "dimension", dimensions
    )
    result = canonicalize_names(df)
    for dimension, table in corrections.items():
        lookup = table.select(
            F.col("label").alias(dimension), F.col("usual_label").alias("_usual")
        )
        result = sparse_left_join(result, lookup, [dimension])
        result = result.withColumn(dimension, F.coalesce("_usual", dimension)).drop(
            "_usual"
        )
    return result


def assign_franchises(
    sales: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """Return each ``name`` with its ``stem``, its ``series`` key and whether the stem is ``derived`` from another.

    Names with the same `franchise_name`, ignoring case, accents and punctuation, form one series. Series are merged
    when a name is a misspelling of another, maps to an original in ``translations``, or extends another name:
    an edition is matched to the longest of its `candidate_base_names` present in the data.
    """
    if translations is None:
        translations = sales.sparkSession.createDataFrame([], TRANSLATION_SCHEMA)
    translation_pairs = translations.filter(
        F.col("original_name").rlike(r"[^\h\v]")
    ).select(
        "name", F.col("original_name").alias("other"), F.lit(True).alias("derived")
    )
    variant_pairs = (
        cluster_name_variants(sales)
        .filter("name != cluster_name")
        .select("name", "cluster_name", F.lit(False))
    )

    names = (
        sales.select("name")
        .union(translation_pairs.select(F.explode(F.array("name", "other"))))
        .dropna()
        .distinct()
    )
    names = names.withColumn("stem", franchise_name(F.col("name"))).withColumn(
        "node", match_key(F.col("stem"))
    )
    names = materialize(names, "stems")

    candidates = names.select(
        "node",
        F.explode(candidate_base_names(F.col("name"), F.col("stem"))).alias("base"),
    )
    candidates = candidates.select(
        "node", match_key(franchise_name(F.col("base"))).alias("base")
    )
    candidates = materialize(candidates, "bases")
    known_bases = (
        split_by_bloom_filter(
            names.select(F.col("node").alias("base")), candidates, "base"
        )[0]
        .groupBy("base")
        .count()
    )
    matched = left_join(candidates, known_bases, ["base"]).filter(all_not_null("count"))
    edition_edges = matched.groupBy("node").agg(
        F.max(F.struct(F.length("base"), "base"))["base"], F.lit(True)
    )

    pairs = materialize(translation_pairs.union(variant_pairs), "pairs")
    pair_names = pairs.select(F.explode(F.array("name", "other")).alias("name"))
    nodes = materialize(
        split_by_bloom_filter(names.select("name", "node"), pair_names, "name")[0],
        "mentioned",
    )
    pair_edges = left_join(
        pairs.join(nodes, "name"), nodes.toDF("other", "base"), ["other"], stored=True
    )
    edges = materialize(
        pair_edges.select("node", "base", "derived")
        .union(edition_edges)
        .filter("node != base"),
        "links",
    )

    derived_nodes = edges.filter("derived").select("node", "derived").distinct()
    components = materialize(
        contracted_components(edges, "node", "base").join(
            derived_nodes, "node", "full"
        ),
        "linked",
    )
    assigned = sparse_left_join(names, components, ["node"]).withColumn(
        "series", F.coalesce("root", "node")
    )
    return assigned.select(
        "name", "stem", "series", all_not_null("derived").alias("derived")
    )


def franchise_leaderboard(
    sales: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """Rank the series from `assign_franchises` by all-time sales, with counts, year range and best-selling title.

    Each series is named after its non-derived stem with the most rows. A standalone title counts as its own
    series.
    """
    base_aggs = (
        F.sum("row_count").alias("row_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        *(F.sum(region).alias(region) for region in REGIONS),
    )
    rollup_aggs = (
        *base_aggs,
        F.sum("title_count").alias("title_count"),
        F.min("best").alias("best"),
    )

    rows = sales.withColumns(
        {"row_count": F.lit(1), "first_year": F.col("year"), "last_year": F.col("year")}
    )
    total = row_sum(REGIONS)
    titles = (
        rows.groupBy("name")
        .agg(*base_aggs)
        .join(assign_franchises(sales, translations), "name")
    )
    titles = titles.withColumns(
        {"title_count": F.lit(1), "best": F.struct(F.isnull(total), -total, "name")}
    )
    stems = titles.groupBy("series", "derived", "stem").agg(*rollup_aggs)
    canonical_stem = F.min(F.struct("derived", -F.col("row_count"), "stem"))["stem"]
    series = stems.groupBy("series").agg(
        canonical_stem.alias("franchise"), *rollup_aggs
    )
    summary = series.select(
        "franchise",
        "title_count",
        "row_count",
        "first_year",
        "last_year",
        total.alias("total_sales"),
        F.col("best.name").alias("best_title"),
    )
    ranked = global_rank(
        materialize(summary, "series"),
        descending_by("total_sales", "franchise"),
        "position",
    )
    return ranked.select("position", *summary.columns)
