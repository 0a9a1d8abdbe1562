"""Mix sources to target weights using only built-in DataFrame functions. Each word counts as one token.

1. Concatenate each source's documents and split them into fixed-length blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Assign a source's n-th slot the n-th index of a pseudorandom permutation of its blocks, reseeded for each epoch.
4. Join slots to blocks on that index.

Only ids and counts are shuffled until `mixed_blocks` or `mixed_documents` joins in the texts. No step sends all of a
source's documents, blocks or shard counts to a single task. Unpartitioned windows process one row per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.corpus import deduplicate_by_id, ensure_deterministic_scan
from playtally.llm.words import count_words, single_spaced
from playtally.operators.joins import left_join
from playtally.operators.ordering import ascending
from playtally.operators.ranking import running_total
from playtally.sources.scratch import materialize
from playtally.sources.sizing import get_shuffle_partitions

_SWAP_STEPS = 32
_MIN_SAMPLING_CELLS = 4_096


@dataclass(frozen=True)
class MixOptions:
    """Mixing settings. ``volume`` is the mix size relative to the corpus; ``max_epochs`` caps passes per source."""

    volume: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 512
    shard_blocks: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A mixing plan, represented as lazy DataFrames.

    ``docs`` is the input deduplicated by id. ``sizes`` has each document's ``doc_id``, ``source``, ``size``,
    ``source_size`` and its source's ``target``. ``spans`` describes the contents of each ``shard`` and ``slot``:
    ``words`` words of ``doc_id`` starting at ``first_word``, placed at ``offset`` in the block, in the source's
    ``epoch``. All indices are zero-based.
    """

    docs: DataFrame
    sizes: DataFrame
    spans: DataFrame
    block_words: int


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> Mix:
    """Plan a mix that allocates words to sources in proportion to ``weights`` (``source``, ``weight``).

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by
    weight. Each source contributes exactly its target, rounded to a whole word. The result is deterministic for the
    given data and options.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts contribute nothing.
    Long documents span multiple blocks. Rows with a null id are dropped; for duplicate ids, the row with the greatest
    text is used. Empty input returns an empty mix. Other columns do not affect the plan.
    """
    docs = deduplicate_by_id(ensure_deterministic_scan(docs))
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _source_key().alias("key"),
        count_words(F.col("text")).alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = materialize(_compute_quotas(doc_sizes, weights, options), "sources")

    doc_offsets = running_total(
        doc_sizes, ascending("key", "doc_id"), "size", "position", "running", "overall"
    )
    doc_offsets = left_join(
        doc_offsets, sources, ["key"], rows_per_key="documents", stored=True
    )
    slots = _assign_slots(sources, options)
    # Force a sort-merge join: Spark estimates slots from the small pre-explode counts and would always broadcast it.
    spans = slots.hint("merge").join(
        _pack_blocks(doc_offsets, options.block_words), ["key", "block"]
    )
    spans = spans.withColumn(
        "words", F.least("words", F.col("length") - F.col("offset"))
    ).filter("words > 0")
    return Mix(
        docs,
        doc_offsets.select("doc_id", "source", "size", "source_size", "target"),
        spans.select(
            "shard",
            "slot",
            "source",
            "epoch",
            "offset",
            "doc_id",
            "first_word",
            "words",
        ),
        options.block_words,
    )


def count_sampled_words(mix: Mix) -> DataFrame:
    """Return ``mix.sizes`` with ``taken``, the number of words sampled from each document, including repeats."""
    sampled_counts = mix.spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return mix.sizes.join(sampled_counts, "doc_id", "left").fillna(0, "taken")


def mixed_blocks(mix: Mix) -> DataFrame:
    """Return the mix as training blocks with ``shard``, ``slot``, ``source`` and ``tokens``.

    Only the last block of each source's epoch may be partial.
    """
    doc_spans = _with_spans(mix, ["doc_id"]).select(
        "spans", _span_texts(mix.block_words).alias("text")
    )
    spans = doc_spans.select(F.inline(F.arrays_zip("spans", "text"))).select(
        "spans.*", "text"
    )
    sorted_texts = F.array_sort(F.collect_list(F.struct("offset", "text")))["text"]
    return spans.groupBy("shard", "slot", "source").agg(
        F.split(F.array_join(sorted_texts, " "), " ").alias("tokens")
    )


def mixed_documents(mix: Mix) -> DataFrame:
    """Return the mix with the input's columns, one row per document and epoch in which it is sampled.

    Fully sampled documents are unchanged. Otherwise, ``text`` is replaced by the sampled words, joined by spaces.
    """
    doc_spans = _with_spans(mix, ["doc_id", "epoch"])
    is_partial = F.aggregate(
        "spans.words", F.lit(0).cast("bigint"), lambda total, words: total + words
    ) < F.col("size")
    partial_text = F.when(is_partial, F.array_join(_span_texts(mix.block_words), " "))
    return doc_spans.select(
        F.col("row")
        .withField("text", F.coalesce(partial_text, "row.text"))
        .alias("row")
    ).select("row.*")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any size and runs row by row.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - position, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAP_STEPS)), index, swap_or_not)


def _source_key() -> Column:
    """Build a non-null string key for sorting and joining by source. The null source sorts last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("null")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _exclusive_running_sum(value_col: str, window: Window) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, options: MixOptions
) -> DataFrame:
    """Compute each source's ``target``, also expressed in whole words (``quota``) and in blocks (``draws``)."""
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key().alias("key"))
        .agg(F.max("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    size = F.col("source_size")
    weight = F.col("weight")
    length = options.block_words
    sources = sources.join(weights, "key", "left").withColumn(
        "cap", F.when(weight > 0, size * options.max_epochs)
    )

    # Water-filling: sources reach their caps in order of cap / weight. Each source's level is the remaining budget
    # per unit of remaining weight, assuming all earlier sources are capped. Redistribution ends at the highest level.
    fill_order = Window.orderBy(F.col("cap") / weight, "key")
    full_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum(size).over(
        full_window
    ) * options.volume - _exclusive_running_sum("cap", fill_order)
    sources = sources.withColumn(
        "level",
        remaining_budget
        / F.sum(weight).over(fill_order.rowsBetween(0, Window.unboundedFollowing)),
    )
    target = F.coalesce(
        F.least("cap", weight * F.max("level").over(full_window)), F.lit(0)
    ).cast("double")

    quota, blocks = F.col("quota"), F.col("blocks")
    draws = F.when(
        size > 0, _div(quota, size) * blocks + _div(quota % size + length - 1, length)
    ).otherwise(0)
    by_key = Window.orderBy("key")
    return (
        sources.select("key", "documents", size, target.alias("target"))
        .withColumns(
            {
                "quota": F.round("target").cast("bigint"),
                "blocks": _div(size + length - 1, length),
            }
        )
        .withColumn("draws", draws)
        .withColumns(
            {
                "source_start": _exclusive_running_sum("source_size", by_key),
                "first_ticket": _exclusive_running_sum("draws", by_key),
            }
        )
    )


def _pack_blocks(doc_offsets: DataFrame, length: int) -> DataFrame:
    """Explode each document into one row per block it overlaps."""
    doc_end = F.col("running") - F.col("source_start")
    doc_start = doc_end - F.col("size")
    block_start = F.col("block") * length
    span_start = F.greatest(doc_start, block_start)
    blocks = F.sequence(_div(doc_start, length), _div(doc_end - 1, length))
    doc_blocks = doc_offsets.filter("size > 0").withColumn("block", F.explode(blocks))
    return doc_blocks.select(
        "key",
        "block",
        "source",
        "doc_id",
        (span_start - block_start).alias("offset"),
        (span_start - doc_start).alias("first_word"),
        (F.least(doc_end, block_start + length) - span_start).alias("words"),
    )


def _shard_counts(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Return each source's slot ``count`` per ``shard`` and its number of previously filled slots (``before``).

    Slots use lottery sampling: each source has one ticket per block of its quota and each slot draws a ticket, so
    a shard's counts are multinomial. To keep totals exact, draws over a source's quota are discarded, which slightly
    shortens the last shards, and any shortfall is backfilled in extra shards at the end.
    """
    spark = sources.sparkSession
    slots_per_shard = options.shard_blocks
    sources = sources.filter("draws > 0")
    n_tickets, n_sources = sources.agg(
        F.coalesce(F.sum("draws"), F.lit(0)), F.count("*")
    ).first()
    # Binned range join: with at least one cell per source, a ticket is checked against only a few ranges on average.
    cell_width = n_tickets // max(n_sources, _MIN_SAMPLING_CELLS) + 1
    first_ticket = F.col("first_ticket")
    ticket = F.col("ticket")
    last_ticket = first_ticket + F.col("draws") - 1
    ticket_ranges = sources.withColumn(
        "cell",
        F.explode(
            F.sequence(_div(first_ticket, cell_width), _div(last_ticket, cell_width))
        ),
    )

    slots = spark.range(
        0,
        n_tickets,
        numPartitions=min(
            get_shuffle_partitions(spark), n_tickets // slots_per_shard + 1
        ),
    )
    samples = slots.select(
        _div(F.col("id"), slots_per_shard).alias("shard"),
        F.pmod(F.xxhash64(F.lit(options.seed), "id"), F.lit(max(n_tickets, 1))).alias(
            "ticket"
        ),
    )
    samples = (
        samples.withColumn("cell", _div(ticket, cell_width))
        .join(ticket_ranges, "cell")
        .filter(ticket.between(first_ticket, last_ticket))
    )
    counts = samples.groupBy("key", "draws", "shard").count()
    counts = running_total(
        counts, ascending("key", "shard"), "count", "position", "running", "overall"
    )
    totals = counts.groupBy("key").agg(
        F.sum("count").alias("won"), F.count("*").alias("shards")
    )

    source_offsets = totals.select(
        "key",
        "shards",
        _exclusive_running_sum("won", Window.orderBy("key")).alias("start"),
    )
    allocated = left_join(counts, source_offsets, ["key"], rows_per_key="shards")
    allocated = allocated.withColumn(
        "before", F.col("running") - F.col("count") - F.col("start")
    )
    allocated = allocated.withColumn(
        "count", F.least("count", F.col("draws") - F.col("before"))
    )

    shortfall = sources.join(
        totals.select("key", F.col("won").alias("before")), "key", "left"
    ).fillna(0, "before")
    shortfall = shortfall.withColumn("count", F.col("draws") - F.col("before")).filter(
        "count > 0"
    )
    shortfall = shortfall.withColumn(
        "place", _exclusive_running_sum("count", Window.orderBy("key"))
    )
    shortfall = shortfall.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    backfill = shortfall.select(
        "key",
        (
            _div(F.col("place") + F.col("turn"), slots_per_shard)
            + -(-n_tickets // slots_per_shard)
        ).alias("shard"),
        (F.col("before") + F.col("turn")).alias("before"),
        F.lit(1).alias("count"),
    )
    return allocated.filter("count > 0").select(*backfill.columns).union(backfill)


def _assign_slots(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Return one row per slot with its assigned ``block`` and the ``length`` to read from it."""
    counts = left_join(
        _shard_counts(sources, options),
        sources,
        ["key"],
        rows_per_key="draws",
        stored=True,
    )
    draw = F.explode(F.sequence("before", F.col("before") + F.col("count") - 1))
    # Set the partition count explicitly; otherwise Spark would size partitions for the pre-explode counts.
    slots = counts.repartition(
        get_shuffle_partitions(counts.sparkSession), "shard"
    ).withColumn("draw", draw)
    slots = slots.withColumns(
        {
            "epoch": _div(F.col("draw"), F.col("blocks")),
            "turn": F.col("draw") % F.col("blocks"),
        }
    )

    # Keep a source's partial block last in every epoch, so the number of words before any draw is known.
    seed = F.lit(options.seed)
    epoch_position = F.col("turn")
    n_full_blocks = _div(F.col("source_size"), options.block_words)
    block = F.when(
        epoch_position < n_full_blocks,
        permute_index(epoch_position, n_full_blocks, F.xxhash64(seed, "key", "epoch")),
    ).otherwise(epoch_position)
    remaining_quota = (
        F.col("quota")
        - F.col("epoch") * F.col("source_size")
        - epoch_position * options.block_words
    )
    random_order = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "key", "draw"), "key", "draw"
    )
    return slots.select(
        "shard",
        (F.row_number().over(random_order) - 1).alias("slot"),
        "key",
        "epoch",
        block.alias("block"),
        F.least(remaining_quota, F.lit(options.block_words)).alias("length"),
    )


def _with_spans(mix: Mix, group_keys: list[str]) -> DataFrame:
    """Return each sampled document as a ``row`` struct with ``size`` and text-ordered ``spans``, per ``group_keys``."""
    span = F.struct("first_word", "words", "shard", "slot", "source", "offset")
    spans = (
        mix.spans.repartition("doc_id")
        .groupBy(*group_keys)
        .agg(F.array_sort(F.collect_list(span)).alias("spans"))
    )
    spans = spans.join(mix.sizes.select("doc_id", "size"), "doc_id")
    return mix.docs.select("doc_id", F.struct("*").alias("row")).join(
        spans.hint("merge"), "doc_id"
    )


def _span_texts(length: int) -> Column:
    """Extract the space-separated words of each span in ``spans``.

    The text is split into blocks because an array of words would use many times more memory. To align the blocks,
    it is left-padded with one dot for each word that earlier documents contribute to its first block.
    """
    first_span = F.col("spans")[0]
    n_pad_words = F.pmod(
        first_span["offset"] - first_span["first_word"], F.lit(length)
    ).cast("int")
    padded_text = F.concat(
        F.repeat(F.lit(". "), n_pad_words), F.ltrim(single_spaced(F.col("row.text")))
    )
    text_blocks = F.regexp_extract_all(
        padded_text, F.lit(f"(?:[^ ]+ ?){{1,{length}}}+"), 0
    )

    def extract_span_text(span: Column, blocks: Column) -> Column:
        block_suffix = F.substr(
            blocks[_div(span["first_word"] + n_pad_words, length)],
            (2 * span["offset"] + 1).cast("int"),
        )
        return F.call_function(
            "substring_index", block_suffix, F.lit(" "), span["words"].cast("int")
        )

    # Bind the blocks to a lambda argument so the split is evaluated only once.
    return F.transform(
        F.array(text_blocks),
        lambda blocks: F.transform(
            "spans", lambda span: extract_span_text(span, blocks)
        ),
    )[0]
