"""Language identification by logistic regression on TF-IDF character n-grams.

Spark counts document frequencies over all labelled documents. The classifier is fitted on a bounded sample, and
a fifth of that sample is held out to calibrate its scores. Prediction reads full texts and needs no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    iter_chunks,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from playtally.llm.corpus import ensure_deterministic_scan
from playtally.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from playtally.llm.tokenizing import sanitised_text

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_SENTINEL = np.uint32(0xFFFFFFFF)
_CHUNK_BYTES = 128 << 10
_PIECE_CHARACTERS = 128 << 10
_EXCERPT_WORDS = 6
_CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has a row per language and a column for each of the L1-selected ``features``.

    N-grams are hashed to 2**18 features, which caps the model at 1 MB per language regardless of corpus size.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute the uncalibrated score of each language for TF-IDF ``rows``."""
        columns = np.full(_FEATURES, -1, np.int32)
        columns[self.features] = np.arange(len(self.features))
        columns = columns[rows.features]
        in_model = columns >= 0
        return SparseRows(
            columns[in_model],
            rows.values[in_model],
            lengths_to_offsets(in_model)[rows.offsets],
        ).times(self.weights)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text. ``texts`` must not contain nulls."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = softmax(
                self.logits(_tf_idf(texts, self.idf)) / self.temperature
            )[has_letter]
            predictions[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    sample_documents: int = 4_000,
    sample_bytes: int = 16 << 20,
    max_languages: int = 200,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    The sample has at most ``sample_documents`` full texts and about ``sample_bytes`` in total, stratified equally
    across the ``max_languages`` most frequent languages. It is deduplicated, then augmented with a short excerpt of
    each text so that the model also handles short inputs.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    No other column is read, and the model does not depend on row order.
    """
    labelled = ensure_deterministic_scan(docs.select("lang", "text").dropna())
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").cast("string"), sanitised_text()
    )
    sample = _sample_training_data(
        labelled, sample_documents, sample_bytes, max_languages
    )
    if not len(sample):
        return LanguageModel([], np.ones(0), np.empty(0, np.int64), np.empty((0, 0)))
    idf = _inverse_document_frequencies(labelled)

    texts = sample["text"].to_pylist()
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist() * 2, object), return_inverse=True
    )
    rows = _stack_sparse_rows(
        [
            _tf_idf(chunk, idf)
            for chunk in _text_chunks(pa.array([*texts, *map(_excerpt, texts)]))
        ]
    )
    is_holdout = np.zeros(len(texts), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels[: len(texts)] == label)[
                _CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY
            ]
        ] = True
    is_holdout = np.tile(is_holdout, 2)

    train_rows = rows.take(np.flatnonzero(~is_holdout))
    is_seen = np.bincount(train_rows.features, minlength=_FEATURES) > 0
    train_rows = train_rows._replace(
        features=lengths_to_offsets(is_seen).astype(np.int32)[train_rows.features]
    )
    weights = optimiser.fit(
        train_rows, labels[~is_holdout], len(languages), is_seen.sum()
    )
    is_nonzero = weights.any(axis=0)
    model_args = (
        languages.tolist(),
        idf,
        np.flatnonzero(is_seen)[is_nonzero],
        np.ascontiguousarray(weights[:, is_nonzero]),
    )
    logits = LanguageModel(*model_args).logits(rows.take(np.flatnonzero(is_holdout)))
    return LanguageModel(*model_args, fit_temperature(logits, labels[is_holdout]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score`` to every row, replacing columns of those names.

    Only ``text`` is read, without truncation. A text that is null or has no letters is `UNDETERMINED` with score 0,
    as is every text if the model has no languages. Ties go to the first language in code point order. Duplicate rows
    are preserved, and empty input returns no rows.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` (default: all in the model) with at least ``min_score``."""
    prediction = _predict_language(docs, model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                LanguageModel(**broadcast_model.value).predict(chunk)
                for chunk in _text_chunks(texts)
            ]
        )

    return predict(sanitised_text())


def _sample_training_data(
    labelled: DataFrame, documents: int, size: int, max_languages: int
) -> pa.Table:
    hashed = labelled.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    # Duplicate texts have the same sampling hash, so the per-language statistics count distinct texts.
    stats = (
        hashed.select("lang", "lot", F.octet_length("text").alias("size"))
        .distinct()
        .groupBy("lang")
    )
    stats = stats.agg(
        F.count("*").alias("texts"),
        F.sum("size").alias("size"),
        F.min("lot").alias("first"),
    )
    stats = stats.orderBy(F.desc("texts"), "lang").limit(max_languages).collect()
    fractions = [
        (
            row.lang,
            row.first,
            min(documents / len(stats) / row.texts, size / len(stats) / row.size),
        )
        for row in stats
    ]
    fractions = labelled.sparkSession.createDataFrame(
        pa.table(
            dict(
                zip(
                    ("lang", "first", "share"),
                    zip(*fractions) if fractions else ([], [], []),
                )
            )
        ),
        "lang string, first double, share double",
    )
    sample = hashed.join(F.broadcast(fractions), "lang").withColumn(
        "turn", (F.col("lot") - F.col("first")) / F.col("share")
    )
    sample = sample.filter("turn < 1").select("turn", "lang", "text").distinct()
    return sample.orderBy("turn", "lang", "text").limit(documents).toArrow()


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last feature holds the total document count.
        counts = np.zeros(_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            np.add.at(counts, _count_ngrams(chunk["text"]).features, 1)
            counts[-1] += len(chunk)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_document_frequencies, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text after lowercasing it and padding both ends with a space."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    # A text that exceeds the chunk size is always in a chunk of its own.
    is_long = len(padded) == 1 and len(padded[0]) > _PIECE_CHARACTERS
    return _count_ngrams_chunked(padded[0]) if is_long else _count_ngrams_batch(padded)


def _count_ngrams_chunked(text: str) -> SparseRows:
    counts = np.zeros(_FEATURES, np.int64)
    for start in range(0, len(text), _PIECE_CHARACTERS):
        # Segments overlap to cover boundary n-grams. Subtract those entirely in the overlap to avoid double counting.
        segment = text[start : start + _PIECE_CHARACTERS + _MAX_NGRAM_LENGTH - 1]
        features, segment_counts, offsets = _count_ngrams_batch(
            [segment, segment[_PIECE_CHARACTERS:]]
        )
        segment_counts[offsets[1] :] *= -1
        np.add.at(counts, features, segment_counts)
    features = np.flatnonzero(counts)
    return SparseRows(
        features.astype(np.uint32), counts[features], np.array([0, len(features)])
    )


def _count_ngrams_batch(padded: list[str]) -> SparseRows:
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer(
        ("".join(padded) + " " * _MAX_NGRAM_LENGTH).encode("utf-32-le"), "<u4"
    )
    row_bits = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = np.repeat(row_bits[:-1], lengths)
    ends = np.cumsum(lengths)

    keys = np.empty((_MAX_NGRAM_LENGTH, len(key_prefixes)), np.uint32)
    hashes = np.ones(len(key_prefixes), np.uint32)
    for offset, ngram_keys in enumerate(keys):
        hashes ^= hashes >> 15
        hashes += code_points[offset : offset + len(key_prefixes)]
        hashes *= _HASH_MULTIPLIER
        np.bitwise_or(key_prefixes, hashes >> 32 - _FEATURE_BITS, out=ngram_keys)
        ngram_keys[ends[:, None] - 1 - np.arange(offset)] = _NGRAM_SENTINEL
    keys = keys.ravel()
    keys.sort()
    run_starts, counts = find_runs(keys[: np.searchsorted(keys, _NGRAM_SENTINEL)])
    keys = keys[run_starts]
    return SparseRows(keys & _FEATURES - 1, counts, np.searchsorted(keys, row_bits))


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    features, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    row_idx = parent_indices(np.diff(offsets))
    return SparseRows(
        features,
        values / np.sqrt(np.bincount(row_idx, values**2), dtype=np.float32)[row_idx],
        offsets,
    )


def _text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        chunk["text"]
        for chunk in iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
    )


def _stack_sparse_rows(matrices: list[SparseRows]) -> SparseRows:
    features, values, offsets = zip(*matrices)
    lengths = np.concatenate([np.diff(matrix_offsets) for matrix_offsets in offsets])
    return SparseRows(
        np.concatenate(features), np.concatenate(values), lengths_to_offsets(lengths)
    )


def _excerpt(text: str) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :][:_EXCERPT_WORDS])
