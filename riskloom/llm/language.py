"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after an escape from each longer context (method C, with exclusion). The statistics are frozen after
training, and the predicted language is the one that encodes the text in the fewest bits.

Each tree node is packed into one integer: its bytes in base 256, prefixed by a 1 bit that marks the length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    SLICE_BYTES,
    append_batch_columns,
    sliding_uint64,
    flatten_bytes,
    iter_slices,
    segment_sums,
    limit_arrow_batch_size,
)
from riskloom.llm.expressions import hash_fraction, unique_column_name
from riskloom.operators.skew import join_lookup

UNDETERMINED = "und"
_MAX_ORDER = 6
_LENGTH_MARKS = 1 << 8 * np.arange(_MAX_ORDER + 2)


class ContextTree(NamedTuple):
    """Trained statistics for one language, stored as code lengths. An n-gram is a context followed by one byte."""

    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from n-gram counts. `grams` must be sorted and include every n-gram's suffixes."""
        contexts, context_indices = np.unique(grams >> 8, return_inverse=True)
        escapes = np.bincount(context_indices)
        totals = np.bincount(context_indices, counts) + escapes
        probs = counts / totals[context_indices]
        # Exclusion: an escape rules out the bytes seen in this context, so renormalise the backoff distribution.
        backoff_probs = np.full(len(grams), 1 / 256)
        has_context = grams >= _LENGTH_MARKS[2]
        backoff_probs[has_context] = probs[
            np.searchsorted(grams, _backoff_ngrams(grams[has_context]))
        ]
        remaining_mass = np.maximum(
            1 - np.bincount(context_indices, backoff_probs), np.finfo(float).eps
        )
        return cls(
            grams,
            -np.log2(probs),
            contexts,
            -np.log2(escapes / totals / remaining_mass),
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while pending.size:
            indices, found = _lookup_keys(self.grams, grams)
            bits[pending[found]] += self.symbol_bits[indices[found]]
            pending, grams = pending[~found], grams[~found]
            indices, found = _lookup_keys(self.contexts, grams >> 8)
            bits[pending[found]] += self.escape_bits[indices[found]]
            is_unseen_byte = grams < _LENGTH_MARKS[2]
            bits[pending[is_unseen_byte]] += 8
            pending = pending[~is_unseen_byte]
            grams = _backoff_ngrams(grams[~is_unseen_byte])
        return bits


class LanguageModel(NamedTuple):
    """A PPM model with one context tree per language and contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_ngram_blocks(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams, ranks = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            gram_indices = ranks.take(encoded.indices.to_numpy())
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += segment_sums(
                    tree.code_lengths(unique_grams).take(gram_indices), offsets
                )
        return bits


def fit_language_model(
    labelled_docs: DataFrame,
    order: int = 4,
    bytes_per_language: int = 16 << 20,
    max_nodes: int = 1_000_000,
) -> LanguageModel:
    """Train a PPM model on `text` for each `lang`, ignoring rows where either is null or the text is empty.

    Languages that exceed `bytes_per_language` are downsampled to about that size by selecting whole texts by hash.
    Only the `max_nodes` most frequent nodes across all trees are kept, which bounds the model size sent to tasks.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for text_slice in iter_slices(texts):
                    for grams, _ in _iter_ngram_blocks(texts[text_slice], order):
                        unique_grams, counts = pc.value_counts(grams).flatten()
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(language, len(counts)),
                                "gram": unique_grams,
                                "n": counts,
                            }
                        )

    limit_arrow_batch_size(labelled_docs.sparkSession)
    texts = labelled_docs.where("lang IS NOT NULL AND text <> ''").select(
        "lang", "text", hash_fraction("text").alias("lot")
    )
    sample_rate = F.greatest(
        bytes_per_language / F.sum(F.octet_length("text")), F.min("lot")
    )
    sampled = join_lookup(
        texts, texts.groupBy("lang").agg(sample_rate.alias("share")), ["lang"]
    ).where("lot <= share")
    longest_gram_counts = sampled.select("lang", "text").mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    length_marks = F.explode(
        F.lit(_LENGTH_MARKS[1 : order + 2].tolist()).cast("array<long>")
    )
    nodes = (
        longest_gram_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("mark", length_marks)
        .where("mark <= gram")
        .groupBy("lang", F.expr("gram % mark + mark").alias("gram"))
        .agg(F.sum("n").alias("n"))
    )
    top_nodes = (
        nodes.orderBy(F.desc("n"), "gram", "lang")
        .limit(max_nodes)
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for language in sorted(top_nodes["lang"].unique().to_pylist()):
        language_nodes = top_nodes.filter(pc.field("lang") == language)
        trees[language] = ContextTree.from_counts(
            language_nodes["gram"].to_numpy(), language_nodes["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score` and its `bits_per_byte` to `docs`, using only `text`.

    The prediction is `und`, with score 0 and null `bits_per_byte`, if the text is null or has no letters, or if the
    model has no languages. Ties are broken alphabetically. Every row is scored, including duplicates, and existing
    columns with the output names are replaced.
    """
    return append_batch_columns(
        docs,
        "text",
        "lang_pred string, score double, bits_per_byte double",
        lambda t: _predict(model, t),
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows of `docs` that are confidently identified as one of the model's languages, unchanged.

    The defaults drop `und` texts, ties between languages, and texts that no language compresses.
    """

    def meets_thresholds(texts: pa.Array) -> list[np.ndarray]:
        _, scores, bits_per_byte = _predict(model, texts)
        return [
            (scores >= min_score)
            & (bits_per_byte.fill_null(np.inf).to_numpy() < max_bits_per_byte)
        ]

    flag_col = unique_column_name(docs, "accepted")
    return (
        append_batch_columns(docs, "text", f"{flag_col} boolean", meets_thresholds)
        .where(flag_col)
        .drop(flag_col)
    )


def _predict(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_scorable = has_letter & bool(model.trees)
    if is_scorable.any():
        texts = texts.filter(is_scorable)
        bits = model.code_lengths(texts)
        languages[is_scorable] = np.array(list(model.trees), object)[
            bits.argmin(axis=1)
        ]
        scores[is_scorable] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(
            axis=1
        )
        bits_per_byte[is_scorable] = (
            bits.min(axis=1) / pc.binary_length(texts).to_numpy()
        )
    return languages, scores, pa.array(bits_per_byte, mask=~is_scorable)


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-grams, text offsets) per block. Each n-gram is a byte with its longest context in the same text."""
    data, offsets = flatten_bytes(texts)
    data = np.concatenate([np.zeros(7, np.uint8), data])
    for start in range(0, offsets[-1], SLICE_BYTES):
        size = min(SLICE_BYTES, offsets[-1] - start)
        length_mark = _LENGTH_MARKS[order + 1]
        grams = (
            sliding_uint64(data[start : start + size + 7])[:size].view(np.int64)
            & (length_mark - 1)
            | length_mark
        )
        for context_length, length_mark in enumerate(_LENGTH_MARKS[1 : order + 1]):
            positions = (offsets[:-1] + context_length - start)[
                np.diff(offsets) > context_length
            ]
            positions = positions[(positions >= 0) & (positions < size)]
            grams[positions] = grams[positions] & (length_mark - 1) | length_mark
        yield grams, np.clip(offsets - start, 0, size)


def _backoff_ngrams(grams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram to shorten its context."""
    length_marks = _LENGTH_MARKS[np.searchsorted(_LENGTH_MARKS, grams, "right") - 2]
    return grams & (length_marks - 1) | length_marks


def _lookup_keys(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
