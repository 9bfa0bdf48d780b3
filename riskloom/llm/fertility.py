"""Text quality filters based on tokeniser fertility.

Public tokeniser vocabularies were trained on ordinary prose. Text with unusually short or long tokens, a high byte
fallback rate or low token diversity is rarely prose. Typical values depend on language and script, so the tolerance
bands are centred on the corpus medians for each language and script.
"""

import base64
import math
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import (
    WordCache,
    append_batch_columns,
    split_words,
    segment_sums,
)
from riskloom.operators.skew import join_lookup
from riskloom.session import checkpoint_frame, stage_as_parquet

SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
    "Other",
)

# Pre-tokenisation pattern applied before byte-level BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer runs of non-space characters are tokenised in chunks.
_MAX_RUN_LENGTH = 1024
_RUN = re.compile(f".{{1,{_MAX_RUN_LENGTH}}}")
_SLICE_BYTES = 4 << 20
_MEASURES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens long, chars_per_token double, chars_per_byte_level_token double, byte_fallback_share double, "
    "token_entropy double, collision_entropy double"
)
# Metrics with tolerance bands, mapped to the bounds enforced for each.
_BANDED_MEASURES = {
    "chars_per_token": ("low", "high"),
    "chars_per_byte_level_token": ("low", "high"),
    "byte_fallback_share": ("high",),
    "collision_entropy": ("low",),
}


class Tokenisers(NamedTuple):
    """Raw bytes of a SentencePiece model with byte fallback and of a byte-level BPE rank file."""

    piece_model: bytes
    byte_level_ranks: bytes

    @classmethod
    def load(cls, piece_model_file: str, rank_file: str) -> "Tokenisers":
        """Read both files. Their contents are shipped with the tasks, so executors need no file access."""
        return cls(Path(piece_model_file).read_bytes(), Path(rank_file).read_bytes())


class QualityRules(NamedTuple):
    """Word count and repetition thresholds, and settings for the tolerance bands of each language and script.

    A band extends `band_spreads` times the spread on either side of the median. The spread is the interquartile range,
    floored at `least_spread * max(median, 1)`. Bands widen for short texts, whose metrics are noisier: the variance
    is assumed to double at `steady_tokens` tokens.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    band_spreads: float = 4.0
    least_spread: float = 0.025
    steady_tokens: int = 300
    min_group_texts: int = 20


def evaluate_quality(
    docs: DataFrame, tokenisers: Tokenisers, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `lang`, text metrics, `base_failed`, rejection `reasons` and `kept` for each row of `docs`.

    `base_failed` flags texts that are too short or too repetitive, including null and empty texts. Bands are fitted
    on the remaining texts after deduplication. A null or rare language falls back to a band spanning all languages
    of its script, and a rare script has no bands. Columns other than `doc_id`, `lang` and `text` are ignored.
    """
    base_failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words"
    metrics_df = measure_texts(docs.select("doc_id", "lang", "text"), tokenisers).drop(
        "text"
    )
    metrics_df = stage_as_parquet(
        metrics_df.withColumn("base_failed", F.expr(base_failed_sql))
    )
    lang_bands_df = checkpoint_frame(
        fit_bands(metrics_df.where("NOT base_failed"), rules)
    )
    agg_funcs = {"low": F.min, "high": F.max, "spread": F.max}
    agg_exprs = (
        agg_func(f"bands.{m}_{stat}").alias(f"{m}_{stat}")
        for m in _BANDED_MEASURES
        for stat, agg_func in agg_funcs.items()
    )
    script_bands_df = lang_bands_df.groupBy("script").agg(
        F.struct(*agg_exprs).alias("script_bands")
    )
    joined_df = join_lookup(
        join_lookup(metrics_df, lang_bands_df, ["lang", "script"], "left"),
        script_bands_df,
        ["script"],
        "left",
    )

    bands = F.coalesce("bands", "script_bands")
    spread_multiplier = rules.band_spreads * F.sqrt(
        1 + F.try_divide(F.lit(rules.steady_tokens), "n_tokens")
    )
    reasons = []
    for metric, bounds in _BANDED_MEASURES.items():
        value = F.col(metric)
        margin = spread_multiplier * bands[f"{metric}_spread"]
        is_outlier = {
            "low": value < bands[f"{metric}_low"] - margin,
            "high": value > bands[f"{metric}_high"] + margin,
        }
        reasons += [F.when(is_outlier[bound], f"{bound}_{metric}") for bound in bounds]
    evaluated_df = joined_df.select(
        *metrics_df.columns, F.concat_ws(",", *reasons).alias("reasons")
    )
    return evaluated_df.withColumn("kept", F.expr("NOT base_failed AND reasons = ''"))


def fit_bands(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute `bands` (the median and spread of each metric) for each `lang` and `script` with enough texts."""
    fields = []
    for metric in _BANDED_MEASURES:
        # Round to limit the number of distinct values the exact percentile must hold in memory.
        quartiles = F.percentile(
            F.round(F.least(metric, F.lit(100.0)), 2), [0.25, 0.5, 0.75]
        )
        median = quartiles[1]
        spread = F.greatest(
            quartiles[2] - quartiles[0],
            rules.least_spread * F.greatest(median, F.lit(1.0)),
        )
        fields += [
            median.alias(f"{metric}_low"),
            median.alias(f"{metric}_high"),
            spread.alias(f"{metric}_spread"),
        ]
    groups = (
        metrics_df.select("lang", "script", *_BANDED_MEASURES)
        .distinct()
        .groupBy("lang", "script")
    )
    bands_df = groups.agg(
        F.struct(*fields).alias("bands"), F.count("*").alias("n_texts")
    )
    return bands_df.where(F.col("n_texts") >= rules.min_group_texts).drop("n_texts")


def measure_texts(docs: DataFrame, tokenisers: Tokenisers) -> DataFrame:
    """Add word, repetition and token metrics for each full `text` to `docs`, replacing columns of the same name.

    Words are split on ASCII whitespace and tokenised individually. `n_dup_lines` counts non-blank lines that
    duplicate an earlier line, and `n_repeat_words` counts words covered by repeated word trigrams. `script` is
    the most common script among the words. Null texts and texts without words get zero counts and null ratios.
    """
    word_cache = WordCache(_WordMeasurer(tokenisers).measure)

    def compute_batch_metrics(texts: pa.Array) -> list:
        words, codes, offsets = split_words(texts)
        word_stats = word_cache.of(words)

        def sum_per_text(field_name: str) -> np.ndarray:
            return segment_sums(
                word_stats.field(field_name).to_numpy().take(codes), offsets
            )

        def split_by_text(
            values: np.ndarray, text_offsets: np.ndarray
        ) -> list[np.ndarray]:
            return np.split(values, text_offsets[1:-1])

        tokens = word_stats.field("ids").take(codes)
        token_offsets = tokens.offsets.to_numpy()[offsets]
        n_tokens = np.diff(token_offsets)
        n_chars = sum_per_text("chars")
        return [
            np.diff(offsets),
            n_chars,
            sum_per_text("symbols"),
            [
                _count_duplicate_lines(text or b"")
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            [
                _count_repeated_words(text_codes, len(words))
                for text_codes in split_by_text(codes.astype(np.int64), offsets)
            ],
            [
                _dominant_script(script_ids)
                for script_ids in split_by_text(
                    word_stats.field("script").to_numpy().take(codes), offsets
                )
            ],
            n_tokens,
            _ratio(n_chars, n_tokens),
            _ratio(n_chars, sum_per_text("byte_level_tokens")),
            _ratio(sum_per_text("fallbacks"), n_tokens),
            *zip(
                *map(
                    _token_entropies,
                    split_by_text(tokens.values.to_numpy(), token_offsets),
                )
            ),
        ]

    return append_batch_columns(
        docs, "text", _MEASURES_SCHEMA, compute_batch_metrics, _SLICE_BYTES
    )


class _WordMeasurer:
    """Computes statistics for distinct words. The tokenisers are initialised lazily within each task."""

    def __init__(self, tokenisers: Tokenisers):
        self._tokenisers = tokenisers
        self._pieces = self._is_byte = self._byte_level = None

    def measure(self, words: pa.Array) -> pa.StructArray:
        if self._pieces is None:
            self._build()
        decoded_words = [
            word.decode(errors="replace")
            for word in words.cast(pa.binary()).to_pylist()
        ]
        words = pa.array(decoded_words, pa.string())
        chunked_words = [
            word if len(word) <= _MAX_RUN_LENGTH else " ".join(_RUN.findall(word))
            for word in decoded_words
        ]
        ids = pa.array(
            self._pieces.encode(chunked_words, num_threads=1) if chunked_words else [],
            pa.list_(pa.int32()),
        )
        byte_level_token_counts = [
            len(self._byte_level.encode_ordinary(f" {chunked_word}"))
            for chunked_word in chunked_words
        ]
        word_stats = {
            "ids": ids,
            "chars": pc.utf8_length(words),
            "symbols": pc.count_substring_regex(words, "[#*$%&|<>]"),
            "fallbacks": segment_sums(
                self._is_byte[ids.values.to_numpy()], ids.offsets.to_numpy()
            ).astype(np.int32),
            "byte_level_tokens": np.array(byte_level_token_counts, np.int32),
            "script": _detect_scripts(words),
        }
        return pa.StructArray.from_arrays(list(word_stats.values()), list(word_stats))

    def _build(self) -> None:
        self._pieces = SentencePieceProcessor(model_proto=self._tokenisers.piece_model)
        self._is_byte = np.array(self._pieces.is_byte(list(range(len(self._pieces)))))
        lines = map(bytes.split, self._tokenisers.byte_level_ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_level = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def _detect_scripts(words: pa.Array) -> np.ndarray:
    """Return the index of each word's first matching script in `SCRIPTS`, or `len(SCRIPTS)` if it has no letters."""
    script_ids = np.full(len(words), len(SCRIPTS), np.int8)
    unmatched_indices = np.arange(len(words))
    for script_id, script in enumerate(SCRIPTS):
        pattern = r"\pL" if script == "Other" else rf"\p{{{script}}}"
        is_match = pc.match_substring_regex(
            words.take(unmatched_indices), pattern
        ).to_numpy(zero_copy_only=False)
        script_ids[unmatched_indices[is_match]], unmatched_indices = (
            script_id,
            unmatched_indices[~is_match],
        )
    return script_ids


def _dominant_script(script_ids: np.ndarray) -> str:
    """Return the most common script, ignoring words without letters. Default to the first script if none remain."""
    return SCRIPTS[
        np.bincount(script_ids, minlength=len(SCRIPTS))[: len(SCRIPTS)].argmax()
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(codes: np.ndarray, vocab_size: int) -> int:
    bigrams = codes[:-2] * vocab_size + codes[1:-1]
    if vocab_size**3 >= 1 << 63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + codes[2:]
    sort_order = trigrams.argsort()
    duplicate_indices = np.flatnonzero(np.diff(trigrams[sort_order]) == 0)
    starts = sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return np.count_nonzero(is_repeated)


def _token_entropies(ids: np.ndarray) -> tuple[float | None, float | None]:
    """Return the tokens' Shannon and collision entropies. The latter estimate is nearly independent of token count."""
    if not len(ids):
        return None, None
    n = len(ids)
    counts = np.unique(ids, return_counts=True)[1]
    return (counts * np.log2(n / counts)).sum() / n, math.log2(
        (n * (n - 1) + 1) / (counts @ counts - n + 1)
    )


def _ratio(numerators: np.ndarray, denominators: np.ndarray) -> pa.Array:
    return pa.array(numerators / np.maximum(denominators, 1), mask=denominators == 0)
