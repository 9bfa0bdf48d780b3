"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

Each task pre-tokenises its texts into words with their leading spaces. Visiting the distinct words in sorted order
is a depth-first traversal of their trie, so a single stack holds the forward scores of the current path and each
trie node is scored once, however many words share that prefix.

Unigram models select the path with the highest total score. BPE scores are merge ranks and are not additive, so a
transition is valid only if BPE merging would leave its two pieces adjacent and unmerged. This leaves exactly one
path, the standard BPE segmentation, so both model types produce the ids they were trained with.
"""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from riskloom.llm.batches import (
    WordCache,
    append_batch_columns,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)

_SPACE_MARK = "▁"
_SLICE_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 100_000


class Vocabulary(NamedTuple):
    """A SentencePiece model, with the whitespace marker replaced by plain spaces."""

    pieces: dict[str, tuple[int, float]]
    surfaces: pa.Array
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    leading_space: bool
    normalising_model: bytes | None


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a unigram or BPE `.model` file. Its contents are sent to tasks, so executors need no access to the file."""
    model_bytes = Path(model_file).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    pieces, surfaces, byte_ids = {}, [], {}
    for token_id, entry in enumerate(model.pieces):
        text = entry.piece.replace(_SPACE_MARK, " ")
        if entry.type == entry.USER_DEFINED or " " in text.lstrip(" "):
            raise ValueError(
                f"User-defined pieces and pieces across words are not supported: {entry.piece!r}."
            )
        if entry.type == entry.NORMAL:
            pieces[text] = token_id, entry.score
            surfaces.append(text.encode())
        elif entry.type == entry.BYTE:
            byte_ids[int(text[1:-1], 16)] = token_id
            surfaces.append(bytes([int(text[1:-1], 16)]))
        else:
            surfaces.append(
                trainer.unk_surface.encode() if entry.type == entry.UNKNOWN else b""
            )
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    return Vocabulary(
        pieces=pieces,
        surfaces=pa.array(surfaces, pa.binary()),
        byte_ids=[token_id for _, token_id in sorted(byte_ids.items())],
        unknown_id=trainer.unk_id,
        merges=trainer.model_type == trainer.BPE,
        leading_space=normaliser.add_dummy_prefix,
        normalising_model=(
            model_bytes
            if normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
            else None
        ),
    )


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise the full `text`, adding `token_ids`, `n_tokens` and `round_trips` (whether decoding restores the text).

    Null text produces nulls and empty text produces no tokens. A literal U+2581 is preserved through byte fallback
    rather than treated as a space. Every row is encoded, and existing columns with the output names are replaced.
    """
    word_cache = WordCache(SharedPrefixViterbi(vocabulary).segment)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, ...]:
        words, text_offsets = _pretokenise(_normalise_texts(vocabulary, texts))
        encoded = words.dictionary_encode()
        ids_by_word = word_cache.of(encoded.dictionary).take(encoded.indices)
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets),
            ids_by_word.values,
            mask=texts.is_null(),
        )
        return (
            ids,
            ids.value_lengths(),
            pc.equal(_decode_token_ids(vocabulary, ids), texts),
        )

    return append_batch_columns(
        docs,
        "text",
        "token_ids array<int>, n_tokens long, round_trips boolean",
        encode_batch,
        _SLICE_BYTES,
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing column of that name.

    A null list decodes to null. Control tokens are omitted, null and out-of-range ids are treated as the unknown
    token, and invalid UTF-8 bytes become U+FFFD.
    """
    return append_batch_columns(
        df, "token_ids", "text string", lambda ids: [_decode_token_ids(vocabulary, ids)]
    )


class SharedPrefixViterbi:
    """Segments words into the pieces of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(score for _, score in vocabulary.pieces.values()) - 10
        self._endings: dict[str, float | None] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 word. Any order works, but sorted input maximises prefix reuse."""
        if not self._endings:
            pieces = self._vocabulary.pieces
            self._endings = {
                piece[start:]: None
                for piece in pieces
                for start in range(1, len(piece))
            }
            self._endings.update((piece, score) for piece, (_, score) in pieces.items())
        ids = []
        offsets = [0]
        path = [(0.0, "")]
        prev_word = ""
        extend_path = (
            self._descend_by_merges
            if self._vocabulary.merges
            else self._descend_by_scores
        )
        for word in [raw.decode(errors="replace") for raw in words.to_pylist()]:
            depth = 1
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                depth += 1
            del path[depth:]
            extend_path(word, path)
            ids.extend(self._backtrack(path))
            offsets.append(len(ids))
            prev_word = word
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _descend_by_scores(self, word: str, path: list[tuple[float, str]]) -> None:
        """Extend `path` over `word` for a unigram model, storing the forward score and last piece of each prefix."""
        suffix_scores = self._endings
        for end in range(len(path), len(word) + 1):
            char = word[end - 1]
            best = (
                path[-1][0]
                + (
                    self._unknown_score
                    if suffix_scores.get(char) is None
                    else suffix_scores[char]
                ),
                char,
            )
            for start in range(end - 2, -1, -1):
                if (piece := word[start:end]) not in suffix_scores:
                    break
                if (
                    suffix_scores[piece] is not None
                    and path[start][0] + suffix_scores[piece] >= best[0]
                ):
                    best = path[start][0] + suffix_scores[piece], piece
            path.append(best)

    def _descend_by_merges(self, word: str, path: list[tuple[float, str]]) -> None:
        """Extend `path` over `word` for a BPE model: the valid transition scores 0 and all others minus infinity."""
        suffix_scores = self._endings
        pieces = self._vocabulary.pieces
        for end in range(len(path), len(word) + 1):
            # One transition is always valid, so assume the shortest not trivially ruled out until a longer is verified.
            start, last_piece = end - 2, word[end - 1]
            if end > 1 and path[-1][1] + last_piece in pieces:
                last_piece = None
            while start >= 0 and (piece := word[start:end]) in suffix_scores:
                prev_piece = path[start][1]
                if piece in pieces and not (start and prev_piece + piece in pieces):
                    if last_piece is None or self._stay_apart(prev_piece, piece):
                        last_piece = piece
                start -= 1
            path.append((0.0, last_piece))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE segments `left + right` into the same two pieces. `left` is empty at the start of a word."""
        is_valid_pair = self._apart.get((left, right))
        if is_valid_pair is None:
            if len(self._apart) >= _PAIR_CACHE_SIZE:
                self._apart.clear()
            pieces = self._vocabulary.pieces
            symbols = list(left + right)
            while merge_candidates := [
                (-pieces[pair][1], i)
                for i in range(len(symbols) - 1)
                if (pair := symbols[i] + symbols[i + 1]) in pieces
            ]:
                _, i = min(merge_candidates)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            is_valid_pair = self._apart[left, right] = symbols == (
                [left, right] if left else [right]
            )
        return is_valid_pair

    def _backtrack(self, path: list[tuple[float, str]]) -> list[int]:
        vocabulary = self._vocabulary
        ids = []
        end = len(path) - 1
        while end:
            piece = path[end][1]
            end -= len(piece)
            if entry := vocabulary.pieces.get(piece):
                ids.append(entry[0])
            elif vocabulary.byte_ids:
                ids.extend(
                    vocabulary.byte_ids[byte] for byte in reversed(piece.encode())
                )
            elif ids[-1:] != [vocabulary.unknown_id]:
                ids.append(vocabulary.unknown_id)
        return ids[::-1]


def _normalise_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.string()).fill_null("")
    if vocabulary.normalising_model:
        processor = SentencePieceProcessor(model_proto=vocabulary.normalising_model)
        return pc.replace_substring(
            pa.array(processor.normalize(texts.to_pylist()), pa.string()),
            _SPACE_MARK,
            " ",
        )
    if vocabulary.leading_space:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    return texts


def _pretokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and the index of each text's first word."""
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _decode_token_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, offsets = flatten_bytes(vocabulary.surfaces.take(ids))
    raw_texts = unflatten_bytes(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    ).to_pylist()
    prefix = b" " if vocabulary.leading_space else b""
    texts = [raw.removeprefix(prefix).decode(errors="replace") for raw in raw_texts]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
