"""Test that encoding matches the SentencePiece library's token IDs and that decoding restores the original text."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from riskloom.llm.batches import WordCache
from riskloom.llm.inputs import PIECE_MODEL, tokeniser_file
from riskloom.llm.pieces import (
    SharedPrefixViterbi,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from riskloom.llm.queries import piece_tokens
from riskloom.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokeniser_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def viterbi(vocabulary):
    return SharedPrefixViterbi(vocabulary)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokeniser_file(PIECE_MODEL))


def test_query_matches_sentencepiece_on_sample_corpus(
    spark, sample_dir, sample_texts, library
):
    rows = collect_by_id(piece_tokens(spark, sample_dir))
    assert [rows[doc_id]["token_ids"] for doc_id in sample_texts] == library.encode(
        list(sample_texts.values())
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in rows.values()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.text("aeinrst-=.é漢\n😀", max_size=40)),
        max_size=8,
    )
)
def test_segmentation_matches_sentencepiece_for_arbitrary_words(
    viterbi, library, words
):
    texts = sorted(
        " " * n_spaces + word for n_spaces, word in words if n_spaces or word
    )
    prefixed_texts = pa.array([f" {text}" for text in texts], pa.binary())
    assert viterbi.segment(prefixed_texts).to_pylist() == [*map(library.encode, texts)]


def test_shared_prefix_is_scored_once(vocabulary, monkeypatch):
    viterbi = SharedPrefixViterbi(vocabulary)
    scored_prefixes = []
    original_descend = viterbi._descend_by_merges

    def descend_spy(word, path):
        scored_prefixes.extend(word[:end] for end in range(len(path), len(word) + 1))
        original_descend(word, path)

    monkeypatch.setattr(viterbi, "_descend_by_merges", descend_spy)
    words = [" interview", " zoo", " internal", " inter", " internet"]
    WordCache(viterbi.segment).of(pa.array(words, pa.binary()))
    assert sorted(scored_prefixes) == sorted(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_word_cache_is_correct_after_eviction():
    cache = WordCache(
        lambda words: pa.array([len(word) for word in words.to_pylist()], pa.int64()),
        max_bytes=40,
    )
    for words in (["ccc", "a"], ["a", "bb", "dddd"], [], ["eeeee", "a"]):
        assert cache.of(pa.array(words, pa.string())).to_pylist() == [*map(len, words)]


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(tokeniser_file(PIECE_MODEL)).read_bytes()
    )
    model.trainer_spec.model_type, model.normalizer_spec.remove_extra_whitespaces = (
        model.trainer_spec.UNIGRAM,
        True,
    )
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -3 - piece_id * 7919 % 1024 / 128
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    reference_tokeniser = SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    texts = [generate_text(30, 1, lang) for lang in ("en", "de", "ru")] + [
        "  two   spaces \n 🦩",
        "",
    ]
    for row in rows_of(
        encode_pieces(
            create_documents_df(spark, texts),
            load_vocabulary(str(tmp_path / "unigram.model")),
        )
    ):
        expected = reference_tokeniser.encode(row["text"])
        assert sum(map(reference_tokeniser.get_score, row["token_ids"])) == sum(
            map(reference_tokeniser.get_score, expected)
        )
        assert reference_tokeniser.decode(
            row["token_ids"]
        ) == reference_tokeniser.decode(expected)


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " lead",
        "trail  ",
        "<s> </s> <0x41>",
        "twice",
        "twice",
        "▁ a▁b",
        generate_text(40, 1) * 20_000,
    ]
    encoded_df = encode_pieces(
        create_documents_df(spark, texts, [None] * len(texts), clashing=["N_Tokens"]),
        vocabulary,
    )
    rows = rows_of(
        decode_pieces(encoded_df.withColumn("original", encoded_df["text"]), vocabulary)
    )
    assert len(rows) == len(texts) and all(
        row["text"] == row["original"] for row in rows
    )
    for row in rows:
        if row["text"] is None:
            assert row["token_ids"] is row["n_tokens"] is row["round_trips"] is None
        else:
            assert row["round_trips"] and (
                "▁" in row["text"] or row["token_ids"] == library.encode(row["text"])
            )


def test_decoding_handles_edge_case_ids_and_empty_tables(spark, vocabulary, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    token_id_lists = [
        [1, *hello_ids, 2],
        [*hello_ids, None, -5, 10**6],
        [*hello_ids, lead_byte_id],
        [],
        None,
    ]
    encoded_df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = collect_by_id(decode_pieces(encoded_df, vocabulary))
    assert [decoded[n]["text"] for n in range(5)] == [
        "hello",
        "hello" + " ⁇ " * 3,
        "hello�",
        "",
        None,
    ]
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
