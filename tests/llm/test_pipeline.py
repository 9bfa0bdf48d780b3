"""Test that every corpus pipeline stage is applied and that clean documents pass through all stages."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskloom.llm.inputs import (
    DOCUMENT_COLUMNS,
    PIECE_MODEL,
    PSEUDONYM_KEY_SETTING,
    tokeniser_file,
)
from riskloom.operators.frames import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    replace_words,
    generate_text,
    write_table,
)
from tests.support import session_settings


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs_df, items):
        write_table(
            create_local_df(spark, items, "item_id long, text string"),
            tmp_path,
            "benchmark",
        )
        with session_settings(spark, {PSEUDONYM_KEY_SETTING: "made up for the test"}):
            return corpus_pipeline.run(spark, write_table(docs_df, tmp_path))

    return run_pipeline


def test_pipeline_applies_all_stages(spark, run):
    # The email address is synthetic test data.
    item = generate_text(25, "item")
    email = "ada.lovelace@example.org"
    clean_docs = {
        n: (generate_text(120, n, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 6)
    }
    clean_docs |= {
        20: (generate_text(30_000, "long"), None),
        None: (generate_text(99, "no id"), "en"),
    }
    rows = [(doc_id, *row) for doc_id, row in clean_docs.items()]
    rows += [(30, None, "en"), (31, "", None), (32, "123 456", "de")]
    rows += [
        rows[0],
        (40, *clean_docs[1]),
        (41, replace_words(clean_docs[2][0], 1, 1), "fr"),
    ]
    rows += [(50, f"{generate_text(80, 'a')} {item} {generate_text(80, 'b')}", "en")]
    rows += [
        (60 + n, f"{generate_text(80, f'mail {n}')} {email}", "en") for n in range(2)
    ]
    ids, texts, langs = zip(*rows)
    result_df = run(
        create_documents_df(
            spark, texts, ids, langs, clashing=["key", "score", "token_ids"]
        ),
        [(1, item)],
    )
    output_docs = collect_by_id(result_df)

    assert result_df.columns == [
        *DOCUMENT_COLUMNS,
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert output_docs.keys() == {*clean_docs, 60, 61}
    assert {
        doc_id: (output_docs[doc_id]["text"], output_docs[doc_id]["lang"])
        for doc_id in clean_docs
    } == clean_docs
    assert (
        output_docs[60]["text"].split()[-1]
        == output_docs[61]["text"].split()[-1]
        != email
    )
    reference_tokeniser = SentencePieceProcessor(model_file=tokeniser_file(PIECE_MODEL))
    assert all(
        row["token_ids"] == reference_tokeniser.encode(row["text"])
        for row in output_docs.values()
    )


def test_empty_tables(spark, run):
    assert run(create_documents_df(spark, []), []).count() == 0
