"""Corpus pipeline: language filtering, deduplication, decontamination, pseudonymisation and tokenisation.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's output. All but the last preserve the
`documents` schema, so stages can be skipped or run independently. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.inputs import (
    DOCUMENT_COLUMNS,
    PIECE_MODEL,
    pseudonym_key,
    read_corpus_table,
    tokeniser_file,
)
from riskloom.llm.language import fit_language_model, filter_by_language_confidence
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.pieces import encode_pieces, load_vocabulary
from riskloom.llm.pseudonyms import pseudonymise
from riskloom.session import stage_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the labelled languages and drop texts that clearly match none, such as null or empty ones."""
    return filter_by_language_confidence(
        docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest id. Texts without words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars` for modified texts."""
    pseudonymised = pseudonymise(docs.select(*DOCUMENT_COLUMNS), pseudonym_key(spark))
    return pseudonymised.withColumn(
        "n_chars", F.expr("if(n_replaced > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise with SentencePiece, adding `token_ids`, `n_tokens` and `round_trips` (all null for null text)."""
    return encode_pieces(
        docs.select(*DOCUMENT_COLUMNS), load_vocabulary(tokeniser_file(PIECE_MODEL))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
