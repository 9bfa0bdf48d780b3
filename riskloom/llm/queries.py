"""Predefined corpus jobs. Each takes `(spark, data_dir)` and applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    fertility,
    language,
    licences,
    pieces,
    pseudonyms,
    secret_scan,
    warc,
)
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.inputs import (
    BYTE_LEVEL_RANKS,
    PIECE_MODEL,
    pseudonym_key,
    read_corpus_table,
    tokeniser_file,
)
from riskloom.llm.near_duplicates import group_near_duplicates
from riskloom.llm.repeats import remove_repeats
from riskloom.session import resolve_output_dir


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with a shared dictionary and deduplicated payloads, then read back record metadata."""
    warc_dir = resolve_output_dir(spark, output_dir)
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in every document. The counts and digest only cover pattern-based matches."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    docs = _read_documents(spark, data_dir)
    model = secret_scan.fit_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )
    return secret_scan.scan_secrets(docs, model, with_names=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte passage and summarise the remaining content of each document."""
    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and score all of them. Training excludes null ids."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 5 = 0")
    )
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and decode them to check that the round trip is lossless."""
    vocabulary = pieces.load_vocabulary(tokeniser_file(PIECE_MODEL, tokenizer_dir))
    encoded = pieces.encode_pieces(_read_documents(spark, data_dir), vocabulary)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms."""
    return pseudonyms.pseudonymise(
        _read_documents(spark, data_dir).select("doc_id", "text"), pseudonym_key(spark)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.75 on five-word shingles, and flag one per group to keep."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it declares. The `base` columns cover the three core notices."""
    core_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licences.CORE_NOTICES)
    )
    return licences.scan_licences(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(core_notices).cast("long").alias("n_base"),
        F.array_min(core_notices["word"]).alias("first_word"),
        F.array_max(core_notices["word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(core_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "permitted",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and near matches of benchmark items in every document."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Evaluate document quality using word statistics and tokenisation metrics from two public vocabularies."""
    tokeniser_files = (
        tokeniser_file(name, tokenizer_dir) for name in (PIECE_MODEL, BYTE_LEVEL_RANKS)
    )
    evaluated = fertility.evaluate_quality(
        _read_documents(spark, data_dir), fertility.Tokenisers.load(*tokeniser_files)
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_columns,
        *(column for column in evaluated.columns if column not in leading_columns),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
