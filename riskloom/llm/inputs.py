"""Inputs for the built-in corpus jobs: tables, tokeniser files and the pseudonymisation key."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import get_file_size
from riskloom.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.riskloom.pseudonymSecret"
_PUBLIC_DEMO_KEY = "riskloom trial key"

_WORTH_DEALING_OUT = range(8 << 20, 128 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark` (`item_id`, `text`) or `pages` (`page_id`, `url`, `html`) table.

    A single medium-sized file usually has one row group and would be processed by one task, so it is repartitioned
    across all cores.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    should_repartition = get_file_size(spark, path) in _WORTH_DEALING_OUT
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if should_repartition
        else df
    )


def tokeniser_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Pass tokenizer_dir, or set TOKENIZER_DIR to the folder of the vocabulary files."
        )
    return os.path.join(directory, name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key. If it is not set, warn and fall back to a public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms.",
            stacklevel=2,
        )
    return (key or _PUBLIC_DEMO_KEY).encode()
