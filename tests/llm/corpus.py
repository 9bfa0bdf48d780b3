"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random

import duckdb

from riskloom.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he an in er on re ed nd ing ly wh st ou".split(),
    "de": "sch ung ein keit ver ge ä ö ü ß ch zu pf tz".split(),
    "fr": "eau ou é è ment que ç ai oi elle tre eux ê le".split(),
    "ru": "ст но то на ен ов ни ра во ко пр ли ка ый".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!!",
    "\x00 \x1f    ",
    "😀 é 漢字 İ",
    "a" * 5000,
]


def generate_words(n_words, seed, lang="en"):
    """Generate a list of `n_words` synthetic words."""
    rng = random.Random(f"{lang} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words, seed, lang="en"):
    """Generate a text of `n_words` synthetic words."""
    return " ".join(generate_words(n_words, seed, lang))


def replace_words(text, n_replacements, seed):
    """Return `text` with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"w{rng.getrandbits(40):x}"
    return " ".join(words)


def create_documents_df(spark, texts, ids=None, langs=None, clashing=()):
    """Create a documents DataFrame with three partitions. `clashing` adds columns to test for name collisions."""
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [
        (
            doc_id,
            text,
            lang,
            None,
            None if text is None else len(text),
            *["extra"] * len(clashing),
        )
        for doc_id, text, lang in zip(ids, texts, langs, strict=True)
    ]
    schema = ", ".join([DOCUMENT_SCHEMA, *(f"`{name}` string" for name in clashing)])
    return create_local_df(spark, rows, schema).repartition(3)


def write_table(df, data_dir, name="documents"):
    """Write `df` as a Parquet input table and return the data directory."""
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by `key`, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query against the sample tables and return the rows keyed by `doc_id`."""
    with duckdb.connect() as connection:
        for table in "documents", "benchmark":
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return {
            row["doc_id"]: row
            for row in connection.sql(query).to_arrow_table().to_pylist()
        }
