"""Column expressions that several corpus operators share. All are built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import join_lookup


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, even where `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_key(text: Column | str = "text") -> Column:
    """128 bits of a text's SHA-256. They stand for the text whatever the ids of its rows; null counts as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def hash_fraction(*columns: Column | str) -> Column:
    """A number in [0, 1) that looks random but depends on the values alone, so a sample repeats on every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def join_on_text_key(docs: DataFrame, facts: DataFrame, how: str = "left") -> DataFrame:
    """`docs` with the other columns of `facts`, whose `key` is a `text_key`. They replace columns of the same name."""
    key = unique_column_name(docs, "key")
    keyed = docs.drop(
        *(column for column in facts.columns if column != "key")
    ).withColumn(key, text_key())
    return join_lookup(keyed, facts.withColumnRenamed("key", key), [key], how).drop(key)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """`name`, with as many underscores in front as it takes to differ from the columns of `frame`."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name = f"_{name}"
    return name
