"""Benchmark decontamination using a size-partitioned MinHash containment search, with built-in functions only.

A short benchmark item inside a long document has a Jaccard similarity near 0, so fixed-length signatures would not
collide. The search uses containment instead: the fraction of the item's shingles that appear in the document.

Items are partitioned by size, in powers of two. An item's signature is its k smallest shingle hashes, with k chosen
per partition so that a document at the threshold contains two of them. A document's signature is all its hashes up
to the maximum hash of the partitions whose items could fit in it, so it grows with the document. Candidate pairs
with overlapping signatures are then verified against the actual shingles.

A frequent shingle, such as part of a common instruction, would pair all the items that share it with every document
that contains it. Frequent shingles are therefore ranked last when building a signature.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, aliased_columns
from riskloom.llm.expressions import let, text_key, join_on_text_key
from riskloom.operators.skew import fits_broadcast, join_lookup
from riskloom.session import checkpoint_frame

_WORD = r"[\p{L}\p{M}\p{N}]+"
_MIN_SIGNATURE_MATCHES = 2
_FEW_ITEMS = 16
_BITMAP_WORDS = 1 << 19


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_size: int = 5, min_percent: int = 75
) -> DataFrame:
    """Annotate `docs` with the sorted `item_ids` found in each full `text`, `max_containment` and `contaminated`.

    Clean, empty and null texts get an empty array, 0 and false. Results depend only on a row's text, and existing
    columns with the same names are replaced. An item with a null ID flags the document but is not listed.
    """
    matches = find_contained_items(docs, items, shingle_size, min_percent).groupBy(
        "key"
    )
    ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
    joined = join_on_text_key(
        docs,
        matches.agg(
            ids.alias("item_ids"), F.max("containment").alias("max_containment")
        ),
    )
    defaults = {
        "item_ids": F.coalesce("item_ids", F.array()),
        "max_containment": F.zeroifnull("max_containment"),
    }
    return joined.withColumn(
        "contaminated", F.col("max_containment").isNotNull()
    ).withColumns(defaults)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_size: int = 5, min_percent: int = 75
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark item, leaving the rest unchanged."""
    contaminated_keys = (
        find_contained_items(docs, items, shingle_size, min_percent)
        .select("key")
        .distinct()
    )
    return join_on_text_key(docs, contaminated_keys, "left_anti")


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_size: int = 5,
    min_percent: int = 75,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Return (`key`, `item_ids`, `containment`) for texts that contain at least `min_percent` of an item's shingles.

    Words are lowercased runs of letters and digits. A text shorter than `shingle_size` words forms one shingle, so
    such an item only matches a text that is no longer than it. Items without words are ignored, and identical items
    are deduplicated. The search is exact for small partitions; in the others, `miss_rate` is the false negative
    rate for a pair at the threshold.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("The containment must be between 1 and 100 percent.")
    shingles = _shingles(shingle_size, lambda *words: F.concat_ws(" ", *words))
    hashes = _shingles(shingle_size, F.xxhash64)
    items = items.groupBy("text").agg(F.collect_set("item_id").alias("item_ids"))
    items = items.select(
        "item_ids",
        text_key().alias("item"),
        F.array_distinct(shingles).alias("phrases"),
        "text",
    )
    sizes = aliased_columns(
        size="size(phrases)",
        needed=f"({min_percent}L * size + 99) div 100",
        partition="int(ceil(log2(size)))",
    )
    items = checkpoint_frame(items).select("*", *sizes).where("size > 0")

    texts = docs.select(text_key().alias("key"), "text")
    candidates = checkpoint_frame(
        _candidates(
            texts, hashes, _build_signature_index(items, hashes, min_percent, miss_rate)
        )
    )
    item_shingles = items.select("item", F.explode("phrases").alias("phrase"))
    candidate_texts = join_lookup(texts, candidates.select("key").distinct(), ["key"])
    doc_shingles = candidate_texts.select("key", F.explode(shingles).alias("phrase"))
    doc_shingles = join_lookup(
        doc_shingles, item_shingles.select("phrase").distinct(), ["phrase"]
    ).distinct()
    overlaps = (
        join_lookup(candidates, item_shingles, ["item"])
        .join(doc_shingles, ["key", "phrase"])
        .groupBy("key", "item")
        .count()
    )
    scored = join_lookup(
        overlaps, items.select("item", "item_ids", "size", "needed"), ["item"]
    )
    return scored.where("count >= needed").selectExpr(
        "key", "item_ids", "count / size AS containment"
    )


def signature_length(max_shingles: int, min_percent: int, miss_rate: float) -> int:
    """Return how many hashes an item of up to `max_shingles` needs for two to match a document at the threshold."""
    p_hit = min_percent / 100
    p_miss = 1 - min_percent / 100
    exact_length = max_shingles * (100 - min_percent) // 100 + _MIN_SIGNATURE_MATCHES
    approx_length = next(
        k
        for k in count(_MIN_SIGNATURE_MATCHES)
        if p_miss**k + k * p_hit * p_miss ** (k - 1) <= miss_rate
    )
    return min(exact_length, approx_length)


def _build_signature_index(
    items: DataFrame, hashes: Column, min_percent: int, miss_rate: float
) -> DataFrame:
    """Build an inverted index with one row per `hash` in the signature of each `item`."""
    index = items.select(
        "item",
        "size",
        "needed",
        "partition",
        F.explode(F.array_distinct(hashes)).alias("hash"),
    )
    frequent_hashes = index.groupBy("hash").count().where(f"count > {_FEW_ITEMS}")
    lengths = literal(
        signature_length(1 << partition, min_percent, miss_rate)
        for partition in range(32)
    )
    # Ranking frequent shingles last biases the sample, so affected signatures use enough hashes to guarantee a match.
    rank_columns = aliased_columns(
        place="row_number() OVER (PARTITION BY item ORDER BY count NULLS FIRST, hash)",
        length=f"if(count(count) OVER (PARTITION BY item) = 0, {lengths}[partition], size - needed + {_MIN_SIGNATURE_MATCHES})",
    )
    return checkpoint_frame(
        join_lookup(index, frequent_hashes, ["hash"], "left")
        .select("*", *rank_columns)
        .where("place <= length")
    )


def _candidates(texts: DataFrame, hashes: Column, signatures: DataFrame) -> DataFrame:
    """Return the candidate (`key`, `item`) pairs whose signatures share enough hashes."""
    partition_stats = (
        signatures.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )

    def build_signature(doc_hashes: Column) -> Column:
        cutoffs = F.array(
            *(
                F.when(F.size(doc_hashes) >= min_size, max_hash)
                for _, min_size, max_hash in partition_stats
            )
        )
        return let(
            F.array_max(cutoffs),
            lambda cutoff: F.filter(doc_hashes, lambda value: value <= cutoff),
        )

    probes = texts.select("key", F.explode(let(hashes, build_signature)).alias("hash"))
    index = signatures.selectExpr(
        "item", "hash", f"least(needed, {_MIN_SIGNATURE_MATCHES}) AS needed"
    )
    if not fits_broadcast(index):
        probes = _prefilter_by_bitmap(probes, index)
    matches = join_lookup(probes, index, ["hash"]).groupBy("key", "item", "needed")
    return (
        matches.agg(F.expr("min(hash) <> max(hash) AS twice"))
        .where("twice OR needed = 1")
        .select("key", "item")
    )


def _prefilter_by_bitmap(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Prune most `probes` before the shuffle join with a large `index` by broadcasting a fixed-size hash bitmap."""
    word_index = f"pmod(hash, {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int(pmod(hash div {_BITMAP_WORDS}, 64)))"
    bitmap = checkpoint_frame(
        index.groupBy(*aliased_columns(word=word_index)).agg(
            *aliased_columns(bits=f"bit_or({bit_mask})")
        )
    )
    joined = probes.select("*", *aliased_columns(word=word_index)).join(
        F.broadcast(bitmap), "word"
    )
    return joined.where(f"bits & {bit_mask} <> 0").select(*probes.columns)


def _shingles(width: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each sliding window of `width` words in `text`. Short texts are padded with nulls."""

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        shingles = F.transform(
            starts,
            lambda start: combine(*(F.get(words, start + i) for i in range(width))),
        )
        return F.when(F.size(words) > 0, shingles).otherwise(F.array())

    return let(
        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), 0),
        build_shingles,
    )
