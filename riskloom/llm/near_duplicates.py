"""Near-duplicate detection using an LSH forest, with every match verified on the full shingle sets.

Exact duplicates are collapsed into one node. Each node is compared with its nearest neighbours in the forest, which
connects even very large groups in linear time. A root bucket is resolved once all its nodes are in one component.

Unresolved buckets may still contain matches, but comparing all their pairs would be quadratic. Prefix filtering
avoids this: with shingles ordered rarest first, two similar sets must share a shingle in their prefixes. Only such
pairs in different components are compared, so no similar pair in the same bucket is missed, whatever the bucket size.
To avoid skewed tasks, long posting lists are split into blocks and nodes with many candidates are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.expressions import text_key, unique_column_name, join_on_text_key
from riskloom.llm.lsh_forest import LshForest
from riskloom.operators.skew import find_skewed_groups, join_lookup, join_salted
from riskloom.session import checkpoint_frame, stage_as_parquet

_PARTNERS_PER_BLOCK = 1024
_POSTING = "struct(node, component, size, reach)"


def group_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` for each row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms one shingle.
    Null or blank texts have no shingles and never match. Matching uses only the text, so ids need not be unique. A
    null id never labels a group, and its row is kept only if all ids in the group are null. Other columns are ignored.
    """
    signatures = _compute_signatures(docs, forest)
    grouped = join_lookup(
        signatures.drop("paths"),
        _find_duplicate_groups(docs, signatures, forest),
        ["key"],
        "left",
    )
    grouped = grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(first.doc_id, doc_id) AS component_id"
    )
    return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unchanged row with the smallest id per group, even if that id repeats."""
    canonical_col = unique_column_name(docs, "first")
    joined = join_on_text_key(
        docs,
        _find_duplicate_groups(
            docs, _compute_signatures(docs, forest), forest
        ).withColumnRenamed("first", canonical_col),
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col(canonical_col)["doc_id"]) & (
        text_key() == F.col(canonical_col)["key"]
    )
    return (
        joined.where(F.col(canonical_col).isNull())
        .unionByName(joined.where(is_canonical).dropDuplicates([canonical_col]))
        .drop(canonical_col)
    )


def _compute_signatures(docs: DataFrame, forest: LshForest) -> DataFrame:
    return stage_as_parquet(
        forest.with_paths(docs.select("doc_id", "text", text_key().alias("key"))).drop(
            "text"
        )
    )


def _find_duplicate_groups(
    docs: DataFrame, signatures: DataFrame, forest: LshForest
) -> DataFrame:
    """Map the `key` of each exact or near duplicate to `first`, the `doc_id` and `key` of its group's canonical row."""
    texts = signatures.where("n_shingles > 0").groupBy("key", "paths")
    texts = texts.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    texts = stage_as_parquet(texts.withColumn("node", F.monotonically_increasing_id()))
    entries = stage_as_parquet(forest.shared_entries(texts))

    candidate_nodes = texts.select("node", "key", "first_id").join(
        entries.select("node").distinct(), "node"
    )
    candidate_docs = join_on_text_key(
        docs.select("doc_id", "text"), candidate_nodes, "inner"
    ).where("doc_id <=> first_id")
    shingle_sets = stage_as_parquet(
        forest.with_shingles(
            candidate_docs.select("node", "text").dropDuplicates(["node"])
        ).drop("text")
    )

    components = checkpoint_frame(
        connected_components(
            _verify_candidate_pairs(
                forest.nearest_pairs(entries), shingle_sets, forest.percent
            )
        )
    )
    components = _merge_linked_components(
        components, entries, shingle_sets, forest.percent
    )

    members = (
        texts.drop("paths")
        .join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
    )
    members = checkpoint_frame(
        members.selectExpr(
            "key", "first_id AS doc_id", "coalesce(component, node) AS component"
        )
    )
    canonical = F.expr(
        "min_by(struct(doc_id, key), struct(doc_id IS NULL, doc_id, key)) AS first"
    )
    return join_lookup(
        members, members.groupBy("component").agg(canonical), ["component"]
    ).select("key", "first")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the `pairs` whose full shingle sets have a Jaccard similarity of at least `threshold_pct` percent."""
    pairs = checkpoint_frame(pairs)
    shingle_sets = join_lookup(
        shingle_sets,
        pairs.selectExpr("explode(array(a, b)) AS node").distinct(),
        ["node"],
    )
    joined = pairs
    for side in ("a", "b"):
        side_sets = shingle_sets.toDF(side, f"of_{side}")
        skewed_keys = find_skewed_groups(pairs, [side])
        joined = (
            join_salted(joined, side_sets, [side], skewed_keys)
            if skewed_keys
            else joined.join(side_sets, side)
        )
    is_similar = f"{100 + threshold_pct}L * size(array_intersect(of_a, of_b)) >= {threshold_pct}L * (size(of_a) + size(of_b))"
    return joined.where(is_similar).select("a", "b")


def _merge_linked_components(
    components: DataFrame,
    entries: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Merge `components` using all matches among nodes whose root buckets still span multiple components."""
    buckets = _assign_components(entries, components).groupBy("tree", "root")
    unresolved_buckets = buckets.agg(
        F.expr("min(component) <> max(component) AS is_open")
    ).where("is_open")
    unresolved_nodes = (
        join_lookup(entries, unresolved_buckets, ["tree", "root"])
        .select("node")
        .distinct()
    )
    postings = _prefix_filter_shingles(
        join_lookup(shingle_sets, unresolved_nodes, ["node"]), threshold_pct
    )

    # Compare with each shingle's centre node first. This finds most matches and leaves fewer pairs for the second pass.
    for generate_pairs in (_pair_with_centre, _pair_across_components):
        postings = _cross_component_postings(postings, components)
        if _pair_with_centre(postings).isEmpty():
            break
        pairs = generate_pairs(postings).where(
            "size <= partner.reach AND partner.size <= reach"
        )
        pairs = pairs.selectExpr(
            "least(node, partner.node) AS a", "greatest(node, partner.node) AS b"
        ).distinct()
        components = checkpoint_frame(
            connected_components(
                _verify_candidate_pairs(pairs, shingle_sets, threshold_pct).union(
                    components
                )
            )
        )
    return components


def _pair_with_centre(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's centre node as `partner`, if the two are in different components."""
    return postings.where("component <> centre.component").withColumnRenamed(
        "centre", "partner"
    )


def _pair_across_components(postings: DataFrame) -> DataFrame:
    """Join postings outside the centre's component to every `partner` in another component, by shingle and block."""
    replicated = (
        _pair_with_centre(postings)
        .drop("partner")
        .withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
    )
    partners = postings.selectExpr(
        "shingle", "pmod(xxhash64(node), blocks) AS block", f"{_POSTING} AS partner"
    )
    return replicated.join(partners, ["shingle", "block"]).where(
        "component <> partner.component"
    )


def _prefix_filter_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the prefix shingles of each `node`: those that could be the rarest it shares with a similar node.

    `reach` is the maximum `size` of such a node, given that none of the rarer shingles are shared.
    """
    shingles = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared = join_lookup(
        shingles, shingles.groupBy("shingle").count().where("count > 1"), ["shingle"]
    )
    ranked = shared.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) AS remaining",
    )
    max_partner_size = (
        f"remaining * {100 + threshold_pct}L div {threshold_pct} - size AS reach"
    )
    return ranked.where(f"100L * remaining >= {threshold_pct}L * size").selectExpr(
        "shingle", "node", "size", max_partner_size
    )


def _cross_component_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Keep postings that could still merge components, adding `component` and their shingle's `centre` and `blocks`."""
    postings = checkpoint_frame(
        _assign_components(
            postings.select("shingle", "node", "size", "reach"), components
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(component) <> max(component) AS is_open"),
        F.expr("min(size) AS least_size"),
        F.expr("max(reach) AS most_reach"),
        F.expr(f"max_by({_POSTING}, struct(reach - size, node)) AS centre"),
        F.expr(f"ceil(count(*) / {_PARTNERS_PER_BLOCK}) AS blocks"),
    )
    with_stats = join_lookup(
        postings,
        shingle_stats.where("is_open AND least_size <= most_reach"),
        ["shingle"],
    )
    candidates = with_stats.where("least_size <= reach AND size <= most_reach")
    return checkpoint_frame(candidates.select(*postings.columns, "centre", "blocks"))


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(df, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
