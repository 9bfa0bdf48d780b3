"""Reference DuckDB queries for validating two of the corpus jobs. They compute the same results without hashing."""


def _shingles_sql(table: str, key: str, words_expr: str) -> str:
    """Build SQL for each row's distinct five-word shingles. A row with one to four words yields a single shingle."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_order" for offset in range(1, 5)
    )
    return f"""
    SELECT DISTINCT {key}, concat_ws(' ', word, {lead_exprs}) AS shingle
    FROM (SELECT {key}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {key}, {words_expr} AS words FROM {table}))
    WINDOW in_order AS (PARTITION BY {key} ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)"""


_WHITESPACE_TOKENS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""
_ALPHANUMERIC_TOKENS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"

NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE
shingles AS ({_shingles_sql("documents", "doc_id", _WHITESPACE_TOKENS)}),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reachable(doc_id, via) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = via)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(via) AS component_id, doc_id = min(via) AS kept
FROM reachable
GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = f"""WITH
held AS ({_shingles_sql("documents", "doc_id", _ALPHANUMERIC_TOKENS)}),
wanted AS ({_shingles_sql("benchmark", "item_id", _ALPHANUMERIC_TOKENS)}),
sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM wanted),
contained AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM held JOIN sized USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING 100 * count(*) >= 75 * size)
SELECT doc_id, coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(containment), 0) AS max_containment, count(containment) > 0 AS contaminated
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id"""
