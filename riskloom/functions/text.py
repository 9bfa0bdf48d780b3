"""SQL expressions for normalising text values and column names."""

from riskloom.functions.sql import literal

# Unicode whitespace code points, plus the separators U+001C to U+001F.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from `text`. Spark's default `trim` only removes spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def is_blank(text: str) -> str:
    """Check whether `text` is null, empty or whitespace-only."""
    return f"({text} IS NULL OR NOT {_starts_with_visible_char(text)} AND {strip_whitespace(text)} = '')"


def clean_text(text: str) -> str:
    """Trim and lowercase `text`, preserving internal whitespace and accents."""
    is_trimmed = f"{_starts_with_visible_char(text)} AND {_starts_with_visible_char(f'substring({text}, -1)')}"
    return f"lower(if({is_trimmed}, {text}, {strip_whitespace(text)}))"


def yes_no(text: str) -> str:
    """Parse 'yes' or 'no' as a boolean, ignoring case and surrounding whitespace. Other values become null."""
    fallback = f"try_element_at(map('yes', true, 'no', false), lower({strip_whitespace(text)}))"
    return f"CASE {text} WHEN 'Yes' THEN true WHEN 'No' THEN false ELSE {fallback} END"


def truncate_with_hash(text: str) -> str:
    """Replace `text` longer than 128 characters with a unique 129-character value: its prefix and its SHA-256."""
    return f"if(length({text}) > 128, concat(left({text}, 64), '~', sha2({text}, 256)), {text})"


def column_name(header_cell: str) -> str:
    """A header cell in snake case: ' Has Co-Signer ' and 'HasCoSigner' both give has_co_signer."""
    underscored = f"translate({strip_whitespace(header_cell)}, ' -/', '___')"
    return f"lower(regexp_replace({underscored}, '(?<=[a-z0-9])(?=[A-Z])', '_'))"


def _starts_with_visible_char(text: str) -> str:
    """Build a fast-path check that lets most values skip the much more expensive whitespace stripping."""
    return f"({text} >= '!' AND {text} <= '~')"
