"""Licence detection that finds all notice phrases and SPDX tags in one Aho-Corasick pass over each text."""

import re
from collections.abc import Collection, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.batches import append_batch_columns
from riskloom.llm.licence_expressions import LicenceTerms, evaluate, to_postfix

_RESERVED = "all-rights-reserved"

# Maps notice phrases (lowercase, without punctuation) to licence labels.
CORE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = CORE_NOTICES | {
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license 2": "apache-2",
    "apache org licenses license 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "under the isc license": "isc",
    "boost software license": "bsl-1",
    "free and unencumbered software released into the public domain": "unlicense",
    "dedicated to the public domain": "public-domain",
    "cc0 1 0 universal": "cc0",
    "under cc by 4": "cc-by",
    "creative commons attribution 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "all rights reserved": _RESERVED,
}
PERMISSIVE = frozenset(
    "0bsd apache-2 bsd bsd-2-clause bsd-3-clause bsl-1 cc-by cc0 isc mit mit-0 public-domain unlicense zlib".split()
)

_TAG = "spdx license identifier"
_AFTER_TAG = re.compile(r"[\"']?[ \t]*[:=]?[ \t]*[\"']?")
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_TAG_SCORE = 1.0
_NOTICE_SCORE = 0.8
_MALFORMED_TAG_SCORE = 0.3
_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "labels array<string>, score double, permitted boolean"
)


class _ScanResult(NamedTuple):
    n_words: int
    notices: list[tuple[int, str, str]]
    labels: list[str]
    score: float
    permitted: bool | None


def scan_licences(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    allowed: Collection[str] = PERMISSIVE,
) -> DataFrame:
    """Scan the full `text` of each row for licence declarations and add the results to `docs`.

    `n_words` counts runs of letters, digits and non-ASCII characters. `notices` lists every phrase match with its
    starting word index, and `labels` lists the sorted licences from notices and `SPDX-License-Identifier` tags.
    `score` is the confidence: 1 for a well-formed tag, 0.8 for a notice, 0.3 for a malformed tag, otherwise 0.
    `permitted` is true if the `allowed` licences satisfy every tag and every notice not covered by a tag. When
    notices start at the same word only the longest applies, and "all rights reserved" applies only if no licence is
    granted. A malformed tag makes `permitted` false, and a text with no declarations makes it null.

    Null text is treated as empty. Every row is scanned, and existing columns with the output names are replaced.
    """
    patterns = {
        _normalise_words(phrase.encode()): (phrase, label)
        for phrase, label in {**notices, _TAG: None}.items()
    }

    def scan_batch(texts: pa.Array) -> list:
        automaton = ahocorasick.Automaton()
        for pattern, (phrase, label) in patterns.items():
            automaton.add_word(pattern, (pattern.count(" ") - 1, phrase, label))
        automaton.make_automaton()
        return list(
            zip(
                *(
                    _scan(text or b"", automaton, allowed)
                    for text in texts.cast(pa.binary()).to_pylist()
                )
            )
        )

    return append_batch_columns(docs, "text", _SCHEMA, scan_batch)


def _scan(
    text: bytes, automaton: ahocorasick.Automaton, allowed: Collection[str]
) -> _ScanResult:
    normalised = _normalise_words(text)
    notices = []
    tag_word_indices = set()
    prev_end = 0
    words_read = 0
    for end, (length, phrase, label) in automaton.iter(normalised):
        words_read = words_read + normalised.count(" ", prev_end, end)
        prev_end = end
        if label is None:
            tag_word_indices.add(words_read - 1)
        else:
            notices.append((words_read - length, phrase, label))
    labels, tags, score = (
        {label for _, _, label in notices},
        [],
        _NOTICE_SCORE if notices else 0.0,
    )
    if tag_word_indices:
        tags = [
            postfix and evaluate(postfix, allowed)
            for postfix in _parse_spdx_expressions(text, tag_word_indices)
        ]
        labels = labels.union(*(terms.labels for terms in tags if terms))
        score = max(score, _TAG_SCORE if any(tags) else _MALFORMED_TAG_SCORE)
    # Matches are ordered by end position, so the last match for each starting word is the longest.
    longest_matches = {word_index: label for word_index, _, label in notices}
    permitted = (
        _is_permitted(set(longest_matches.values()), tags, allowed)
        if notices or tags
        else None
    )
    return _ScanResult(
        normalised.count(" ") - 1, sorted(notices), sorted(labels), score, permitted
    )


def _is_permitted(
    notice_labels: set[str], tags: list[LicenceTerms | None], allowed: Collection[str]
) -> bool:
    """Check tags and notices against `allowed`. Tags override matching notices, e.g. `gpl-2` covers a `gpl` notice."""
    if not all(terms and terms.permitted for terms in tags):
        return False
    tag_labels = {f"{label}-" for terms in tags for label in terms.labels}
    required_labels = (
        notice_labels - {_RESERVED} if tags or len(notice_labels) > 1 else notice_labels
    )
    return all(
        label in allowed or any(tag.startswith(f"{label}-") for tag in tag_labels)
        for label in required_labels
    )


def _normalise_words(text: bytes) -> str:
    """Return the ASCII-lowercased words with a single space around each, decoded as one character per byte."""
    return b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


def _parse_spdx_expressions(
    text: bytes, tag_word_indices: set[int]
) -> list[list[str] | None]:
    original = text.decode("latin-1")
    words = enumerate(re.finditer(rb"[^ ]+", text.translate(_NORMALISATION_TABLE)))
    tag_ends = (word.end() for index, word in words if index in tag_word_indices)
    return [
        to_postfix(original, _AFTER_TAG.match(original, end).end()) for end in tag_ends
    ]
