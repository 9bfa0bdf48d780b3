"""Secret scans with built-in functions only: known shapes by pattern, and other keys by how random they look.

Two first-order character Markov models are trained from labelled strings, one of random strings and one of ordinary
identifiers. A long token counts as a secret when the log-likelihood ratio favours the first.
"""

import json
import math
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.expressions import hash_fraction, let

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Words that are common in names in source code, which a corpus of prose may lack.
_CODE_WORDS = """
abstract account adapter address application array async attribute backup block buffer build cache callback check
class client column command config connection context control count create current database debug default delete
display document download element error event exception execute export factory field file filter format function get
global group handler header http image index input instance interface item java job json key layout length library
list load local lock manager map max message method model module name network node number object offset option output
package parse path policy process project property provider proxy public query queue read request resource response
result schema service session set size source start status stream string switch sync system table task test thread
time type update user util value version view window work wrapper write xml zone
""".split()


class RandomnessModel(NamedTuple):
    """For each character after another or at the start, by how many bits it is likelier in a random string."""

    transition_bits: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """The evidence in bits that a non-empty `token` over `ALPHABET` is random rather than ordinary."""
        table = F.from_json(F.lit(json.dumps(self.transition_bits)), "array<double>")
        return F.aggregate(
            _transitions(token),
            F.lit(0.0),
            lambda total, transition: total + table[transition],
        )


def fit_randomness_model(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Train both Markov models from `samples` (`token`, `is_secret`). Nulls and foreign characters are skipped.

    Only the counts are collected, two for each pair of characters. Without samples no token looks random.
    """
    token = F.regexp_replace("token", f"[^{_TOKEN_CHARACTER[1:]}", "")
    usable = samples.where(F.col("is_secret").isNotNull() & (token != ""))
    transitions = usable.select(
        "is_secret", F.explode(_transitions(token)).alias("transition")
    )
    counts = {
        (label, step): n
        for label, step, n in transitions.groupBy("is_secret", "transition")
        .count()
        .collect()
    }

    def log_probabilities(is_secret: bool, state: int) -> list[float]:
        row = [
            counts.get((is_secret, state * len(ALPHABET) + at), 0) + smoothing
            for at in range(len(ALPHABET))
        ]
        return [math.log2(count / sum(row)) for count in row]

    rows = (
        zip(log_probabilities(True, state), log_probabilities(False, state))
        for state in range(len(ALPHABET) + 1)
    )
    return RandomnessModel(
        [round(random - ordinary, 4) for row in rows for random, ordinary in row]
    )


def generate_labelled_samples(
    docs: DataFrame, documents: int = 2000, words_each: int = 60, keys: int = 3000
) -> DataFrame:
    """Training strings for a corpus that has no hand-labelled ones.

    The ordinary ones join words in the usual styles of identifiers: common words of source code, and the first
    `words_each` of about `documents` texts drawn by a hash. The secret ones are `keys` digests in each of the
    usual encodings of keys.
    """
    numbers = docs.sparkSession.range(keys)
    drawn = docs.where(hash_fraction("text") < documents / max(1, docs.count()))
    words = F.slice(
        F.regexp_extract_all(
            "text", F.lit(r"(?<!\S)[A-Za-z][a-z]{1,19}(?![^\s.,])"), 0
        ),
        1,
        words_each,
    )
    starts = F.expr("explode(sequence(1, greatest(1, size(words)), 3))")
    prose = drawn.select(words.alias("words")).distinct().withColumn("start", starts)
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    picks = (
        vocabulary[F.pmod(F.hash("id", F.lit(place)), F.lit(len(_CODE_WORDS)))]
        for place in range(3)
    )
    phrases = prose.selectExpr("slice(words, start, 3) AS words").union(
        numbers.select(F.array(*picks))
    )
    ordinary = phrases.selectExpr("lower(array_join(words, ' ')) AS phrase").selectExpr(
        """explode(array(
            replace(phrase, ' '), replace(initcap(phrase), ' '), replace(phrase, ' ', '_'), replace(phrase, ' ', '-'),
            upper(replace(phrase, ' ', '_')), concat(replace(phrase, ' ', '/'), '/', pmod(hash(phrase), 3000)),
            concat(replace(initcap(phrase), ' '), if(hash(phrase) > 0, '_', ''), pmod(hash(phrase), 100))
        )) AS token""",
        "false AS is_secret",
    )
    digests = numbers.selectExpr("sha2(string(id), 256) AS hex").selectExpr(
        "hex", "base64(unhex(hex)) AS text"
    )
    secret = digests.selectExpr(
        "hex", "text", "translate(text, '+/=', '') AS plain"
    ).selectExpr(
        """explode(array(
            left(hex, 32), upper(right(hex, 32)), text, translate(text, '+/', '-_'), plain, upper(plain), lower(plain)
        )) AS token""",
        "true AS is_secret",
    )
    return ordinary.union(secret)


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits: float = 16.0,
    with_names: bool = False,
) -> DataFrame:
    """`docs` with the `secrets` of each whole `text`: (`kind`, `start`, `end`), by start and then as in `KINDS`.

    Offsets count code points from 0 and the end is exclusive. Spans of one kind never overlap.

    - `assign`: the value, of 6 or more characters, given to a name such as `password` or `api_key`
    - `access`: a cloud access key id of 20 or more characters
    - `hex`: 24 or more lower-case hexadecimal digits
    - `random`: a token of `min_length` or more characters, one a letter, whose ratio reaches `min_bits`

    With `with_names`, an `assign` span is the whole assignment, from the name to the end of the value.
    Null and empty texts have no secrets. Every row is scanned, and a column named `secrets` is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def assigned_length(match: Column) -> Column:
        value = F.regexp_extract(match, _ASSIGNMENT, 2)
        return F.when(F.length(value) >= 6, F.length(match if with_names else value))

    def random_length(match: Column) -> Column:
        return F.when(
            match.rlike("[A-Za-z]") & (model.log_likelihood_ratio(match) >= min_bits),
            F.length(match),
        )

    spans = F.concat(
        _match_spans(text, "assign", _ASSIGNMENT, assigned_length),
        _match_spans(text, "access", _ACCESS_KEY),
        _match_spans(text, "hex", _HEX),
        _match_spans(
            text, "random", f"{_TOKEN_CHARACTER}{{{min_length},}}", random_length
        ),
    )
    secrets = F.transform(
        F.sort_array(spans),
        lambda s: F.struct(*(s[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return docs.withColumn("secrets", secrets)


def _match_spans(
    text: Column,
    kind: str,
    pattern: str,
    secret_length: Callable[[Column], Column] = F.length,
) -> Column:
    """The last `secret_length` characters of each match. A match whose length is null is dropped.

    A match ends at the total length of the matches and gaps so far, so the text is never searched again for it.
    """

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - secret_length(match),
            "rank": F.lit(KINDS.index(kind)),
            "kind": F.lit(kind),
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()), end.alias("end")
        )

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.filter(
            F.zip_with(matches, ends, span), lambda found: found["start"].isNotNull()
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling strides, which takes n log n steps where appending to an array would take n squared."""

    def add_earlier(sums: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            sums, lambda own, at: own + F.coalesce(F.get(sums, at - stride), F.lit(0))
        )

    return let(
        numbers,
        lambda own: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(own)))), own, add_earlier
        ),
    )


def _transitions(token: Column) -> Column:
    """The number of each character's transition. State 0 is the start, and state i follows the i-th character."""

    def numbered(states: Column) -> Column:
        return F.transform(
            states,
            lambda own, at: F.coalesce(F.get(states, at - 1), F.lit(0)) * size
            + own
            - 1,
        )

    size = len(ALPHABET)
    return let(
        F.transform(
            F.split(token, ""), lambda character: F.position(character, F.lit(ALPHABET))
        ),
        numbered,
    )
