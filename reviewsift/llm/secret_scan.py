"""Find credentials in texts: fixed patterns and a battery of randomness tests.

Assignments to secret names, access keys and long hexadecimal strings are found
by pattern.  Other long tokens are tested for being random.  A token's encoding
(hexadecimal, base 32, letters of one case or both with digits, base 64) is
inferred from its characters, and three tests ask whether it could be random in that encoding: chi-squared
uniformity of the alphabet, runs of character classes and serial correlation.
A token that fails one is ordinary.

Ordinary tokens may pass by chance, short ones more often.  What passes gets the
probability that an ordinary token of its length and encoding changes between
character classes as often.  Within each encoding and band of lengths, over the
whole corpus, the Benjamini-Hochberg rule sets how small this must be, so that about one reported
token in a hundred is ordinary, however many tokens the corpus has.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsift.session import ship_package

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Alphabets by inferred encoding, the first that holds every character counts,
#: and how often ordinary tokens change between letter cases, digits and signs.
#: Those of one case are words and numbers, which change less.
ALPHABETS = (
    (_DIGITS + "ABCDEF", 0.05),
    (_UPPER + "234567", 0.05),
    (_UPPER + _DIGITS, 0.05),
    (_LOWER + _DIGITS, 0.05),
    (_UPPER + _LOWER + _DIGITS, 0.2),
    (_UPPER + _LOWER + _DIGITS + "+/", 0.2),
    (_UPPER + _LOWER + _DIGITS + "-_", 0.2),
)
_CHARS = [frozenset(alphabet) for alphabet, _ in ALPHABETS]
#: Share of random tokens that the battery may turn away.
LEVEL = 0.001
#: First lengths of the bands.
BANDS = (20, 24, 32, 48, 64)
FALSE_SHARE = 0.01
#: Tenths of a power of ten in which probabilities are counted.
_FINEST = 400

_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))


def _class(char: str) -> int:
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _encoding(token: str) -> int | None:
    chars = set(token)
    return next((k for k, known in enumerate(_CHARS) if chars <= known), None)


def chance_of_ordinary(token: str) -> float:
    """Probability that an ordinary token looks as random; 1 if it fails the battery."""
    token = token.rstrip("=")
    n, encoding = len(token), _encoding(token)
    if encoding is None or n < BANDS[0]:
        return 1.0
    alphabet, ordinary = ALPHABETS[encoding]
    size = len(alphabet)
    uniform = size / n * sum(token.count(char) ** 2 for char in set(token)) - n
    p_uniform = math.erfc((uniform - (size - 1)) / math.sqrt(2 * (size - 1)) / math.sqrt(2)) / 2

    classes = [_class(char) for char in token]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    shares = [sum(_class(char) == k for char in alphabet) / size for k in range(4)]
    expected = 1 - sum(share**2 for share in shares)
    p_runs = _two_sided((changes - (n - 1) * expected) / math.sqrt((n - 1) * expected * (1 - expected)))

    places = [alphabet.index(char) for char in token]
    mean = sum(places) / n
    spread = sum((p - mean) ** 2 for p in places)
    serial = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:])) / spread if spread else 1.0
    p_serial = _two_sided(serial * math.sqrt(n))

    if min(p_uniform, p_runs, p_serial) < LEVEL / 3:
        return 1.0
    # Upper tail of a binomial distribution, bounded by its divergence.
    share = changes / (n - 1)
    if share <= ordinary:
        return 1.0
    apart = share * math.log(share / ordinary)
    if share < 1:
        apart += (1 - share) * math.log((1 - share) / (1 - ordinary))
    return math.exp(-(n - 1) * apart)


def _band(token: str) -> int:
    """Number of the token's encoding and band of lengths; mixed alphabets come last."""
    token = token.rstrip("=")
    encoding = _encoding(token)
    return (len(ALPHABETS) if encoding is None else encoding) * 100 + max(first for first in BANDS if first <= len(token))


def _rarity(chance: float) -> int:
    return _FINEST if chance <= 10 ** (-_FINEST / 10) else int(-10 * math.log10(chance))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns by start, then kind."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _tested(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, band and rarity of every long token outside ``taken``."""
    covered = bytearray(len(text) if taken else 0)
    for _, start, end in taken:
        covered[start:end] = b"\1" * (end - start)
    for m in _TOKEN.finditer(text):
        if 1 not in covered[m.start() : m.end()]:
            yield m.start(), m.end(), _band(m[0]), _rarity(chance_of_ordinary(m[0]))


def rarity_limits(texts: DataFrame, text_col: str = "text", false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Rarity that a token of each band must have to be reported.

    Counts the tokens of all texts by band and rarity.  The result has one
    entry per band in which anything is reported.
    """
    ship_package(texts.sparkSession)

    @F.arrow_udf("array<struct<band: int, rarity: int>>")
    def tested(rows: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"band": pa.int32(), "rarity": pa.int32()}))
        found = ([{"band": band, "rarity": rarity} for _, _, band, rarity in _tested(text, pattern_spans(text))] for text in (row.as_py() or "" for row in rows))
        return pa.array(list(found), kind)

    counts = texts.select(F.inline(tested(F.col(text_col)))).groupBy("band", "rarity").count()
    rarer = Window.partitionBy("band").orderBy(F.desc("rarity"))
    passed, total = F.sum("count").over(rarer), F.sum("count").over(Window.partitionBy("band"))
    allowed = counts.withColumn("expected", total * F.pow(F.lit(10.0), -F.col("rarity") / 10)).withColumn("passed", passed)
    limits = allowed.filter(F.col("expected") <= false_share * F.col("passed")).groupBy("band").agg(F.min("rarity").alias("limit"))
    return {row["band"]: row["limit"] for row in limits.collect()}  # a row per band at most


def secret_spans(text: Column, limits: dict[int, int]) -> Column:
    """``array<struct<kind, start, end>>`` by start, then kind; ends are exclusive.

    Offsets count code points.  Null and empty texts have no spans.  ``limits``
    come from :func:`rarity_limits`; without any, only patterns are reported.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(rows: pa.Array) -> pa.Array:
        found = []
        for text in (row.as_py() or "" for row in rows):
            own = pattern_spans(text)
            own += [("random", start, end) for start, end, band, rarity in _tested(text, own) if band in limits and rarity >= limits[band]]
            own.sort(key=lambda span: (span[1], KINDS.index(span[0])))
            found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in own])
        return pa.array(found, _SPANS)

    return spans(text)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans count as one.

    A null text stays null.  The time grows with the text, however many spans it has.
    """

    def replaced(text: str, found: list[dict]) -> str:
        pieces, at = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in found):
            if start >= at:
                pieces += [text[at:start], mark]
            at = max(at, end)
        return "".join([*pieces, text[at:]])

    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array((replaced(text.as_py(), own.as_py()) for text, own in zip(texts, found)), pa.string())

    # Only texts with spans travel to Python.
    hit = F.size(spans) > 0
    return F.when(hit, replace(F.when(hit, text).otherwise(""), F.when(hit, spans).otherwise(F.array()))).otherwise(text)
