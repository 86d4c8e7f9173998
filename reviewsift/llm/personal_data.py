"""Find personal data with built-in Spark functions only.

Regular expressions propose spans, validators confirm them, and words nearby
raise the score.  E-mail and network addresses, card and phone numbers need no
context.  Bank accounts (IBAN) pass a mod-97 check; national ids have no
checksum and are reported only when a word nearby says what they are.

The patterns never try a second start inside a run that has failed, so a text
is scanned in time proportional to its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsift.functions.columns import with_column_once

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
#: Matches gathered at a time.
BLOCK = 200
_SPANS = "array<struct<start: int, end: int, score: double>>"

#: Countries by the length of their bank account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
#: A match ends where its country's numbers do, whatever words follow.
_IBAN = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """A pattern with its score, what its context adds and the least score to report."""

    name: str
    pattern: str
    hint: str  # a cheap pattern that every text with a match fits
    score: float = 1.0
    context: str = ""
    needed: float = 0.5


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}", 0.6, r"iban|account|konto|cuenta|compte"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]", 0.3, r"ssn|social security|national id|tax id"),
)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod97(found: Column) -> Column:
    """Remainder of an IBAN read as a number, letters counting from 10."""
    compact = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def step(left: Column, char: Column) -> Column:
        value = F.ascii(char)
        return F.when(value >= 65, (left * 100 + value - 55) % 97).otherwise((left * 10 + value - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return ~found.rlike(r"(?:^|\.)0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        count = F.length(_digits(found))
        return F.when(F.length(found) >= 16, count.between(16, 19) & F.call_function("luhn_check", _digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    if kind == "iban":
        return _mod97(found) == 1
    return F.lit(True)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind by start, in code points, ends exclusive.

    Matches and the texts between them alternate; their lengths give the places.
    Each step of an aggregate copies the spans found so far, so they are gathered
    in short blocks first.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.transform(F.split(text, kind.pattern, -1), lambda gap: F.length(gap))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        if kind.context:
            around = F.lower(F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, end - start + 2 * CONTEXT_CHARS))
            score = F.when(around.rlike(rf"\b(?:{kind.context})\b"), kind.score + 0.3).otherwise(kind.score)
        else:
            score = F.lit(kind.score)
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), score.cast("double").alias("score"))
        kept = F.when(_valid(kind.name, pair["found"]) & (score >= kind.needed), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    nothing = F.array().cast(_SPANS)

    def gather(state: Column, block: Column) -> Column:
        begun = F.struct(state["at"].alias("at"), nothing.alias("spans"))
        return F.aggregate(block, begun, step, lambda s: F.struct(s["at"].alias("at"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks")))

    def blocks(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda at: F.slice(pairs, at, F.lit(BLOCK)))

    none_yet = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
    # The one-element array gives the pairs a name, so they are made once.
    all_blocks = F.flatten(F.transform(F.array(pairs), lambda p: F.when(F.size(p) > 0, blocks(p)).otherwise(F.array())))
    return F.when(text.rlike(kind.hint), F.aggregate(all_blocks, none_yet, gather, lambda s: F.flatten(s["blocks"]))).otherwise(nothing)


def with_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add the struct column ``personal_data``: per kind its spans with scores.

    Null and empty texts have no spans.  A column that is already called
    ``personal_data`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return with_column_once(docs, "personal_data", F.struct(*(spans_of(text, kind).alias(kind.name) for kind in kinds)))


def described(found: Column, kinds: tuple[str, ...]) -> Column:
    """Spans of the named kinds as ``kind:start:end``, comma-joined."""

    def named(kind: str) -> Column:
        # A second parameter of the function would receive the span's position.
        return F.transform(found[kind], lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    return F.array_join(F.flatten(F.array(*map(named, kinds))), ",")
