"""Masking unwanted words and the counts derived from masked text.

Masking rule: entries apply one after another in list order.  A match is the
entry's characters taken literally, under simple case folding with all forms of i
equal, not preceded by a word character, together with every word character that follows it; each match
becomes exactly five asterisks.  Word characters are Unicode letters, digits
and underscore.

Each entry becomes one Java regular expression evaluated by
``regexp_replace``, so masking stays inside whole-stage codegen.  Runs of
consecutive entries made only of word characters are merged into one
pattern: such a match always spans a whole word, so masking with any of
them cannot create or destroy a match of another, and one pass gives the same
text as one pass per entry.  Most texts hold no other entries; one pass over
all plain words is enough for them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewsift.functions.folding import any_case, mask_fold

MASK = "*****"
WORD_CLASS = r"[\p{L}\p{N}_]"
NOT_AFTER_WORD = r"(?<![\p{L}\p{N}_])"


def is_word_char(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in ("L", "N")


def _literal(entry: str) -> str:
    """Every character of an entry taken literally, in any case."""
    return "".join(map(any_case, entry))


def first_char_guard(entries: Sequence[str]) -> str:
    """A lookahead for the entries' first characters.

    Most positions in a text start no entry; one class test rejects them
    before the entries are tried.  Java tests one flat class much faster than
    a union of classes.
    """
    return "(?=[" + "".join(sorted({any_case(e[0]).strip("[]") for e in entries if e})) + "])"


def entry_pattern(entry: str) -> str:
    return f"{first_char_guard([entry])}{NOT_AFTER_WORD}{_literal(entry)}{WORD_CLASS}*"


def tree_pattern(entries: Sequence[str]) -> str:
    """One pattern for all of ``entries``, which share their common beginnings.

    A match takes in the rest of the word, so an entry that begins with another
    one adds nothing and is left out.
    """
    tree: dict = {}
    for entry in entries:
        node = tree
        for char in mask_fold(entry):
            if None in node:
                break
            node = node.setdefault(char, {})
        else:
            node.clear()
            node[None] = {}

    def pattern(node: dict) -> str:
        branches = [any_case(char) + pattern(below) for char, below in node.items() if char is not None]
        return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})" if branches else ""

    return f"{first_char_guard(entries)}{NOT_AFTER_WORD}{pattern(tree)}{WORD_CLASS}*"


def entry_groups(entries: Sequence[str]) -> list[list[int]]:
    """Entry positions grouped so each group can be applied in one regex pass.

    A group is either one entry, or a run of consecutive entries made only of
    word characters (their matches are whole words, so one pattern gives
    the same text as applying them one by one).
    """
    groups: list[list[int]] = []
    run: list[int] = []
    for i, entry in enumerate(entries):
        if entry and all(is_word_char(ch) for ch in entry):
            run.append(i)
            continue
        if run:
            groups.append(run)
            run = []
        groups.append([i])
    if run:
        groups.append(run)
    return groups


def group_pattern(entries: Sequence[str], group: Sequence[int]) -> str:
    words = list(dict.fromkeys(entries[i] for i in group))
    return entry_pattern(words[0]) if len(words) == 1 else tree_pattern(words)


def mask_patterns(entries: Sequence[str]) -> list[str]:
    """Regexes that, applied in order, mask exactly as the entries do one by one."""
    return [group_pattern(entries, g) for g in entry_groups(entries)]


def plain_entries(entries: Sequence[str]) -> list[int]:
    """Positions of the plain words, if one pass over them masks every text that no other entry matches; else none.

    Masking a plain word replaces a whole word by five asterisks.  That can only
    make a match of an entry that begins with no word character, ends with an
    asterisk or holds a mask.
    """
    plain = [i for i, entry in enumerate(entries) if entry and all(map(is_word_char, entry))]
    others = [entry for i, entry in enumerate(entries) if i not in set(plain)]
    settled = all(entry and is_word_char(entry[0]) and entry[-1] != "*" and MASK not in entry for entry in others)
    return plain if others and settled else []


def has_other_entry(text: Column, entries: Sequence[str], plain: Sequence[int]) -> Column:
    """Whether an entry that is not among the ``plain`` positions matches in ``text``."""
    return has_entry(text, [entry for i, entry in enumerate(entries) if i not in set(plain)])


def mask_text(text: Column, entries: Sequence[str]) -> Column:
    """``text`` with every entry's matches replaced by five asterisks."""
    masked, patterns = text, mask_patterns(entries)
    for pattern in patterns:
        masked = F.regexp_replace(masked, F.lit(pattern), F.lit(MASK))
    if len(patterns) < 2:
        return masked
    if plain := plain_entries(entries):
        at_once = F.regexp_replace(text, F.lit(group_pattern(entries, plain)), F.lit(MASK))
        masked = F.when(has_other_entry(text, entries, plain), masked).otherwise(at_once)
    return F.when(has_entry(text, entries), masked).otherwise(text)


def has_entry(text: Column, entries: Sequence[str]) -> Column:
    """Whether any entry matches in ``text``; masking leaves all other texts as they are."""
    return text.rlike(tree_pattern(entries))


def mask_count(masked: Column) -> Column:
    """Non-overlapping runs of five asterisks, typed ones included; never null."""
    removed = F.length(masked) - F.length(F.replace(masked, F.lit(MASK), F.lit("")))
    return F.coalesce((removed / F.lit(len(MASK))).cast("long"), F.lit(0).cast("long"))


def token_count(masked: Column) -> Column:
    """Number of U+0020 spaces plus one."""
    return (F.length(masked) - F.length(F.replace(masked, F.lit(" "), F.lit("")))).cast("long") + F.lit(1)


def mask_ratio(masks: Column, tokens: Column) -> Column:
    """masks / tokens rounded half up to two places, 0.0 when nothing is masked.

    Computed in integers: floor((200 k + n) / (2 n)) / 100 is k / n rounded
    half up, with no binary rounding of the quotient.
    """
    hundredths = whole_div(F.lit(200) * masks + tokens, F.lit(2) * tokens)
    return F.when(masks > 0, hundredths / F.lit(100.0)).otherwise(F.lit(0.0))


def whole_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero, exact for all longs; null for a divisor of 0."""
    return F.call_function("div", numerator.cast("long"), F.nullif(denominator.cast("long"), F.lit(0).cast("long")))


def review_length(masked: Column) -> Column:
    """Unicode code points of the masked text."""
    return F.length(masked).cast("long")
