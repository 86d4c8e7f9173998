"""Line-first cleaning of documents with built-in Spark functions only.

Every line of a text is judged on its own: it must end like a sentence, if its
script marks that, must not be a navigation bar, boilerplate or mostly signs.  Lines that fail are
removed.  A document is rejected when that removes too much of it, and also
when it has too few words or repeats itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsift.functions.columns import with_column_once

BLANKS = " \t\n\x0b\f\r"
SIGNS = "#*$%&|<>"
WINDOW = 5

#: Phrases of cookie notices, footers and page controls.
BOILERPLATE = ("enable javascript", "cookie policy", "privacy policy", "terms of use", "terms of service", "all rights reserved", "lorem ipsum", "click here to", "subscribe to our newsletter")
#: Longer lines are paragraphs, which may speak of such things.
FOOTER_CHARS = 200
#: A sentence ends in the line or with it, closing quotes and brackets aside.
_ENDING = r"""[.!?:;…。！？][\])}"'»”’]*(?:$|[\x20\x09-\x0D])"""
#: The same for the marks of all other scripts (danda, Arabic full stop and so on).
_OTHER_MARKS = (
    r"\x{37E}\x{387}\x{589}\x{61B}\x{61D}-\x{61F}\x{6D4}\x{700}-\x{702}\x{7F9}\x{837}\x{839}\x{83D}\x{83E}\x{964}\x{965}"
    r"\x{F08}\x{F0D}-\x{F12}\x{104A}\x{104B}\x{1362}\x{1364}-\x{1368}\x{166E}\x{1735}\x{1736}\x{17D4}\x{17D5}\x{1803}\x{1809}"
    r"\x{1944}\x{1945}\x{1AA8}-\x{1AAB}\x{1B4E}\x{1B4F}\x{1B5A}\x{1B5B}\x{1B5E}\x{1B5F}\x{1B7D}-\x{1B7F}\x{1C3B}\x{1C3C}"
    r"\x{1C7E}\x{1C7F}\x{2024}\x{2026}\x{203C}\x{203D}\x{2047}-\x{2049}\x{2CF9}-\x{2CFB}\x{2E2E}\x{2E3C}\x{2E53}\x{2E54}"
    r"\x{2E60}\x{2E61}\x{3002}\x{A4FF}\x{A60E}\x{A60F}\x{A6F3}\x{A6F7}\x{A876}\x{A877}\x{A8CE}\x{A8CF}\x{A92F}\x{A9C8}\x{A9C9}"
    r"\x{AA5D}-\x{AA5F}\x{AAF0}\x{AAF1}\x{ABEB}\x{FE12}\x{FE15}\x{FE16}\x{FE52}\x{FE56}\x{FE57}\x{FF01}\x{FF0E}"
    r"\x{FF1A}\x{FF1B}\x{FF1F}\x{FF61}\x{10A56}\x{10A57}\x{10F55}-\x{10F59}\x{10F86}-\x{10F89}\x{11047}\x{11048}"
    r"\x{110BE}-\x{110C1}\x{11141}-\x{11143}\x{111C5}\x{111C6}\x{111CD}\x{111DE}\x{111DF}\x{11238}\x{11239}\x{1123B}\x{1123C}"
    r"\x{112A9}\x{113D4}\x{113D5}\x{1144B}\x{1144C}\x{115C2}\x{115C3}\x{115C9}-\x{115D7}\x{11641}\x{11642}\x{1173C}-\x{1173E}"
    r"\x{11944}\x{11946}\x{11A42}\x{11A43}\x{11A9B}\x{11A9C}\x{11C41}\x{11C42}\x{11EF7}\x{11EF8}\x{11F43}\x{11F44}"
    r"\x{16A6E}\x{16A6F}\x{16AF5}\x{16B37}\x{16B38}\x{16B44}\x{16D6E}\x{16D6F}\x{16E98}\x{1BC9F}\x{1DA88}"
)
_OTHER_ENDING = rf"""[{_OTHER_MARKS}][\])}}"'»”’」』）》〉】]*(?:$|[\x20\x09-\x0D])"""
#: Thai, Lao and the Tai scripts write no mark at the end of a sentence.
_UNMARKED = r"\p{IsThai}\p{IsLao}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Viet}"
#: Three or more entries between bars, arrows or bullets; such marks and signs.
_MARKS = r"[#*$%&|<>»•·]"
_NAVIGATION = r"^[^|>»•·]*(?:[|»•·]|>)[^|>»•·]*(?:[|»•·]|>)"


def words_of(text: Column) -> Column:
    """Runs of characters without ``\\x20`` and ``\\x09`` to ``\\x0D``."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def without(text: Column, chars: str) -> Column:
    """``text`` without any of the characters."""
    return reduce(lambda left, char: F.replace(left, F.lit(char), F.lit("")), chars, text)


def repeated_words(hashes: Column, width: int = WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that occur more than once.

    A repeated window holds repeated pairs, so a text whose pairs all differ is
    done early.  Otherwise windows are sorted by hash, so that equal ones are
    neighbours; the places of those that have an equal neighbour, in order, say
    how many words they cover.
    """
    pairs = F.zip_with(hashes, F.slice(hashes, F.lit(2), F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda o: _let(_doubled(o), lambda places: _span(places, width)))

    return (
        F.when(F.size(hashes) <= width, F.lit(0))
        .when(_all_differ(pairs), F.lit(0))
        .otherwise(_let(windows, lambda w: F.when(_all_differ(w), F.lit(0)).otherwise(covered(w))))
    )


def _all_differ(values: Column) -> Column:
    return _let(values, lambda v: F.size(F.array_distinct(v)) == F.size(v))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _doubled(ordered: Column) -> Column:
    same = lambda i, step: F.get(ordered, i + step)["h"].eqNullSafe(F.get(ordered, i)["h"])
    return F.sort_array(F.transform(F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: same(i, -1) | same(i, 1)), lambda i: F.get(ordered, i)["i"]))


def _span(places: Column, width: int) -> Column:
    step = lambda p, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1) - p, F.lit(width)))
    return F.aggregate(F.transform(places, step), F.lit(0), lambda total, n: total + n)


def good_line(line: Column, marked: Column) -> Column:
    """Whether a line reads like prose; lines without words are kept as they are.

    ``marked`` tells whether the text has any sign or bar at all.
    """
    lowered = F.lower(line)
    boilerplate = (F.length(line) < FOOTER_CHARS) & reduce(lambda a, b: a | b, (F.contains(lowered, F.lit(phrase)) for phrase in BOILERPLATE))
    signs = F.length(line) - F.length(F.translate(line, SIGNS, ""))
    crowded = marked & ((10 * signs > F.length(line)) | line.rlike(_NAVIGATION))
    unmarked = line.rlike(f"[{_UNMARKED}]") & (2 * F.length(F.regexp_replace(line, f"[^{_UNMARKED}]", "")) > F.length(line))
    ended = line.rlike(_ENDING) | line.rlike(_OTHER_ENDING) | unmarked
    return (ended & ~boilerplate & ~crowded) | (F.btrim(line, F.lit(BLANKS)) == "")


def judged(docs: DataFrame, text_col: str = "text", max_lost_percent: int = 50, into: str = "quality") -> DataFrame:
    """Add the struct column ``into`` to every row.

    Its fields are the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; ``base_failed``, true below ten
    words or when more than a fifth of them repeat; ``cleaned``, the text
    without failed lines; and ``kept``, the verdict.

    Null and empty texts have no words and are not kept.  A column that is
    already called that is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = words_of(text)
    lines = F.split(text, "\n", -1)
    measured = with_column_once(
        with_column_once(docs, into, text.rlike(_MARKS)),
        into,
        F.struct(
            F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"),
            F.filter(lines, lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
            F.array_join(F.filter(lines, lambda line: good_line(line, F.col(into))), "\n").alias("cleaned"),
            F.length(without(text, BLANKS)).cast("long").alias("word_chars"),
            F.when(F.col(into), F.length(text) - F.length(without(text, SIGNS))).otherwise(0).cast("long").alias("n_symbols"),
        ),
    )
    q = F.col(into)
    counted = with_column_once(
        measured,
        into,
        F.struct(
            F.size(q["hashes"]).cast("long").alias("n_words"),
            q["word_chars"].alias("word_chars"),
            q["n_symbols"].alias("n_symbols"),
            (F.size(q["lines"]) - F.size(F.array_distinct(q["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(q["hashes"]).cast("long").alias("n_repeat_words"),
            q["cleaned"].alias("cleaned"),
        ),
    )
    base_failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    left = F.length(without(q["cleaned"], BLANKS))
    enough = 100 * left >= (100 - max_lost_percent) * q["word_chars"]
    return counted.withColumn(into, q.withField("base_failed", base_failed).withField("kept", ~base_failed & enough))
