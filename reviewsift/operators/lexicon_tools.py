"""Tuning the unwanted-word list: dead entries, hits per entry, impact of a change."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsift.functions import text as X
from reviewsift.functions.folding import folded, mask_fold, mask_folded
from reviewsift.functions.columns import with_column_once
from reviewsift.functions.timefn import is_outdated
from reviewsift.operators.moderation import with_text_measures
from reviewsift.operators.routing import profane
from reviewsift.operators.versions import KEY

WORD_START = r"\A[\p{L}\p{N}_]"

# Reference SQL over the loaded word list registered as ``lexicon``
# (entry_id, run_id, word): every earlier entry that starts with a word
# character and, lower-cased, prefixes the entry.
LEXICON_DEAD_ENTRIES_SQL = r"""
SELECT e.entry_id, e.word, min(p.entry_id) AS covered_by
FROM lexicon e JOIN lexicon p
  ON p.entry_id < e.entry_id
 AND regexp_matches(p.word, '^[\pL\pN_]')
 AND starts_with(lower(e.word), lower(p.word))
GROUP BY e.entry_id, e.word
"""


def lexicon_dead_entries(lexicon: DataFrame) -> DataFrame:
    """Entries an earlier entry already covers.

    ``E`` is dead when an entry ``P`` with a smaller ``entry_id`` starts with
    a word character and, case-folded, is a prefix of ``E``.  Each entry is
    expanded into its own prefixes and equi-joined with the folded entries,
    so no pair of unrelated entries is ever formed.
    """
    words = lexicon.select("entry_id", "word", folded(F.col("word")).alias("folded"))
    prefixes = words.select(
        "entry_id",
        "word",
        F.explode(F.sequence(F.lit(1), F.length("folded"))).alias("_n"),
        "folded",
    ).select("entry_id", "word", F.substring("folded", F.lit(1), F.col("_n")).alias("prefix"))
    coverers = words.where(F.col("word").rlike(WORD_START)).select(
        F.col("entry_id").alias("covered_by"), F.col("folded").alias("prefix")
    )
    joined = prefixes.join(coverers, "prefix").where(F.col("covered_by") < F.col("entry_id"))
    return joined.groupBy("entry_id", "word").agg(F.min("covered_by").alias("covered_by"))


def entry_owners(spark: SparkSession, entries_with_ids: Sequence[tuple[int, str]]) -> DataFrame:
    """``group_no, prefix, entry_id``: the folded beginning by which an entry claims a match of its group."""
    entries = [word for _, word in entries_with_ids]
    groups = [(number, i) for number, group in enumerate([*X.entry_groups(entries), X.plain_entries(entries)]) for i in group]
    return spark.createDataFrame(
        pa.table(
            {
                "group_no": pa.array([number for number, _ in groups], pa.int32()),
                "prefix": pa.array([mask_fold(entries_with_ids[i][1]) for _, i in groups], pa.string()),
                "entry_id": pa.array([entries_with_ids[i][0] for _, i in groups], pa.int64()),
            }
        )
    )


def lexicon_entry_hits(reviews: DataFrame, lexicon: DataFrame, entries_with_ids: Sequence[tuple[int, str]]) -> DataFrame:
    """Per entry: reviews it masks something in, and matches it replaces.

    Each entry counts on the text as earlier entries left it.  The matches of
    all entries are taken out of a text once; a match belongs to the earliest
    entry of its group that it begins with.  That entry is found by joining the
    beginnings of the matched words with the word list, so neither the plan nor
    the work per text grows with the number of plain words in the list.
    ``entries_with_ids`` holds the word list by ascending id.
    """
    entries = [word for _, word in entries_with_ids]
    owners = entry_owners(reviews.sparkSession, entries_with_ids)
    match = [*KEY, "group_no", "word"]
    counted = matched_words(reviews, entries, KEY).groupBy(*match).agg(F.count(F.lit(1)).alias("n"))
    longest = max(map(len, entries), default=1)
    sizes = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(longest)))
    begun = counted.select("*", F.explode(sizes).alias("_size")).withColumn("prefix", F.substring(mask_folded(F.col("word")), F.lit(1), F.col("_size")))
    owned = begun.join(owners, ["group_no", "prefix"]).groupBy(*match).agg(F.min("entry_id").alias("entry_id"), F.max("n").alias("n"))
    by_review = owned.groupBy("entry_id", *KEY).agg(F.sum("n").alias("n"))
    hits = by_review.groupBy("entry_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("n").alias("replacements"))
    none = F.lit(0).cast("long")
    return (
        lexicon.select("entry_id", "word")
        .join(hits, "entry_id", "left")
        .select("entry_id", "word", F.coalesce("reviews", none).alias("reviews"), F.coalesce("replacements", none).alias("replacements"))
    )


def lexicon_change_impact(reviews: DataFrame, old_entries: Sequence[str], new_entries: Sequence[str]) -> DataFrame:
    """Reviews whose masked text changes between two lexicons, with both ratios."""
    staged = with_column_once(reviews.select(*KEY, "text"), "old_text", X.mask_text(F.col("text"), old_entries))
    # A list that extends the old one masks on top of the old result.
    extends = list(new_entries[: len(old_entries)]) == list(old_entries)
    source, entries = ("old_text", new_entries[len(old_entries):]) if extends else ("text", new_entries)
    staged = with_column_once(staged, "new_text", X.mask_text(F.col(source), entries))
    changed = staged.where(F.col("old_text") != F.col("new_text"))

    def ratio(c):
        return X.mask_ratio(X.mask_count(F.col(c)), X.token_count(F.col(c)))

    measured = changed.select("restaurant_id", "review_id", ratio("old_text").alias("old_ratio"), ratio("new_text").alias("new_ratio"))
    return measured.withColumn(
        "became_profane", (F.col("old_ratio") < F.lit(0.20)) & (F.col("new_ratio") >= F.lit(0.20))
    )


def masked_with_matches(reviews: DataFrame, entries: Sequence[str]) -> DataFrame:
    """Mask ``text`` and add ``matches``: per group of entries (see ``text.entry_groups``) the words it replaced, as written.

    Texts that hold plain words only are masked in one pass; these words come as one more group.
    """

    def masked(text: Column, matches: Column) -> Column:
        return F.struct(text.alias("text"), matches.cast("array<struct<group_no:int,words:array<string>>>").alias("matches"))

    def replaced(state: Column, number: int, pattern: str) -> Column:
        words = F.struct(F.lit(number).alias("group_no"), F.regexp_extract_all(state["text"], F.lit(pattern), 0).alias("words"))
        return masked(F.regexp_replace(state["text"], F.lit(pattern), F.lit(X.MASK)), F.concat(state["matches"], F.array(words)))

    text, patterns, plain = F.col("text"), X.mask_patterns(entries), X.plain_entries(entries)
    result = untouched = masked(text, F.array())
    if entries:
        # Each step reads the text that the one before it left; an array of one value holds it.
        steps = F.array(untouched)
        for number, pattern in enumerate(patterns):
            steps = F.transform(steps, lambda state: replaced(state, number, pattern))
        by_group = F.get(steps, F.lit(0))
        if plain:
            at_once = replaced(untouched, len(patterns), X.group_pattern(entries, plain))
            by_group = F.when(X.has_other_entry(text, entries, plain), by_group).otherwise(at_once)
        result = F.when(X.has_entry(text, entries), by_group).otherwise(untouched)
    found = with_column_once(reviews, "_masked", result)
    return found.select(*(F.col("_masked.text").alias("text") if c == "text" else c for c in reviews.columns), "_masked.matches")


def matched_words(reviews: DataFrame, entries: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Every replaced substring, case-folded, one row per replacement; the columns in ``keep`` stay."""
    found = masked_with_matches(reviews.select(*keep, "text"), entries).select(*keep, F.inline("matches"))
    return found.select(*keep, "group_no", F.explode("words").alias("word")).withColumn("word", folded(F.col("word")))


def discard_explanations(latest: DataFrame, entries_with_ids: Sequence[tuple[int, str]], as_of: dt.datetime | str) -> DataFrame:
    """Why each discarded review was set aside, and the words masked in it with the entries that masked them.

    ``latest`` holds current versions with their text as stored; ``entries_with_ids``
    the word list by ascending id.  Words are listed as they stood when they were
    replaced, by entry and then from left to right.  Asterisks that the author typed
    count towards ``profane`` but are not listed.

    Texts are masked once, which yields the words as well.  As in
    ``lexicon_entry_hits``, the entry behind a word is found by joining the word's
    beginnings with the word list.
    """
    entries = [word for _, word in entries_with_ids]
    measured = with_text_measures(masked_with_matches(latest.select(*KEY, "text", "published_ts"), entries))
    reasons = [profane().alias("profane"), is_outdated(F.col("published_ts"), as_of).alias("outdated")]
    discarded = measured.select(*KEY, *reasons, "matches").where("profane or outdated")

    words = F.flatten(F.transform("matches", lambda m: F.transform(m["words"], lambda word, at: F.struct(m["group_no"].alias("group_no"), at.alias("at"), word.alias("word")))))
    longest = max(map(len, entries), default=1)
    placed = discarded.select(*KEY, "profane", "outdated", F.inline_outer(words))
    sizes = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(longest)))
    begun = placed.select("*", F.explode_outer(sizes).alias("_size")).withColumn("prefix", F.substring(mask_folded(F.col("word")), F.lit(1), F.col("_size")))
    owned = begun.join(entry_owners(latest.sparkSession, entries_with_ids), ["group_no", "prefix"], "left")

    # Several entries may begin a word; the earliest one of its group replaced it.
    claim = F.when(F.col("entry_id").isNotNull(), F.struct("group_no", "at", "entry_id", "word"))
    claims = owned.groupBy(*KEY).agg(F.first("profane").alias("profane"), F.first("outdated").alias("outdated"), F.sort_array(F.collect_list(claim)).alias("claims"))

    def is_first(claim: Column, at: Column) -> Column:
        before = F.get("claims", at - 1)
        return (at == 0) | (before["group_no"] != claim["group_no"]) | (before["at"] != claim["at"])

    made = F.transform(F.filter("claims", is_first), lambda claim: F.struct(claim["entry_id"], claim["at"], claim["word"]))
    listed = with_column_once(claims, "made", F.sort_array(made))
    return listed.select(*KEY, "profane", "outdated", F.col("made.word").alias("masked_words"), F.col("made.entry_id").alias("entry_ids"))


def _shortened(text: Column) -> Column:
    """The text and all its forms that lack one character."""
    left_out = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda at: F.concat(F.left(text, at - 1), F.substring(text, at + 1, F.length(text)))
    )
    return F.array_distinct(F.concat(F.array(text), left_out))


def lexicon_near_misses(current: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Words of masked reviews that one inserted, removed or replaced character keeps off the word list.

    Two words that are one edit apart share a form that lacks at most one
    character of each, so words and entries meet in an equi-join on such forms
    and only those that meet are compared.  Both are case-folded; entries with
    anything but letters, digits and underscores are left out.  The words are
    counted first, with partial counts per task, so a frequent word is one row.
    """
    entries = lexicon.where(F.col("word").rlike(r"\A[\p{L}\p{N}_]+\z")).select(folded(F.col("word")).alias("entry")).distinct()
    lengths = entries.select(F.explode(F.sequence(F.length("entry") - 1, F.length("entry") + 1)).alias("length")).distinct()

    words = F.sort_array(F.regexp_extract_all(folded(F.col("text")), F.lit(f"{X.WORD_CLASS}+"), 0))
    found = with_column_once(current.select("text"), "words", words)
    # Equal words of a review stand side by side; the first of them counts the review.
    marked = F.transform("words", lambda word, at: F.struct(word.alias("word"), ((at == 0) | (F.get("words", at - 1) != word)).cast("long").alias("first")))
    words = found.select(F.inline(marked)).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"), F.sum("first").alias("reviews"))
    words = words.withColumn("length", F.length("word")).join(lengths, "length", "left_semi")

    keyed = words.select("word", "occurrences", "reviews", F.explode(_shortened(F.col("word"))).alias("form"))
    met = keyed.join(entries.select("entry", F.explode(_shortened(F.col("entry"))).alias("form")), "form")
    near = met.where(F.levenshtein("word", "entry") == 1)
    return near.select("word", "entry", "occurrences", "reviews").distinct()
