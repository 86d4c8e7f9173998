"""Spelling variants: words one edit apart, grouped under their common form.

Two words are near if one inserted, deleted or replaced character turns one
into the other, which is so exactly when their common beginning and common end
together reach the longer length minus one.  Such words agree on all but one of
three parts, so only words that share two parts are compared: they are laid out
as padded matrices of code points and compared block against block.  A group of
many words is cut into tiles, and every pair of tiles is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsift.llm.staging import staged
from reviewsift.session import ship_package

TILE_WORDS = 2048
BLOCK_PAIRS = 1 << 22
BLOCK_ROWS = 200_000
PARTS = 3

_NEAR = "word string, n_near long, near struct<less:long, word:string>"


def letter_runs(text: Column, letters: str = r"[A-Za-z\x{C0}-\x{FF}]", least: int = 1) -> Column:
    """Maximal runs of at least ``least`` ``letters``, A-Z lower-cased; empty for a null text."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(f"{letters}{{{least},}}"), F.lit(0))


def cuts(length: int) -> tuple[int, ...]:
    """Where the parts of a word of ``length`` characters begin and end."""
    return tuple(part * length // PARTS for part in range(PARTS + 1))


def _keyed(words: DataFrame) -> DataFrame:
    """Every word once per part that may hold the edit, keyed by its other parts.

    A word meets words of its own length and of one character less or more, so
    it is cut both for its length and for the next.
    """
    rows = words.select("*", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    begin, end = ((F.col("part") + k) * F.col("longer") for k in (0, 1))
    before = F.left("word", F.call_function("div", begin, F.lit(PARTS)).cast("int"))
    after = F.right("word", (F.col("longer") - F.call_function("div", end, F.lit(PARTS))).cast("int"))
    return rows.withColumn("key", F.xxhash64(before, after))


def _tiled(rows: DataFrame) -> DataFrame:
    """Cut groups of many words into tiles; ``x`` and ``y`` name the pair of tiles a row is compared in."""
    group = ["longer", "part", "key"]
    large = rows.groupBy(*group).count().filter(F.col("count") > TILE_WORDS)
    tiles = F.coalesce(F.ceil(F.col("count") / TILE_WORDS), F.lit(1)).cast("int")
    placed = rows.join(large, group, "left").withColumn("tiles", tiles).withColumn("tile", F.pmod(F.hash("word"), "tiles"))
    met = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    return met.select(*group, F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"), "tile", "word", "n")


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros."""
    points = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    return points.astype(np.uint8) if points.max(initial=0) < 256 else points


def _runs(left: np.ndarray, right: np.ndarray, first: int, last: int) -> np.ndarray:
    """Equal characters from ``first`` on, up to ``last``, of every left and right word of a block."""
    same = np.ones((len(left), left.shape[1], right.shape[1]), dtype=bool)
    total = np.zeros(same.shape, dtype=np.uint8 if last - first < 256 else np.uint32)
    for k in range(first, last):
        same &= left[:, :, None, k] == right[:, None, :, k]
        total += same
    return total


def near_words(words: list[str], group: np.ndarray, side: np.ndarray, longer: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words whose edit lies in ``part``, each pair both ways.

    Words of one ``group`` agree outside that part.  Those of side 0 meet those
    of side 1; words of side 2 meet one another.
    """
    begin, end = cuts(longer)[part : part + 2]
    size = np.array([len(word) for word in words])
    forward, backward = _letters(words, longer), _letters([word[::-1] for word in words], longer)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(np.append(starts, len(group)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        head = _runs(forward[left], forward[right], begin, end)
        tail = _runs(backward[left], backward[right], longer - end, longer - 1 - begin)
        near = (head < end - begin) & (head.astype(np.int64) + tail >= end - begin - 1)
        near &= (left >= 0)[:, :, None] & (right >= 0)[:, None, :] & (left[:, :, None] != right[:, None, :])
        block, i, j = np.nonzero(near)
        i, j = left[block, i], right[block, j]
        # Keys are hashes: the parts that should agree are looked at as well.
        fits = (np.maximum(size[i], size[j]) == longer) & (forward[i, :begin] == forward[j, :begin]).all(1)
        fits &= (backward[i, : longer - end] == backward[j, : longer - end]).all(1)
        found.append((i[fits], j[fits]))

    whole = side[starts] == 2
    classes = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for level in np.unique(classes[whole & (sizes > 1)]).tolist():
        chosen = np.flatnonzero(whole & (sizes > 1) & (classes == level))
        step = max(1, BLOCK_PAIRS >> (2 * level))
        for at in range(0, len(chosen), step):
            here = chosen[at : at + step]
            place = np.arange(1 << level)[None, :]
            rows = np.where(place < sizes[here, None], starts[here, None] + place, -1)
            compare(rows, rows)
    for k in np.flatnonzero(~whole).tolist():
        rows = np.arange(starts[k], starts[k] + sizes[k])
        left, right = (rows[side[rows] == which][None, :] for which in (0, 1))
        compare(left, right)
        found.append(found[-1][::-1])
    return tuple(np.concatenate(part) for part in zip(*found))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words per word of sorted rows, summed up within every block of groups."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if held.num_rows >= BLOCK_ROWS:
            edges = _edges(held)
            if edges[-1]:
                yield from _summed(held.slice(0, edges[-1]))
                held = held.slice(edges[-1]).combine_chunks()
    if held is not None and held.num_rows:
        yield from _summed(held)


def _edges(rows: pa.Table) -> np.ndarray:
    """First rows of the groups."""
    columns = [rows.column(name).to_numpy() for name in ("longer", "part", "key", "x", "y")]
    return np.flatnonzero(np.concatenate(([True], np.any([column[1:] != column[:-1] for column in columns], axis=0))))


def _summed(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    edges = _edges(rows)
    group = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, rows.num_rows)))
    longer, part, x, y, tile, n = (rows.column(name).to_numpy() for name in ("longer", "part", "x", "y", "tile", "n"))
    side = np.where(x == y, 2, (tile != x).astype(int))
    words = rows.column("word").to_pylist()
    spans = np.flatnonzero(np.diff(longer * PARTS + part, prepend=-1)).tolist() + [len(words)]
    for a, b in zip(spans, spans[1:]):
        one, other = near_words(words[a:b], group[a:b], side[a:b], int(longer[a]), int(part[a]))
        if not len(one):
            continue
        # Rows are in word order within a group, so the first of equally frequent ones is the smallest.
        order = np.lexsort((other, -n[a + other], one))
        one, other = one[order] + a, other[order] + a
        first = np.flatnonzero(np.diff(one, prepend=-1))
        best = other[first]
        near = pa.StructArray.from_arrays([pa.array(-n[best]), pa.array([words[k] for k in best.tolist()])], ["less", "word"])
        counts = np.diff(np.append(first, len(one)))
        yield pa.RecordBatch.from_arrays([pa.array([words[k] for k in one[first].tolist()]), pa.array(counts), near], ["word", "n_near", "near"])


def spelling_variants(words: DataFrame, word_col: str = "word", least: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of a corpus under the frequent word they are one edit away from.

    ``words`` has one row per occurrence.  Words are the distinct ones of at
    least ``least`` characters and ``min_count`` occurrences; null and shorter
    ones are left out.  Returns per word ``n``, its occurrences; ``n_near``, the
    number of words one inserted, deleted or replaced character away; ``form``,
    the most frequent of these (of equals the smallest by code points) if it
    occurs ``ratio`` (above 1) times as often, with its count ``form_n``, else
    null; and ``root``, where following the forms ends, the word itself if it has none.
    """
    spark = words.sparkSession
    ship_package(spark)
    long = words.select(F.col(word_col).alias("word")).filter(F.length("word") >= least)
    counted = staged(long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count), "words")

    met = ["longer", "part", "key", "x", "y"]
    rows = _tiled(_keyed(counted)).repartition(*met).sortWithinPartitions(*met, "word")
    partly = rows.mapInArrow(_compared, _NEAR)
    near = partly.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.less") >= ratio * F.col("n")
    found = counted.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near.word")).alias("form"),
        F.when(is_form, -F.col("near.less")).alias("form_n"),
    )
    found = staged(found, "word-forms")
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame, purpose: str) -> DataFrame:
    """Follow every link to its end; each round doubles the steps taken."""
    links = staged(links, purpose)
    while True:
        further = links.toDF("root", "further")
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = staged(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), purpose)
