"""Find benchmark passages inside training documents.

Benchmark items are cut into phrases of ``window`` consecutive words.  Each
task takes its documents in shards of bounded size, builds an FM-index per
shard and searches all phrases in it.  The corpus is never shuffled.

Spark tasks write the phrases to the shared folder in parts of bounded size, and
a task that searches holds one part at a time, so neither the driver nor the
workers need memory for the whole benchmark.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsift.llm.fm_index import FmIndex
from reviewsift.llm.staging import SharedFile, open_shared
from reviewsift.session import shared_dir, ship_package

SHARD_WORDS = 1_000_000
#: Benchmark words per part; parts are loaded and searched one after the other.
PART_WORDS = 1_000_000
#: Least bytes that a word and the space after it usually take; sizes the tasks that write parts.
_BYTES_PER_WORD = 4

#: Letters and digits are words, and so is every character outside ASCII.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Symbols of the index: 0 ends it, 1 stands for words that no phrase has.
_OTHER = 1


def words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class Phrases:
    """Distinct phrases of benchmark items, as symbols aligned to the right."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, item_words in items:
            symbols = [self.vocabulary.setdefault(word, len(self.vocabulary) + _OTHER + 1) for word in item_words]
            for k in range(max(1, len(symbols) - window + 1) if symbols else 0):
                owners[tuple(symbols[k : k + window])].add(item)
        self.owners = list(owners.values())
        self.lengths = np.array([len(phrase) for phrase in owners], dtype=np.int64)
        self.symbols = np.zeros((len(owners), window), dtype=np.int64)
        for k, phrase in enumerate(owners):
            self.symbols[k, window - len(phrase) :] = phrase
        self.bits = (len(self.vocabulary) + _OTHER + 1).bit_length()


def _occurrences(phrases: Phrases, shard: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and first word, counted over the shard, of every occurrence."""
    known = phrases.vocabulary.get
    # One unknown word after each document keeps phrases from crossing over.
    symbols = np.concatenate([np.fromiter(map(known, [*doc, b""], repeat(_OTHER)), np.int64, len(doc) + 1) for doc in shard])
    # A run of words that no phrase has needs only one symbol.
    at = np.flatnonzero((symbols != _OTHER) | (np.append(0, symbols[:-1]) != _OTHER))
    index = FmIndex(symbols[at], phrases.bits)
    low, high = index.search(phrases.symbols, phrases.lengths)
    counts = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
    return phrase, at[index.locate(rows)]


def _char_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans that cover the runs of hit words."""
    spans: list[dict[str, int]] = []
    for k, word in enumerate(_WORD.finditer(text)):
        if hit[k]:
            if k and hit[k - 1]:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
    return spans


def overlaps(parts: list[str], texts: list[str | None]) -> Iterator[dict]:
    """One result per text: word counts, items found and removal spans; ``parts`` names files of phrases."""
    shard: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for text in texts:
        text_words = words(text)
        if shard and size + len(text_words) > SHARD_WORDS:
            yield from _search(parts, shard)
            shard, size = [], 0
        shard.append((text, text_words))
        size += len(text_words) + 1
    if shard:
        yield from _search(parts, shard)


def _search(parts: list[str], shard: list[tuple[str | None, list[bytes]]]) -> Iterator[dict]:
    begins = np.concatenate(([0], np.cumsum([len(doc) + 1 for _, doc in shard])))
    edges = np.zeros(begins[-1] + 1, dtype=np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for phrases in map(_load, parts):
        phrase, start = _occurrences(phrases, [doc for _, doc in shard])
        np.add.at(edges, start, 1)
        np.add.at(edges, start + phrases.lengths[phrase], -1)
        doc = np.searchsorted(begins, start, side="right") - 1
        for pair in np.unique(doc * len(phrases.owners) + phrase).tolist():
            items[pair // len(phrases.owners)] |= phrases.owners[pair % len(phrases.owners)]
    hit = np.cumsum(edges) > 0
    for k, (text, doc) in enumerate(shard):
        own = hit[begins[k] : begins[k] + len(doc)]
        n_hit = int(own.sum())
        yield {"n_words": len(doc), "n_hit": n_hit, "items": sorted(items[k]) if k in items else [], "spans": _char_spans(text, own) if n_hit else []}


@lru_cache(maxsize=1)
def _load(uri: str) -> Phrases:
    """The phrases of one file; the last ones stay, as most benchmarks have a single part."""
    with open_shared(uri) as source:
        return pickle.loads(source.read())


def _pieces(items: Iterable[tuple[str, str | None]], window: int, part_words: int) -> Iterator[tuple[str, list[bytes]]]:
    """The items' words; a long item comes in pieces that overlap by all but one word of a phrase."""
    for item, text in items:
        item_words = words(text)
        for at in range(0, max(1, len(item_words) - window + 1) if item_words else 0, part_words):
            yield item, item_words[at : at + part_words + window - 1]


def write_phrases(benchmark: DataFrame, item_col: str, text_col: str, window: int, part_words: int) -> list[str]:
    """Write the phrases of all items to the shared folder; returns one file name per part."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("item is not null")
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    folder = shared_dir(benchmark.sparkSession, "benchmark-phrases")

    def save(part: list[tuple[str, list[bytes]]]) -> pa.RecordBatch:
        file = SharedFile(folder, ".phrases")
        file.write(pickle.dumps(Phrases(part, window), pickle.HIGHEST_PROTOCOL))
        file.close()
        return pa.RecordBatch.from_pydict({"uri": [file.uri]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["item"], row["text"]) for batch in batches for row in batch.to_pylist())
        part, held = [], 0
        for piece in _pieces(rows, window, part_words):
            if part and held + len(piece[1]) > part_words + window:
                yield save(part)
                part, held = [], 0
            part.append(piece)
            held += len(piece[1])
        if part:
            yield save(part)

    tasks = 1 + size // (part_words * _BYTES_PER_WORD)
    return sorted(row.uri for row in items.repartition(tasks).mapInArrow(write, "uri string").collect())  # one short row per part


def benchmark_overlap(text: Column, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = 13, part_words: int = PART_WORDS) -> Column:
    """Where each text repeats a benchmark item.

    A struct of ``n_words``; ``n_hit``, the words inside any occurrence of a
    phrase; ``items``, the ids of items with an occurrence, sorted as strings;
    and ``spans``, the merged character ranges to remove.

    Items with fewer words than ``window`` are one phrase; items without words
    or without id are skipped, repeated items count once.  Null and empty texts
    have no words.  Each task holds about ``part_words`` words of the benchmark at
    a time, and searches every part in turn.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    parts = write_phrases(benchmark, item_col, text_col, window, part_words)
    kind = pa.struct(
        {
            "n_words": pa.int64(),
            "n_hit": pa.int64(),
            "items": pa.list_(pa.string()),
            "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        }
    )

    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>")
    def overlap(texts: pa.Array) -> pa.Array:
        return pa.array(overlaps(parts, texts.to_pylist()), kind)

    return overlap(text)


def is_contaminated(overlap: Column, percent: int = 5) -> Column:
    """Whether hit words make up at least ``percent`` of a document's words."""
    return (overlap["n_hit"] > 0) & (100 * overlap["n_hit"] >= percent * overlap["n_words"])
