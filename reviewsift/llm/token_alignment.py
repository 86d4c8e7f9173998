"""Alignment of two tokenizers over a corpus: which tokens stand for the same bytes.

Every text is encoded with a byte-level BPE and with a sentencepiece model.
Where tokens of both end at the same byte, a group of tokens ends; tokens whose
byte ranges overlap are linked.  A corpus-wide index keeps, for every linked
pair of ids, compressed bitmaps of the documents that hold it: bitmap ``k`` has
the documents whose number of such links has bit ``k`` set.  The number of
documents of a pair is the population count of its merged bitmaps, its number of
links their sum weighted by ``2**k``.  Scores of the pairs then travel back to the
documents along the bitmaps.

A bitmap covers one segment of at most 65,536 documents, so no row grows with the
corpus, and a pair that every document holds has one row per segment.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewsift.llm.byte_bpe import SPLIT_PATTERN, encode_text
from reviewsift.llm.staging import staged
from reviewsift.session import ship_package

SEGMENT_DOCS = 1 << 16
SEGMENT_POSTINGS = 4_000_000
BLOCK_CHARS = 2_000_000
BLOCK_DOCS = 1 << 14
CACHED_UNITS = 400_000
_LONG_UNIT = 10_000

#: Neither tokenizer joins characters across a single space between visible ones.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

#: A row is a document (its ``place`` in the segment and its counts) or a bitmap of a pair.
_SCHEMA = pa.schema(
    [("segment", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string())]
    + [(name, pa.int32()) for name in ("a", "b", "plane", "n", "fresh")]
    + [("docs", pa.binary())]
)


class Alignment(NamedTuple):
    """Results over a whole corpus: one row per document, one row per linked pair of ids."""

    documents: DataFrame
    pairs: DataFrame


def byte_level_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The bytes of every entry of a byte-level vocabulary.

    Such files write a byte as the character of the same number where that one is
    visible, and the others in order as characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(visible))
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(byte[char] for char in token): number for token, number in vocabulary.items()}


class Aligner:
    """Encodes and aligns texts word by word, each distinct word once."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        import sentencepiece
        import tiktoken

        rules = json.loads(byte_level_json)
        special = {token["content"] for token in rules["added_tokens"]}
        ranks = byte_level_tokens({token: number for token, number in rules["model"]["vocab"].items() if token not in special})
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in rules["model"]["merges"]]
        if any(rules["model"]["vocab"]["".join(merge)] != 256 + k for k, merge in enumerate(merges)):
            raise ValueError("the ids of the byte-level vocabulary do not follow its merges")
        self._bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self._pieces.id_to_piece(k) for k in range(self._pieces.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the piece model joins words across spaces")
        self._bytes_a = dict(zip(ranks.values(), ranks))
        self._bytes_b = [
            bytes([int(name[3:5], 16)]) if self._pieces.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)
        ]
        self._size_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._size_a[list(ranks.values())] = [len(token) for token in ranks]
        self._size_b = np.array([len(token) for token in self._bytes_b])
        self.n_b = len(self._size_b)
        #: Ids in decimal with what follows them: another one, the group's other half, the next group.
        self._most = max(len(self._size_a), len(self._size_b))
        self._written = [f"{k}{end}" for end in ",|;" for k in range(self._most)]
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        #: Per word: tokens of both kinds, groups and links, and whether its bytes come back.
        self._counts = np.zeros((0, 4), dtype=np.int64)
        self._sound = np.zeros(0, dtype=bool)
        self._inner = np.zeros(0, dtype=bool)
        self._ends = np.zeros(1, dtype=np.int64)
        self._links = np.zeros(0, dtype=np.int64)
        self._groups: list[str] = []

    def _learn(self, words: list[str]) -> None:
        """Encode and align ``words``, each with a space before it."""
        a = [self._bpe.encode_ordinary(" " + word) if len(word) < _LONG_UNIT else encode_text(self._bpe, " " + word).tolist() for word in words]
        b = self._pieces.encode(words, num_threads=1)
        n_a, n_b, ids_a, ids_b = *map(_lengths, (a, b)), *map(_flat, (a, b))
        sound = self._sums(self._size_a[ids_a], n_a) == self._sums(self._size_b[ids_b], n_b)
        if not sound.all() or b"".join(map(self._bytes_b.__getitem__, ids_b.tolist())) != f" {' '.join(words)}".encode():
            sound = np.array([b"".join([self._bytes_b[k] for k in ids]) == f" {word}".encode() for ids, word in zip(b, words)], dtype=bool)
            ids_a, ids_b = ids_a[np.repeat(sound, n_a)], ids_b[np.repeat(sound, n_b)]
            n_a, n_b = n_a * sound, n_b * sound
        # Sound words have the same bytes in both, so one running offset serves for all of them.
        end_a, end_b = np.cumsum(self._size_a[ids_a]), np.cumsum(self._size_b[ids_b])
        ends = np.sort(np.concatenate((end_a, end_b)))
        ends = ends[_changes(ends)]
        links = ids_a[np.searchsorted(end_a, ends)] * self.n_b + ids_b[np.searchsorted(end_b, ends)]
        closes_a, closes_b = (x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y for x, y in ((end_b, end_a), (end_a, end_b)))
        word_a, word_b = np.repeat(np.arange(len(words)), n_a), np.repeat(np.arange(len(words)), n_b)
        n_groups = np.bincount(word_a[closes_a], minlength=len(words))
        n_links = np.bincount(word_a[np.searchsorted(end_a, ends)], minlength=len(words))

        # Tokens in written order: a group's first kind, then its second.
        group_a = np.cumsum(closes_a) - closes_a
        group_b = np.cumsum(closes_b) - closes_b
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        written = np.concatenate((ids_a + self._most * closes_a, ids_b + 2 * self._most * closes_b))[order].tolist()
        names = list(map(self._written.__getitem__, written))
        cuts = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()

        self._number.update(zip(words, range(len(self._number), len(self._number) + len(words))))
        self._groups += ["".join(names[x:y]) for x, y in zip(cuts, cuts[1:])]
        self._counts = np.concatenate((self._counts, np.stack((n_a, n_b, n_groups, n_links), axis=1)))
        self._sound = np.concatenate((self._sound, sound))
        self._inner = np.concatenate((self._inner, np.array([word != "" and word == word.strip() for word in words], dtype=bool)))
        self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(n_links)))
        self._links = np.concatenate((self._links, links))

    @staticmethod
    def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        ends = np.cumsum(lengths)
        return total[ends] - total[ends - lengths]

    def _numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        new = set(chain.from_iterable(texts)).difference(self._number)
        if new:
            self._learn(list(new))
        return [np.array([*map(self._number.__getitem__, words)], dtype=np.int64) for words in texts]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts and digest of the groups per text, and the postings of all texts.

        A posting is ``(a * n_b + b) << 16 | position of the text`` with its number of links.
        """
        if len(self._number) > CACHED_UNITS:
            self._forget()
        # Quick split first; texts with blanks beside their spaces are split with care.
        words = self._numbers([text.split(" ") for text in texts])
        odd = [k for k, (text, numbers) in enumerate(zip(texts, words)) if text and not self._inner[numbers].all()]
        for k, numbers in zip(odd, self._numbers([_BETWEEN_WORDS.split(texts[k]) for k in odd])):
            words[k] = numbers
        for k, numbers in enumerate(words):
            if not texts[k] or not self._sound[numbers].all():
                words[k] = numbers[:0]
        lengths = np.array([len(numbers) for numbers in words])
        counts = np.zeros((len(texts), 4), dtype=np.int64)
        all_words = np.concatenate(words)
        if len(all_words):
            there = lengths > 0
            counts[there] = np.add.reduceat(self._counts[all_words], (np.cumsum(lengths) - lengths)[there])
        digests = [hashlib.sha256("".join(map(self._groups.__getitem__, numbers.tolist()))[:-1].encode()).hexdigest() if len(numbers) else "" for numbers in words]

        text_words, times = np.unique(np.repeat(np.arange(len(texts)), lengths) << 32 | all_words, return_counts=True)
        text, word = text_words >> 32, text_words & 0xFFFFFFFF
        size = self._ends[word + 1] - self._ends[word]
        at = np.repeat(self._ends[word] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return counts, digests, *merged(self._links[at] << 16 | np.repeat(text, size), np.repeat(times, size))


def _lengths(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.array(list(chain.from_iterable(lists)), dtype=np.int64)


def merged(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Postings in ascending order, repeated ones added up."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(_changes(keys))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each of the ordered values differs from the one before it."""
    return np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """One aligner per worker process, which keeps the words it has learnt."""
    return Aligner(byte_level_json, piece_model)


def bitmaps(keys: np.ndarray, times: np.ndarray, n_docs: int) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """The bitmaps of ordered postings: sorted 16-bit positions, or plain bits where those are shorter.

    Yields the pairs and, for each, the bitmap's number, its documents, how many
    of them no lower bitmap has, and the bitmap itself.
    """
    wide = (n_docs + 7) // 8
    for plane in range(int(times.max(initial=0)).bit_length()):
        there = (times >> plane) & 1 == 1
        pairs, docs = keys[there] >> 16, (keys[there] & 0xFFFF).astype("<u2")
        first = np.flatnonzero(_changes(pairs))
        n = np.diff(np.append(first, len(pairs)))
        fresh = np.add.reduceat(times[there] & ((1 << plane) - 1) == 0, first, dtype=np.int32)
        short = 2 * n <= wide
        ends = np.concatenate(([0], np.cumsum(2 * n[short]))).astype(np.int32)
        places = docs[np.repeat(short, n)].tobytes()
        listed = pa.Array.from_buffers(pa.binary(), int(short.sum()), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(places)])
        bits = np.zeros((int((~short).sum()), n_docs), dtype=bool)
        bits[np.repeat(np.arange(len(bits)), n[~short]), docs[np.repeat(~short, n)]] = True
        plain = pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())
        for chosen, packed in ((short, listed), (~short, plain)):
            yield pairs[first[chosen]], [pa.array(np.full(len(packed), plane, np.int32)), pa.array(n[chosen].astype(np.int32)), pa.array(fresh[chosen]), packed]


def positions(n: np.ndarray, docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row and document of every entry of bitmaps that hold ``n`` documents each."""
    listed = np.array([len(bitmap) for bitmap in docs]) == 2 * n
    rows = [np.repeat(np.flatnonzero(listed), n[listed])]
    places = [np.frombuffer(b"".join([docs[k] for k in np.flatnonzero(listed).tolist()]), dtype="<u2")]
    for row in np.flatnonzero(~listed).tolist():
        places.append(np.flatnonzero(np.unpackbits(np.frombuffer(docs[row], dtype=np.uint8))))
        rows.append(np.full(len(places[-1]), row))
    return np.concatenate(rows), np.concatenate(places).astype(np.int64)


def _index(rules: Broadcast, model: Broadcast, segment_docs: int):
    """Batches of (doc_id, text) to rows of documents and rows of bitmaps."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(rules.value, model.value)
        segment, place, held = TaskContext.get().partitionId() << 32, 0, []

        def batch(size: int, **columns) -> pa.RecordBatch:
            arrays = [columns.get(field.name, None) for field in _SCHEMA]
            return pa.RecordBatch.from_arrays([pa.nulls(size, f.type) if a is None else a.cast(f.type) for f, a in zip(_SCHEMA, arrays)], schema=_SCHEMA)

        def index() -> Iterator[pa.RecordBatch]:
            keys, times = merged(*(np.concatenate(part) for part in zip(*held)))
            for pairs, (plane, n, fresh, docs) in bitmaps(keys, times, place):
                a, b = pa.array(pairs // aligner.n_b), pa.array(pairs % aligner.n_b)
                yield batch(len(pairs), segment=pa.array(np.full(len(pairs), segment)), a=a, b=b, plane=plane, n=n, fresh=fresh, docs=docs)

        for ids, texts in _blocks(batches, min(BLOCK_DOCS, segment_docs)):
            if place + len(texts) > segment_docs or sum(len(times) for _, times in held) > SEGMENT_POSTINGS:
                yield from index()
                segment, place, held = segment + 1, 0, []
            counts, digests, keys, times = aligner.align(texts)
            held.append((keys + place, times))
            here = {name: pa.array(column) for name, column in zip(("n_a", "n_b", "n_groups", "n_links"), counts.T)}
            number = {"segment": pa.array(np.full(len(texts), segment)), "place": pa.array(np.arange(place, place + len(texts)))}
            yield batch(len(texts), doc_id=pa.array(ids, pa.int64()), groups_sha256=pa.array(digests), **here, **number)
            place += len(texts)
        if held:
            yield from index()

    return rows


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in blocks of bounded size; a longer text has a block of its own."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            if texts and (size + len(text) > BLOCK_CHARS or len(texts) >= most):
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(key)
            texts.append(text)
            size += len(text)
    if texts:
        yield ids, texts


def _scores(segment: pa.Table) -> pa.Table:
    """Sum the scores of every document of one segment along its bitmaps."""
    n, plane, links = (segment.column(name).to_numpy() for name in ("n", "plane", "n_links"))
    rows, places = positions(n, segment.column("docs").to_pylist())
    size = int(places.max()) + 1
    total, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    np.add.at(total, places, (links << plane)[rows])
    np.add.at(best, places, np.where(segment.column("is_best").to_numpy(), 1 << plane.astype(np.int64), 0)[rows])
    there = np.flatnonzero(total)
    number = np.full(len(there), segment.column("segment")[0].as_py())
    return pa.table({"segment": number, "place": there.astype(np.int32), "n_best": best[there], "count_sum": total[there]})


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text", segment_docs: int = SEGMENT_DOCS
) -> Alignment:
    """Align a byte-level BPE (A, a tokenizers file) with a sentencepiece model (B).

    A encodes a space and the text, B the text, before which it puts a space
    itself.  Strings of special tokens are ordinary text.

    ``documents`` has one row per input row: ``doc_id``, the numbers of tokens
    (``n_a``, ``n_b``), groups and links, a digest of the groups' ids, ``n_best``
    (links whose pair has the most links of all pairs with its B token) and
    ``count_sum`` (the links of each link's pair in the corpus, added up).
    ``pairs`` has ``a``, ``b``, ``n_docs`` and ``n_links``.

    Null and empty texts, and those whose bytes either tokenizer changes, have
    zeros and an empty digest.  Rows that repeat an id, or have none, count each
    for themselves.  Other columns are not read.  A bitmap covers at most
    ``segment_docs`` documents, 65,536 or fewer.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_path, encoding="utf-8") as source:
        rules = spark.sparkContext.broadcast(source.read())
    with open(piece_path, "rb") as source:
        model = spark.sparkContext.broadcast(source.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = staged(texts.mapInArrow(_index(rules, model, segment_docs), from_arrow_schema(_SCHEMA)), "token-links")

    postings = found.filter("a is not null")
    links = F.sum(F.expr("shiftleft(cast(n as bigint), plane)"))
    pairs = staged(postings.groupBy("a", "b").agg(F.sum("fresh").alias("n_docs"), links.alias("n_links")), "token-pairs")
    most = pairs.groupBy("b").agg(F.max("n_links").alias("most"))
    scored = pairs.join(most, "b").select("a", "b", "n_links", (F.col("n_links") == F.col("most")).alias("is_best"))
    # The pairs grow with the corpus, so they are never broadcast, however few they are at first.
    returned = postings.select("segment", "a", "b", "plane", "n", "docs").join(scored.hint("merge"), ["a", "b"]).drop("a", "b")
    scores = returned.groupBy("segment").applyInArrow(_scores, "segment long, place int, n_best long, count_sum long")

    rows = found.filter("a is null").join(scores, ["segment", "place"], "left")
    none = F.lit(0).cast("long")
    return Alignment(
        rows.select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
        ),
        pairs,
    )
