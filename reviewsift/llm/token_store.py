"""Token ids of a corpus in binary shards with keyed access.

Documents are sorted by key over the whole cluster.  Every task writes its
range as shards: a payload of raw ids, two bytes each when the vocabulary fits,
and an index file.  The index holds a minimal perfect hash from document key to
position with a stored fingerprint; the keys themselves are not stored.  The
manifest has every shard's range of keys, so a document is found by opening one
shard and read by one seek.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewsift.llm.staging import SharedFile, open_shared, staged
from reviewsift.llm.words import LOWER, mix
from reviewsift.session import shared_dir, ship_package

SHARD_DOCS = 500_000
CACHED_PIECES = 600_000
READ_IDS = 1_000_000
LEARN_TEXTS = 500

_MANIFEST = pa.schema(
    [("task", pa.int32()), ("shard", pa.int32()), ("payload", pa.string()), ("index", pa.string())]
    + [(name, pa.int64()) for name in ("first_key", "last_key", "n_unkeyed", "n_docs", "n_tokens")]
)


class KeyIndex:
    """A minimal perfect hash of 64-bit keys, built level by level.

    A level has two places per key that is left.  Keys that land alone stay,
    the others go on to the next level.  A key's slot is the number of taken
    places before its own.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, positions: np.ndarray, counts: np.ndarray) -> None:
        self.levels, self.fingerprints, self.positions, self.counts = levels, fingerprints, positions, counts
        taken = [np.cumsum(level, dtype=np.int64) for level in levels]
        offsets = np.cumsum([0, *(int(t[-1]) for t in taken)])
        self._slots = [t - 1 + offset for t, offset in zip(taken, offsets)]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(keys) + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys ^ np.uint64(0x5BD1E995)) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray, positions: np.ndarray, counts: np.ndarray) -> KeyIndex:
        """``keys`` are distinct; each has ``counts`` rows from its position on."""
        levels, left = [], keys
        while len(left):
            place = cls._place(left, len(levels), 2 * len(left))
            level = np.bincount(place, minlength=2 * len(left)) == 1
            levels.append(level)
            left = left[~level[place]]
        index = cls(levels, np.zeros(len(keys), np.uint32), *(np.zeros(len(keys), np.int64) for _ in range(2)))
        slots = index._slot(keys)
        index.fingerprints[slots] = cls._fingerprint(keys)
        index.positions[slots], index.counts[slots] = positions, counts
        return index

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, dtype=np.int64)
        live = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            place = self._place(keys[live], number, len(level))
            here = level[place]
            slots[live[here]] = self._slots[number][place[here]]
            live = live[~here]
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key's first row and their number, 0 for keys that are not stored."""
        slots = self._slot(keys)
        if not len(self.positions):
            return slots, np.zeros(len(keys), np.int64)
        known = (slots >= 0) & (self.fingerprints[slots] == self._fingerprint(keys))
        return self.positions[slots], np.where(known, self.counts[slots], 0)


class Shard:
    """Reader of one shard; :meth:`get` costs one index lookup and one seek."""

    def __init__(self, payload: str, index: str) -> None:
        with open_shared(index) as source:
            held = np.load(io.BytesIO(source.read()))
        self.ends, self.dtype = held["ends"], np.dtype(str(held["dtype"]))
        sizes = np.cumsum(held["level_sizes"])
        levels = np.unpackbits(held["levels"])[: sizes[-1] if len(sizes) else 0].astype(bool)
        self.index = KeyIndex(np.split(levels, sizes[:-1]) if len(sizes) else [], held["fingerprints"], held["positions"], held["counts"])
        self._payload = open_shared(payload)

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids of the documents at positions ``first`` to ``last``, exclusive."""
        self._payload.seek(int(self.ends[first]) * self.dtype.itemsize)
        return np.frombuffer(self._payload.read(int(self.ends[last] - self.ends[first]) * self.dtype.itemsize), self.dtype)

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of every document stored under ``key``."""
        (at,), (count,) = self.index.find(np.array([key], dtype=np.int64).view(np.uint64))
        return [self.read(int(k), int(k) + 1) for k in range(at, at + count)]

    def close(self) -> None:
        self._payload.close()


class WordEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    The vocabulary's rules lower-case the text and never join characters across
    white space, nor an ASCII letter with a sign after it, apostrophes aside.
    The ids of a text are therefore those of its pieces in order.
    """

    _LETTER_THEN_SIGN = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@\[-`{-~])")

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Every text's ids in the store's number format; new pieces of all texts are learnt at once."""
        split = [self._LETTER_THEN_SIGN.sub(b" ", (text or "").encode("utf-8", "replace").translate(LOWER)).split() for text in texts]
        new = set(chain.from_iterable(split)).difference(self._ids)
        if len(self._ids) + len(new) > CACHED_PIECES:
            self._ids.clear()
            new = set(chain.from_iterable(split))
        self._learn(new)
        for pieces in split:
            yield b"".join(map(self._ids.__getitem__, pieces))

    def _learn(self, pieces: set[bytes]) -> None:
        others = []
        for piece in pieces:
            if piece.isalpha():  # ASCII letters only: one word that the rules leave as it is
                self._ids[piece] = self._packed([token.id for token in self._tokenizer.model.tokenize(piece.decode())])
            else:
                others.append(piece)
        for piece, found in zip(others, self._tokenizer.encode_batch_fast([piece.decode() for piece in others], add_special_tokens=False)):
            self._ids[piece] = self._packed(found.ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, which keeps what it has learnt from task to task."""
    return WordEncoder(tokenizer_json)


class _ShardWriter:
    def __init__(self, folder: str, dtype: np.dtype) -> None:
        self._folder, self._dtype = folder, dtype
        self._payload = SharedFile(folder, ".ids")
        self._keys: list[int | None] = []
        self._lengths: list[int] = []

    def __len__(self) -> int:
        return len(self._keys)

    def add(self, key: int | None, ids: bytes) -> None:
        self._payload.write(ids)
        self._keys.append(key)
        self._lengths.append(len(ids) // self._dtype.itemsize)

    def close(self, task: int, shard: int) -> dict:
        self._payload.close()
        unkeyed = self._keys.count(None)  # they come first
        keys = np.array(self._keys[unkeyed:], dtype=np.int64)
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
        index = KeyIndex.build(keys[first].view(np.uint64), first + unkeyed, np.diff(np.append(first, len(keys))))
        held = io.BytesIO()
        np.savez(
            held,
            dtype=str(self._dtype),
            ends=np.concatenate(([0], np.cumsum(self._lengths, dtype=np.int64))),
            level_sizes=np.array([len(level) for level in index.levels], dtype=np.int64),
            levels=np.packbits(np.concatenate([np.empty(0, bool), *index.levels])),
            fingerprints=index.fingerprints,
            positions=index.positions,
            counts=index.counts,
        )
        file = SharedFile(self._folder, ".index")
        file.write(held.getvalue())
        file.close()
        bounds = {"first_key": int(keys[0]), "last_key": int(keys[-1])} if len(keys) else {}
        sizes = {"n_unkeyed": unkeyed, "n_docs": len(self), "n_tokens": sum(self._lengths)}
        return {"task": task, "shard": shard, "payload": self._payload.uri, "index": file.uri, **bounds, **sizes}


def write_token_store(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and store the ids in ascending key order.

    ``tokenizer_path`` is a tokenizers JSON file whose rules work within white
    space; strings of special tokens in a text are ordinary text, and
    ``end_id`` follows each document.  Null texts are stored as empty ones.
    Rows that repeat a key are all stored, side by side; rows without key come
    first.

    Returns the stored manifest, one row per shard in corpus order, with
    ``start``, the number of ids before it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as source:
        rules = spark.sparkContext.broadcast(source.read())
    folder = shared_dir(spark, "token-store")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rules.value)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        task, shard, writer = TaskContext.get().partitionId(), 0, None
        rows = []
        for batch in batches:
            for at in range(0, len(batch), LEARN_TEXTS):
                keys, texts = (column.slice(at, LEARN_TEXTS).to_pylist() for column in batch.columns)
                for key, ids in zip(keys, encoder.encode(texts)):
                    writer = writer or _ShardWriter(folder, encoder.dtype)
                    writer.add(key, ids + end)
                    if len(writer) >= SHARD_DOCS:
                        rows.append(writer.close(task, shard))
                        writer, shard = None, shard + 1
        if writer:
            rows.append(writer.close(task, shard))
        yield pa.RecordBatch.from_pylist(rows, _MANIFEST)

    keyed = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    # The text's hash spreads rows that repeat a key and settles their order.
    order = ["key", F.xxhash64("text")]
    manifest = staged(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, from_arrow_schema(_MANIFEST)), "token-manifest")
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _router(manifest: DataFrame) -> Column:
    """The shards that may hold a key: one, but for a repeated key that fills several.

    Reads one small row per shard, which holds up to ``SHARD_DOCS`` documents.
    """
    rows = manifest.select("task", "shard", "first_key", "last_key", "n_unkeyed").orderBy("task", "shard").collect()
    keyed = [k for k, row in enumerate(rows) if row.first_key is not None]
    first, last = (np.array([rows[k][name] for k in keyed], dtype=np.int64) for name in ("first_key", "last_key"))
    unkeyed = [k for k, row in enumerate(rows) if row.n_unkeyed]

    @F.arrow_udf("array<int>")
    def shards(keys: pa.Array) -> pa.Array:
        values = keys.fill_null(0).to_numpy()
        found = zip(keys.is_valid().to_pylist(), np.searchsorted(last, values, "left").tolist(), np.searchsorted(first, values, "right").tolist())
        return pa.array([keyed[a:b] if there else unkeyed for there, a, b in found], pa.list_(pa.int32()))

    return shards(F.col("key"))


def read_token_store(manifest: DataFrame, wanted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The stored documents under the keys in ``wanted``: key, ``start`` in the corpus and ``ids``.

    Every key is looked up in its shard's index.  All documents stored under a
    key are returned once, however often it is asked for; a null asks for those
    without key, and an unknown key returns nothing.
    """
    ship_package(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(row["payload"], row["index"])
            keys = np.array(row["keys"], dtype=np.int64)
            at, count = shard.index.find(keys.view(np.uint64))
            key = np.repeat(keys, count)
            at = np.repeat(at, count) + np.arange(len(key)) - np.repeat(np.cumsum(count) - count, count)
            order = np.argsort(at)
            unkeyed = row["n_unkeyed"] if row["without"] else 0
            key, at = np.concatenate((np.zeros(unkeyed, np.int64), key[order])), np.concatenate((np.arange(unkeyed), at[order]))
            gaps, first = np.append(np.flatnonzero(np.diff(at) != 1) + 1, len(at)), 0
            while first < len(at):
                # Neighbours are read together, some ids at a time.
                last = int(gaps[np.searchsorted(gaps, first, side="right")])
                full = int(np.searchsorted(shard.ends, shard.ends[at[first]] + READ_IDS, side="right")) - 1
                last = max(first + 1, min(last, first + full - int(at[first])))
                ends = shard.ends[at[first] : at[last - 1] + 2]
                ids = shard.read(int(at[first]), int(at[last - 1]) + 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key[first:last], mask=np.arange(first, last) < unkeyed),
                        pa.array(row["start"] + ends[:-1]),
                        pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), pa.array(ids)),
                    ],
                    names=[id_col, "start", "ids"],
                )
                first = last
            shard.close()

    keys = wanted.select(F.col(id_col).cast("long").alias("key")).distinct().select("key", F.explode(_router(manifest)).alias("number"))
    # A shard's keys are one row: no more than it has documents, which is bounded, and a few unknown ones.
    by_shard = keys.groupBy("number").agg(F.collect_list("key").alias("keys"), F.bool_or(F.col("key").isNull()).alias("without"))
    numbered = manifest.withColumn("number", F.row_number().over(Window.orderBy("task", "shard")) - 1)
    asked = numbered.join(by_shard, "number").select("payload", "index", "start", "n_unkeyed", "keys", "without")
    return asked.repartition(max(1, manifest.count())).mapInArrow(read, f"{id_col} long, start long, ids array<int>")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc32(rows: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4").tobytes()) for row in rows], pa.int64())

    return crc32(ids)
