"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file is read once where the job is started and broadcast: it is one
vocabulary of about a megabyte, whatever the size of the corpus.  Encoding and
decoding are column functions, so they run where the rows already are.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reviewsift.session import ship_package

#: How the vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 50_000
#: No match of the pattern runs from a visible character into a blank.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\n\r])")
# What the pattern's \s stands for; Python's own \s has four characters more.
_BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = 10_000
_LONG_BLANK_RUN = re.compile(f"[{_BLANKS}]{{{_LONG_RUN},}}")


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` that encode independently, and whether a part is one match.

    The pattern's look-ahead keeps a state per blank and overflows on very long
    runs of them.  Such a run is one match, but for its last blank when a
    visible character follows.
    """
    at = 0
    for run in _LONG_BLANK_RUN.finditer(text) if len(text) >= _LONG_RUN else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from ((part, False) for part in _chunks(text, at, run.start()))
        yield text[run.start() : end], True
        at = end
    yield from ((part, False) for part in _chunks(text, at, len(text)))


def _chunks(text: str, at: int, end: int) -> Iterator[str]:
    while end - at > CHUNK_CHARS and (cut := _SAFE_BOUNDARY.search(text, at + CHUNK_CHARS, end)):
        yield text[at : cut.start()]
        at = cut.start()
    if at < end:
        yield text[at:end]


@lru_cache(maxsize=4)
def encoding(rank_file: bytes, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file's content, built once per worker process."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("local-ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(bpe, text: str | None) -> np.ndarray:
    """Token ids of a whole text; null is encoded as an empty text."""
    parts = [
        np.array(bpe._encode_single_piece(part) if single else bpe.encode_ordinary(part), dtype=np.int32)
        for part, single in pieces(text or "")
    ]
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.int32)


class ByteBpe:
    """Column functions that encode and decode with one rank file."""

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN) -> None:
        ship_package(spark)
        with open(rank_path, "rb") as source:
            self._ranks = spark.sparkContext.broadcast(source.read())
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids; empty for null and empty texts."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            bpe = encoding(ranks.value, pattern)
            ids = [encode_text(bpe, text.as_py()) for text in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; null ids give null."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("binary")
        def decode(rows: pa.Array) -> pa.Array:
            bpe = encoding(ranks.value, pattern)
            values, ends, valid = rows.values.to_numpy(), rows.offsets.to_numpy(), rows.is_valid().to_pylist()
            decoded = (bpe.decode_bytes(values[a:b].tolist()) if there else None for a, b, there in zip(ends[:-1], ends[1:], valid))
            return pa.array(decoded, pa.binary())

        return decode(ids)
