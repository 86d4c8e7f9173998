"""Near-duplicate documents: one-permutation MinHash, banded buckets, star edges.

Two texts are linked when their sets of word shingles overlap by at least
``threshold`` percent of their union.  One pass hashes every shingle of a text
once and keeps the smallest hash in each of 128 bins; empty bins borrow from
full ones by optimal densification.  Texts that agree on a whole band of bins
share a bucket.  Inside a bucket only the edges to its smallest document are
proposed, so a bucket of n texts costs n edges, and each edge is confirmed on
the full shingle sets.

Star edges alone can miss a link between two members that are both unlike the
centre.  The texts of buckets that still hold more than one component are
therefore compared once more, those of different components that share one of
their rarest shingles; two linked texts always do.  A sketch of both texts is the
filter before an edge of either kind is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsift.llm.staging import staged
from reviewsift.llm.words import mix, shingle_sets
from reviewsift.session import ship_package

BINS = 128
#: Longs of the parity sketch that follows the four of two-bit fields.
PARITY = range(4, 12)

_SIGNATURE = "doc_id long, n_shingles long, set_id array<long>, bands array<long>, sketch array<long>"


def band_width(threshold: int) -> int:
    """Bins per band, so that one linked pair in 100,000 at most shares no bucket."""
    return next((width for width in (4, 2) if (1 - (threshold / 100) ** width) ** (BINS // width) <= 1e-5), 1)


def sketch_limit(threshold: int) -> int:
    """Differing two-bit fields of 128 that a pair may have, over six deviations above the mean.

    Three of four fields differ by chance where the bins do; above a similarity
    of 0.75 the limit stays at its 52.
    """
    share = 0.75 * (1 - min(threshold, 75) / 100)
    return math.ceil(BINS * share + 6.3 * math.sqrt(BINS * share * (1 - share)))


def signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Smallest hash per bin and text; every text needs at least one shingle."""
    texts = len(ends) - 1
    bins = (hashes >> np.uint64(57)).astype(np.int64) + np.repeat(np.arange(texts), np.diff(ends)) * BINS
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values = np.zeros(texts * BINS, dtype=np.uint64)
    full = np.zeros(texts * BINS, dtype=bool)
    values[bins[first]] = hashes[first]
    full[bins[first]] = True
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        own = empty % BINS
        donor = empty - own + (mix(own.astype(np.uint64) + np.uint64(attempt * BINS)) >> np.uint64(57)).astype(np.int64)
        found = full[donor]
        values[empty[found]] = values[donor[found]]
        empty = empty[~found]
    return values.reshape(texts, BINS)


def parities(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One bit per slot and text: whether an odd number of its shingles fall there.

    The parities of two texts differ in at most as many bits as there are
    shingles that only one of them has.
    """
    slots = np.zeros((len(ends) - 1) * len(PARITY), dtype=np.uint64)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    slot = (hashes & np.uint64(64 * len(PARITY) - 1)).astype(np.int64)
    np.bitwise_xor.at(slots, owner * len(PARITY) + (slot >> 6), np.uint64(1) << (slot & 63).astype(np.uint64))
    return slots.reshape(-1, len(PARITY)).view(np.int64)


def _describe(width: int, band: int):
    """Batches of (doc_id, text) to one signature row per document with words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0).to_numpy(zero_copy_only=False))
            at = 0
            for hashes, ends in shingle_sets(batch.column(1).to_pylist(), width):
                block, at = ids[at : at + len(ends) - 1], at + len(ends) - 1
                sizes = np.diff(ends)
                there = sizes > 0
                if not there.any():
                    continue
                ends = np.concatenate(([0], np.cumsum(sizes[there])))
                bins = signatures(hashes, ends)
                bands = np.arange(BINS // band, dtype=np.uint64)[None, :].repeat(len(bins), 0)
                for k in range(band):
                    bands = mix(bands + bins[:, k * (BINS // band) : (k + 1) * (BINS // band)])
                low = mix(bins + np.arange(BINS, dtype=np.uint64))
                sketch = [np.packbits((low >> np.uint64(k)).astype(np.uint8) & 1, axis=1).view(np.int64) for k in (0, 1)]
                set_id = np.stack([np.add.reduceat(mix(hashes + np.uint64(k)), ends[:-1]) for k in (1, 2)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block[there].astype(np.int64)),
                        pa.array(sizes[there].astype(np.int64)),
                        *(_lists(x) for x in (set_id, bands, np.concatenate([*sketch, parities(hashes, ends)], axis=1))),
                    ],
                    names=["doc_id", "n_shingles", "set_id", "bands", "sketch"],
                )

    return rows


def _lists(values: np.ndarray) -> pa.ListArray:
    rows, width = values.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, (rows + 1) * width, width, dtype=np.int32)), pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    )


def _sets(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, ends in shingle_sets(batch.column(1).to_pylist(), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(ends) - 1), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    names=["doc_id", "shingles"],
                )
                at += len(ends) - 1

    return rows


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, threshold: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, shingles array<long>"), "shingle-sets")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * shared >= threshold * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _alike(pairs: DataFrame, sketches: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a, b`` whose sizes and sketches allow the threshold.

    The parity test never fails a pair that reaches it: such texts have at most
    ``(100 - threshold) / (100 + threshold)`` of their shingles not in common.
    """
    both = pairs.join(sketches.toDF("a", "size_a", "of_a"), "a").join(sketches.toDF("b", "size_b", "of_b"), "b")
    apart = lambda k: F.get("of_a", F.lit(k)).bitwiseXOR(F.get("of_b", F.lit(k)))
    differ = sum(F.bit_count(apart(k).bitwiseOR(apart(k + 2))) for k in (0, 1))
    odd = sum(F.bit_count(apart(k)) for k in PARITY)
    near = (100 + threshold) * odd <= (100 - threshold) * (F.col("size_a") + F.col("size_b"))
    sizes = 100 * F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")
    return both.filter(sizes & near & (differ <= sketch_limit(threshold))).select("a", "b").distinct()


def _rare_shingles(texts: DataFrame, chosen: DataFrame, width: int, threshold: int) -> DataFrame:
    """``shingle, doc_id, component, size, left``: the rarest shingles of every chosen text that another component has too.

    ``left`` is how many of its ``size`` shingles come from this one on.

    In any one order of all shingles, two texts that reach the threshold share
    one of their first ``n - threshold * n / 100 + 1``.  Those that a single
    component has come first and the rest by how many texts have them, so a text
    with enough words of its own meets no other, whatever common passages it holds.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, ends in shingle_sets(batch.column(1).to_pylist(), width):
                sizes = np.diff(ends)
                there = np.flatnonzero(sizes)
                if len(there):
                    # A document may have several texts; a hash of the whole set tells them apart.
                    sets = np.zeros(len(sizes), dtype=np.uint64)
                    sets[there] = np.add.reduceat(mix(hashes), ends[:-1][there])
                    owner = np.repeat(np.arange(len(sizes)), sizes)
                    rows = pa.array(owner + at)
                    columns = [hashes.view(np.int64), sets.view(np.int64)[owner], sizes.astype(np.int32)[owner]]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), batch.column(0).take(rows), batch.column(2).take(rows)],
                        names=["shingle", "set_id", "size", "doc_id", "component"],
                    )
                at += len(sizes)

    sets = texts.join(chosen, "doc_id").select("doc_id", "text", "component")
    held = staged(sets.mapInArrow(listed, "shingle long, set_id long, size int, doc_id long, component long"), "shingles")
    known = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("common"))
    shared = held.join(known.filter("low <> high").select("shingle", "common"), "shingle")
    # Counted from the commonest on, as those of a single component stand before all others.
    from_last = Window.partitionBy("doc_id", "set_id").orderBy(F.desc("common"), F.desc("shingle"))
    placed = shared.withColumn("left", F.row_number().over(from_last))
    return placed.filter(100 * F.col("left") >= threshold * F.col("size")).select("shingle", "doc_id", "component", "size", "left")


def _apart(postings: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``a, b`` of different components that share a shingle and may reach the threshold.

    Members of a shingle's largest component meet only the others.  Two linked
    texts meet at their first common shingle, where what is left of either must
    still hold all that they need to have in common; near copies of one group
    whose differences come first are thus not paired.
    """
    spread = postings.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    met = staged(postings.join(spread, "shingle", "left_semi"), "rare-shingles")
    parts = met.groupBy("shingle", "component").count().groupBy("shingle")
    main = parts.agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    x, y = met.join(main, "shingle").filter("component <> main").alias("x"), met.alias("y")
    enough = (100 + threshold) * F.least("x.left", "y.left") >= threshold * (F.col("x.size") + F.col("y.size"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & enough)
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``a, b``.

    Each round points every node to its smallest neighbour and contracts the
    edges along these pointers, which at least halves the nodes that still have
    an edge.  The component is the smallest node that can be reached.
    """
    rounds = []
    edges = staged(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a <> b").distinct(), "edges")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("parent")), "parents")
        rounds.append(parent)
        moved = edges.join(parent.toDF("a", "to_a"), "a").join(parent.toDF("b", "to_b"), "b")
        edges = staged(
            moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).filter("a <> b").distinct(), "edges"
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds.pop().toDF("node", "component")
    while rounds:
        above = labels.toDF("parent", "component")
        labels = rounds.pop().join(above, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: int = 75) -> DataFrame:
    """Group documents whose word shingles overlap by ``threshold`` percent or more.

    Words are runs without ``\\x20`` and ``\\x09`` to ``\\x0D``, A-Z lower-cased.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (true for that one).

    Texts that are null, empty or white space have no shingles, are linked with
    nothing and are kept.  Shorter texts than ``width`` words count as one
    shingle.  Rows that repeat an id are one document: it is linked by each of
    its texts, and ``n_shingles`` is that of the longest.  A row whose id is null is left alone: its component is null and it
    is kept.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = texts.filter("doc_id is not null")
    described = staged(known.mapInArrow(_describe(width, band_width(threshold)), _SIGNATURE), "signatures")

    # Copies of one shingle set are linked to the smallest of them and leave the search.
    twins = described.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = described.select("doc_id", "set_id").join(twins.filter("copies > 1"), "set_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    single = twins.select(F.col("first").alias("doc_id")).distinct()
    sketches = described.select("doc_id", "n_shingles", "sketch").distinct()

    # Only ids travel to the buckets; sketches are looked up for the distinct edges.
    members = described.select("doc_id", "bands").join(single, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.count("*").alias("size")).filter("size > 1").drop("size")
    members = staged(members.join(shared, "bucket"), "buckets")
    star = members.filter("centre <> doc_id").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = staged(_confirmed(staged(_alike(star, sketches, threshold), "star-edges"), known, width, threshold), "links")

    # Links that no star showed lie between components that still share a bucket.
    groups = components(links)
    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = staged(placed.drop("centre"), "placed")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    unsettled = staged(placed.join(mixed, "bucket", "left_semi").select("doc_id", "component").distinct(), "unsettled")
    rest = _apart(_rare_shingles(known, unsettled, width, threshold), threshold)
    more = _confirmed(staged(_alike(rest, sketches, threshold), "rest-edges"), known, width, threshold)

    groups = components(links.union(more).union(copies))
    found = described.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    result = texts.select("doc_id").join(found, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return result.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
