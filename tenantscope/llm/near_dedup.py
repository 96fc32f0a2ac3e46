"""Groups of near copies: SimHash fingerprints linked by multi-index hashing.

A fingerprint has 64 bits, each set if it is set in over half the hashes of the
text's word shingles. Two fingerprints that differ in at most 3 bits differ in
at most one bit in one of their halves. So each is filed, for both halves, under
the half itself and under every value with one set bit cleared; any linked pair
then shares a file. Within a file complete distances are verified, and only a
tree of links is passed on, never all pairs. Files that hold very many
fingerprints are first filed again by the other half. Links are joined into
groups by alternating star contractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.text import document_key
from tenantscope.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LARGE_FILE = 50_000
COMPARED_AT_ONCE = 1 << 22


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased, words are split at ASCII white space, and a text with
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        some = hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column as a long; null counts as the empty text."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _files(half: Column, bits: int) -> Column:
    """The half itself and every value with one of its set bits cleared."""
    flags = F.array(*[F.lit(1 << i) for i in range(bits)])
    return F.concat(F.array(half), F.transform(F.filter(flags, lambda f: half.bitwiseAND(f) != 0), lambda f: half - f))


def _filed(prints: DataFrame) -> DataFrame:
    """Rows (``file``, ``bits``, ``node``), each fingerprint under its files for both halves; large files are split."""
    low = F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("bits", 32)
    halves = F.array(F.struct(high.alias("half"), low.alias("rest"), F.lit(0).alias("side")),
                     F.struct(low.alias("half"), high.alias("rest"), F.lit(1).alias("side")))
    sides = prints.select("bits", "node", F.explode(halves).alias("h")).select("bits", "node", "h.*")
    large = sides.groupBy("side", "half").count().where(F.col("count") > LARGE_FILE).select("side", F.col("half").alias("file"))
    filed = sides.select("side", F.explode(_files(F.col("half"), 32)).alias("file"), "rest", "bits", "node")
    whole = F.lit(-1).cast("long").alias("part")
    if large.isEmpty():
        return filed.select("side", "file", whole, "bits", "node")
    # The rest differs in at most 3 bits, so again one of its two quarters differs in at most one.
    parts = F.concat(_files(F.shiftrightunsigned("rest", 16), 16),
                     F.transform(_files(F.col("rest").bitwiseAND(F.lit(0xFFFF)), 16), lambda q: q + F.lit(1 << 16)))
    return filed.join(large, ["side", "file"], "left_anti").select("side", "file", whole, "bits", "node").unionByName(
        filed.join(large, ["side", "file"], "left_semi").select("side", "file", F.explode(parts).alias("part"), "bits", "node"))


def _linked(bits: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each group of linked fingerprints, its other nodes and its least node, by breadth-first search."""
    out = []
    order = np.argsort(nodes, kind="stable")
    bits, nodes = bits[order], nodes[order]
    left = np.arange(len(nodes))
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        found = []
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for some in np.array_split(front, len(front) * len(left) // COMPARED_AT_ONCE + 1):
                near |= (np.bitwise_count(bits[some][:, None] ^ bits[left][None]) <= max_bits).any(0)
            front, left = left[near], left[~near]
            found.append(nodes[front])
        members = np.concatenate(found) if found else nodes[:0]
        members = members[members != nodes[root]]
        if len(members):
            out.append((members, np.full(len(members), nodes[root])))
    return out


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``), ``a`` > ``b``, that connect all fingerprints at most ``max_bits`` (up to 3) apart.

    ``prints`` holds distinct fingerprints ``bits`` with an id ``node`` each.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("halves find distances up to 3 only")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # rows of the last file, which may go on in the next batch
        for batch in _with_end(batches):
            rows = kept if batch is None else np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if batch is not None and kept is not None:
                rows = np.concatenate([kept, rows], axis=1)
            if rows is None or not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.concatenate([[True], (rows[:3, 1:] != rows[:3, :-1]).any(0)]))
            ends = np.append(starts[1:], rows.shape[1])
            if batch is not None:
                kept, starts, ends = rows[:, starts[-1]:], starts[:-1], ends[:-1]
            several = ends - starts > 1
            found = []
            for s, e in zip(starts[several], ends[several]):
                found += _linked(rows[3, s:e].view(np.uint64), rows[4, s:e], max_bits)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    filed = _filed(prints).repartition("side", "file", "part").sortWithinPartitions("side", "file", "part")
    return filed.mapInArrow(verify, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def connected(edges: DataFrame) -> DataFrame:
    """Every ``node`` of the edges (``a``, ``b``) with ``component``, the least node it reaches.

    Each round ties every node's larger neighbours, then its smaller ones, to the
    least of them, until nothing changes. The number of rounds grows with the
    logarithm of the size; each ends in a checkpoint.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(tied.where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``bits`` (the fingerprint) and ``component_id``.

    ``component_id`` is the least ``doc_id`` that can be reached over links. Null
    and empty texts share the fingerprint 0, which is linked like any other. Rows
    without a ``doc_id`` are left out; other columns are ignored.
    """
    rows = materialize(docs.where(F.col("doc_id").isNotNull()).select("doc_id", fingerprint(F.col("text"), shingle_words).alias("bits")))
    prints = materialize(rows.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = prints.join(connected(links(prints, max_bits)), "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, "bits").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the least ``doc_id``, or one without an id if none has any.

    Rows with the same id, or with none and the same text, stay or go together; exact copies are to be dropped before.
    """
    key = document_key(docs["doc_id"], docs["text"])
    groups = near_copy_groups(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(kept, key == F.col("_key"), "left_semi")
