"""Drawing the documents that read most like a target collection.

A document's features are its runs of one to ``LONGEST`` words, hashed to buckets by
their CRC-32. A bucket that is more frequent in the target than in the documents adds
to a document's weight, others take from it. Random (Gumbel) noise is added to each
weight, so that taking the highest scores draws documents without replacement, with
odds in proportion to their importance.

Every text is scanned once, keeping a running CRC at the end of each word. The CRC of
any run of words follows from two of them: a CRC is linear over GF(2), so the share of
what stands before the run is shifted over the run's length and cancelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.session import materialize

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20  # shorter documents are scored, but never drawn
PERCENT = 5
SEED = 42

BLOCK = 1 << 20  # bytes of text handled at a time, or one text if it is longer
# Lower-cases A-Z; ASCII letters and digits and all bytes of other characters stay, the rest separates words.
NORMAL = bytes(i if i > 127 or chr(i) in digits + ascii_lowercase else ord(chr(i).lower()) if chr(i) in ascii_uppercase else 32 for i in range(256))
SPACE = crc32(b" ")


@cache
def shift_tables(power: int) -> np.ndarray:
    """What a CRC becomes when ``2 ** power`` zero bytes follow: one table of 256 for each of its four bytes."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if power == 0:
        return np.array([[crc32(b"\0", int(v)) ^ crc32(b"\0") for v in row] for row in values], np.uint32)
    half = shift_tables(power - 1)
    return _shifted(half, _shifted(half, values))


def _shifted(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return tables[0][crcs & 255] ^ tables[1][(crcs >> 8) & 255] ^ tables[2][(crcs >> 16) & 255] ^ tables[3][crcs >> 24]


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved over its number of bytes, one power of two at a time."""
    out = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> power & 1)
        out[at] = _shifted(shift_tables(power), out[at])
    return out


def run_crcs(words: list[bytes], longest: int = LONGEST) -> Iterator[np.ndarray]:
    """For 1, 2, ... words: the CRC-32 of every run of so many ``words``, joined by a space, by its first word."""
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    place = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    before = _shifted(shift_tables(0), ends[:-1]) ^ np.uint32(SPACE)  # up to the space in front of each word
    for n in range(1, longest + 1):
        first = before[:max(len(words) + 1 - n, 0)]
        yield ends[n:] ^ shift(first, place[n:] - place[:len(first)] - 1)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: each text's number of words, and of every feature the text it stands in and its bucket."""
    words, counts, size = [], [], 0
    for i, text in enumerate(texts.cast(pa.binary())):
        own = (text.as_py() or b"").translate(NORMAL).split()
        words += own
        counts.append(len(own))
        size += sum(map(len, own))
        if size >= BLOCK or i == len(texts) - 1:
            owner = np.repeat(np.arange(len(counts)), counts)
            found = []
            for n, crcs in enumerate(run_crcs(words), 1):
                inside = owner[:len(crcs)] == owner[n - 1:]  # a run never reaches into the next text
                found.append((owner[:len(crcs)][inside], crcs[inside] % BUCKETS))
            yield np.array(counts), *map(np.concatenate, zip(*found))
            words, counts, size = [], [], 0


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task counts its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text") -> np.ndarray:
    """By how much a feature in each bucket speaks for the target, in thousandths of a natural logarithm."""
    s, t = (bucket_counts(side, text_col).astype(np.float64) for side in (docs, target))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """A text's number of words and features, and its weight: the sum of its features' gains."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weights(texts: pa.Array) -> pa.Array:
        out = [(np.zeros(0, np.int64),) * 3]
        for counts, owner, buckets in features(texts):
            sums = np.bincount(owner, gains[buckets], len(counts))  # whole numbers, exact as doubles
            out.append((counts, np.bincount(owner, minlength=len(counts)), sums.astype(np.int64)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["n_words", "n_features", "weight"])

    return weights(text)


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Noise from the id alone, in thousandths; the same on every run. A null id counts as an empty one."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 2.0 ** 32)))


def _scored(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    weighed = docs.withColumn("_w", weigh(F.col("text"), gains))
    return weighed.withColumn("_score", F.col("_w.weight") + gumbel(F.col("doc_id"), seed))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED,
                     gains: np.ndarray | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the N rows with at least ``LEAST_WORDS`` words, the ``percent`` * N / 100 (rounded
    down) with the highest scores are drawn; ``rank`` counts them from 1, ties to the
    smaller id, and is null for all others. Null texts are empty: they have no features
    and weight 0. Rows that repeat an id and text follow each other in any order. An empty
    ``target`` is allowed. Other columns are ignored.
    """
    gains = bucket_gains(docs, target) if gains is None else gains
    scored = materialize(_scored(docs.select("doc_id", "text"), gains, seed).select(
        "doc_id", "_w.n_features", "_w.weight", F.col("_score").alias("score"), (F.col("_w.n_words") >= LEAST_WORDS).alias("long_enough")))
    # Sorted in ranges: a row's rank is its place in its range after all rows of the ranges before it.
    order = [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")]
    placed = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(part.alias("part")).agg(F.count("*"), F.count_if("long_enough")).collect())
    before = accumulate((n for _, n, _ in sizes), initial=0)
    offsets = docs.sparkSession.createDataFrame([(p, b) for (p, _, _), b in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + row + 1
    drawn = percent * sum(n for _, _, n in sizes) // 100
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that ``importance_ranks`` draws, with all their columns.

    Texts are not shuffled: they are weighed again and compared with the last row drawn.
    Rows that repeat that row's id and text all stay.
    """
    gains = bucket_gains(docs, target)
    ranks = importance_ranks(docs, target, percent, seed, gains)
    last = ranks.where("rank IS NOT NULL").orderBy(F.desc("rank")).first()
    if last is None:
        return docs.limit(0)
    after = F.col("_score") < last["score"]
    if last["doc_id"] is not None:
        after |= (F.col("_score") == last["score"]) & F.coalesce(F.col("doc_id") > last["doc_id"], F.lit(False))
    else:  # null ids come first among equal scores
        after |= (F.col("_score") == last["score"]) & F.col("doc_id").isNotNull()
    return _scored(docs, gains, seed).where(~after & (F.col("_w.n_words") >= LEAST_WORDS)).select(docs.columns)
