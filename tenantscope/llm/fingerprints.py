"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its pairs of neighbouring words, weighted by
how often they occur. For each of ``SAMPLES`` seeds every term draws two
gamma-distributed numbers and a uniform one from its own hash, and the term with
the least sample value is kept together with its quantised weight. Two texts
keep the same pair with a probability equal to the generalised Jaccard
similarity of their weights (sum of minima over sum of maxima), so the share of
equal samples estimates it; its standard error is at most 0.045.

A fingerprint is a string of four hexadecimal digits per sample. Texts without
words have the fingerprint ``EMPTY``, whose likeness to others is 0 and to itself 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 128
BLOCK = 256  # terms whose random numbers are held at a time; few enough for the processor's cache
EMPTY = "0" * 4 * SAMPLES


class Least(NamedTuple):
    """For each sample the term kept so far; the smaller term wins a tie, so the order of terms does not matter."""

    value: np.ndarray
    term: np.ndarray
    level: np.ndarray

    def or_less(self, other: Least) -> Least:
        less = (other.value < self.value) | ((other.value == self.value) & (other.term < self.term))
        return Least(*(np.where(less, b, a) for a, b in zip(self, other)))

    def signature(self) -> np.ndarray:
        return (((self.term >> np.uint64(48)).astype(np.int64) ^ (self.level * 0x9E37)) & 0xFFFF).astype(">u2")


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's different pairs of neighbouring words, sorted, and how often each occurs."""
    words = text.split()
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = h * np.uint64(0x9E3779B97F4A7C15)
    pairs[1:] += h[:-1]
    pairs ^= pairs >> np.uint64(29)
    return np.unique(pairs * np.uint64(0xBF58476D1CE4E5B9), return_counts=True)


class Sampler:
    """Fingerprints of texts; equal in every process."""

    def __init__(self) -> None:
        self._seeds = np.random.Generator(np.random.PCG64(20_011)).integers(0, 1 << 64, (2, SAMPLES), np.uint64)

    def _mixed(self, terms: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """64 random bits for each term and sample, from the whole hash of the term."""
        x = terms[:, None] ^ seeds
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(32)
        return x

    def _draw(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each term's step (gamma), shift (uniform) and logarithm of its scale (gamma), one column a sample."""
        short = self._mixed(terms, self._seeds[0]).view("<u2").reshape(len(terms), SAMPLES, 4)
        u = (short.astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -16)
        long = self._mixed(terms, self._seeds[1]).view("<u4").reshape(len(terms), SAMPLES, 2)
        v = (long.astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -32 * (1 - 2.0 ** -23))  # below 1 also when rounded
        return -np.log(u[:, :, 0] * u[:, :, 1]), u[:, :, 2], np.log(-np.log(v[:, :, 0] * v[:, :, 1]))

    def _least(self, terms: np.ndarray, weights: np.ndarray) -> Least:
        """The term with the least sample value, that value and the quantised weight, for each sample; ``terms`` are sorted."""
        found = Least(np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64), np.zeros(SAMPLES, np.int64))
        logs = np.log(weights.astype(np.float32))[:, None]
        every = np.arange(SAMPLES)
        for first in range(0, len(terms), BLOCK):
            some = terms[first:first + BLOCK]
            step, shift, log_scale = self._draw(some)
            levels = np.floor(logs[first:first + BLOCK] / step + shift)
            values = log_scale - step * (levels - shift + 1)
            at = values.argmin(0)
            found = found.or_less(Least(values[at, every], some[at], levels[at, every].astype(np.int64)))
        return found

    def signature(self, text: str) -> np.ndarray | None:
        """One 16-bit number per sample, or None for a text without words."""
        terms, weights = weighted_terms(text)
        return self._least(terms, weights).signature() if len(terms) else None

    def signatures(self, a: str, b: str) -> tuple[np.ndarray | None, np.ndarray | None]:
        """The signatures of two texts; terms of equal weight in both are drawn only once."""
        (terms_a, weights_a), (terms_b, weights_b) = weighted_terms(a), weighted_terms(b)
        _, in_a, in_b = np.intersect1d(terms_a, terms_b, assume_unique=True, return_indices=True)
        equal = weights_a[in_a] == weights_b[in_b]
        both = self._least(terms_a[in_a[equal]], weights_a[in_a[equal]])
        own = [self._least(np.delete(terms, shared), np.delete(weights, shared)) for terms, weights, shared in (
            (terms_a, weights_a, in_a[equal]), (terms_b, weights_b, in_b[equal]))]
        return tuple(both.or_less(o).signature() if len(t) else None for o, t in zip(own, (terms_a, terms_b)))


_SAMPLER: list[Sampler] = []


def sampler() -> Sampler:
    """The one sampler of this process, made at first use."""
    if not _SAMPLER:
        _SAMPLER.append(Sampler())
    return _SAMPLER[0]


def as_text(signature: np.ndarray | None) -> str:
    return EMPTY if signature is None else signature.tobytes().hex()


def likeness(a: np.ndarray | None, b: np.ndarray | None) -> float:
    """The estimated similarity of two signatures, from 0 to 1."""
    if a is None or b is None:
        return float(a is b)
    return float((a == b).mean())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; null counts as the empty text."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        own = sampler()
        return pa.array([as_text(own.signature(t.as_py() or "")) for t in texts], pa.string())

    return fingerprints(text)


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` column, which replaces one of that name. Every row stays."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))


# --- Comparing each document with an edited copy and with its neighbour -------------------

RANGES_PER_PARTITION = 4


def with_neighbour(docs: DataFrame) -> DataFrame:
    """Rows (``part``, ``place``, ``doc_id``, ``text``), sorted by descending ``doc_id`` within each part.

    Parts are ranges of ids of about equal size. Each is closed by a guest row
    (``place`` 1): the first document of the next part, after the last one the
    first of all. So every document stands right before its neighbour, and no
    task sees more than a few parts. Texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = own.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    part = F.lit(0)
    if cuts:
        # the number of cuts at or above an id, found by halving the sorted list
        part = F.lit(len(cuts)) - F.expr(_rank_sql("doc_id", sorted(cuts)))
    own = own.withColumn("part", part)
    heads = sorted((-r["head"], r["part"]) for r in own.groupBy("part").agg(F.max("doc_id").alias("head")).collect() if r["head"] is not None)
    # the first document of each part is also a guest at the end of the part before it
    hosts = {-heads[i][0]: heads[i - 1][1] for i in range(len(heads))}
    guest = F.lit(None).cast("int")
    if hosts:
        table = F.create_map(*[F.lit(x) for pair in hosts.items() for x in pair])
        guest = table[F.col("doc_id")]
    copies = F.array(F.struct(F.col("part").alias("part"), F.lit(0).alias("place")), F.struct(guest.alias("part"), F.lit(1).alias("place")))
    return (own.withColumn("copy", F.explode(F.filter(copies, lambda c: c["part"].isNotNull())))
            .select("copy.part", "copy.place", "doc_id", "text")
            .repartition("part").sortWithinPartitions("part", "place", F.desc("doc_id")))


def _rank_sql(column: str, cuts: list[int]) -> str:
    """SQL for how many of the sorted cuts lie below the column's value."""
    def below(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"IF({column} > {cuts[middle]}, {below(middle + 1, high)}, {below(low, middle)})"
    return below(0, len(cuts))


def edited(text: str, neighbour: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``neighbour``."""
    n = len(text) // 3
    return text[:len(text) - n] + neighbour[:n]


COMPARED = ("doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text (see ``edited``), and compare them.

    The neighbour is the document with the next smaller id. ``near_edited`` and
    ``near_next`` are the likeness to the edited text and to the neighbour. Null
    texts are empty; a lone document is its own neighbour. Rows that share a
    ``doc_id`` follow each other in any order. Ids must not be null.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sampler()
        before = waiting = None  # the last document, and the row of the one before it, which still lacks its neighbour's signature
        for batch in batches:
            out = []

            def close(signature: np.ndarray | None) -> None:
                if waiting is not None:
                    row, of_text = waiting
                    out.append((*row, likeness(of_text, signature)))

            for _, place, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if before is not None:
                    changed = edited(before[1], text)
                    of_text, of_changed = own.signatures(before[1], changed)
                    close(of_text)
                    waiting = (before[0], len(before[1]), changed, as_text(of_text), as_text(of_changed), likeness(of_text, of_changed)), of_text
                before = doc_id, text
                if place:  # the guest that ends a part
                    close(own.signature(text))
                    before = waiting = None
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, KINDS)], COLUMNS)

    COLUMNS = [c.split()[0] for c in COMPARED.split(", ")]
    KINDS = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]] for c in COMPARED.split(", ")]
    return with_neighbour(docs.where(F.col("doc_id").isNotNull())).mapInArrow(compare, COMPARED)
