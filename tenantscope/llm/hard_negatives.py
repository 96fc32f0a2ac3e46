"""Hard negatives for contrastive training: vectors of another label that are nearly as close as a positive.

Vectors are stored by dimension in blocks. An anchor reads its block's dimensions in
descending order of its own magnitudes, a few at a time. After each step the least and
the most that the remaining dimensions can still add (from each dimension's minimum and
maximum in the block) bound every candidate's score, and candidates that can no longer
matter leave the bitmap. What is left at the end has exact scores, so the result is the
same as of comparing everything.

Positives are found first, as the windows in which negatives are sought follow from
their scores. Every anchor meets every block; tasks hold one block of vectors and one of
anchors at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.session import materialize_counted

SCALE = 256  # components are compared as whole numbers, so scores do not depend on the order of adding
ROWS, ANCHORS = 8192, 4096  # vectors and anchors a task holds at a time
STEP = 8  # dimensions read between two looks at the candidates
POSITIVES, NEGATIVES = 5, 3
LEAST, MOST = 50, 95  # a negative's score in percent of its positive's

Needed = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (``vec_id``, ``label``, ``vector``) that can be compared, each id once, with whole-number components."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return rows.groupBy("vec_id").agg(F.max(F.struct("label", whole.alias("vector"))).alias("v")).select("vec_id", "v.label", "v.vector")


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One column a vector; shorter vectors are filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out.T


class Block:
    """Vectors by dimension, sorted by label and then by id."""

    def __init__(self, rows: pa.Table, width: int, largest: int) -> None:
        rows = rows.sort_by([("label", "ascending"), ("vec_id", "ascending")])
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        values = matrix(rows["vector"], width)
        exact = width * largest * int(np.abs(values).max(initial=0)) < 1 << 53
        self.values = np.ascontiguousarray(values, np.float64 if exact else np.int64)
        self.low, self.high = self.values.min(1), self.values.max(1)

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def scan(self, anchor: np.ndarray, alive: np.ndarray, needed: Needed) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ``alive`` candidates stay needed to the end, and their scores.

        ``needed`` tells from the bounds of all candidates' scores which of them still matter.
        """
        anchor = anchor.astype(self.values.dtype)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.low, anchor * self.high
        least, most = (f(*ends)[order] for f in (np.minimum, np.maximum))
        place = np.flatnonzero(alive)
        score = np.zeros(len(place), self.values.dtype)
        for at in range(0, len(order), STEP):
            dims = order[at:at + STEP]
            score += anchor[dims] @ self.values[np.ix_(dims, place)]
            kept = needed(score + least[at + STEP:].sum(), score + most[at + STEP:].sum())
            place, score = place[kept], score[kept]
        return place, score.astype(np.int64)


def among_highest(n: int) -> Needed:
    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -n)[-n] if len(least) > n else np.ones(len(least), bool)
    return needed


def highest_within(low: list[int], high: list[int], n: int) -> Needed:
    """Those that may be among the ``n`` highest in one of the windows [low, high]."""
    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(least), bool)
        for a, b in zip(low, high):
            possible = (most >= a) & (least <= b)
            sure = least[possible & (least >= a) & (most <= b)]
            kept |= possible & (most >= np.partition(sure, -n)[-n]) if len(sure) > n else possible
        return kept
    return needed


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def _blocks(rows: pa.Table, anchors: pa.Table) -> tuple[Block, np.ndarray]:
    width = max(int(pc.max(pc.list_value_length(t["vector"])).as_py()) for t in (rows, anchors))
    own = matrix(anchors["vector"], width)
    return Block(rows, width, int(np.abs(own).max(initial=0))), own.T


def _table(parts: list[tuple], names: str) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names.split())
    return pa.table(columns, names.split())


def positives_in_block(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """For every anchor the block's best vectors of its label, itself apart."""
    out = []
    if rows.num_rows and anchors.num_rows:
        block, vectors = _blocks(rows, anchors)
        for anchor_id, label, vector in zip(anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), vectors):
            alive = np.zeros(len(block.ids), bool)
            alive[block.of_label(label)] = True
            alive &= block.ids != anchor_id
            place, scores = block.scan(vector, alive, among_highest(POSITIVES))
            best = _best(block.ids[place], scores, POSITIVES)
            out.append((np.full(len(best), anchor_id), block.ids[place[best]], scores[best]))
    return _table(out, "anchor_id positive_id positive_score")


def negatives_in_block(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """For every anchor and positive the block's best vectors of other labels within the window."""
    out = []
    if rows.num_rows and anchors.num_rows:
        block, vectors = _blocks(rows, anchors)
        for anchor_id, label, positives, vector in zip(*(anchors[c].to_pylist() for c in ("anchor_id", "label", "positives")), vectors):
            goals = [p["positive_score"] for p in positives]  # Python's whole numbers, which cannot overflow
            low, high = [-(-LEAST * g // 100) for g in goals], [MOST * g // 100 for g in goals]
            alive = np.ones(len(block.ids), bool)
            alive[block.of_label(label)] = False
            place, scores = block.scan(vector, alive, highest_within(low, high, NEGATIVES))
            for p, a, b in zip(positives, low, high):
                inside = np.flatnonzero((scores >= a) & (scores <= b))
                best = inside[_best(block.ids[place[inside]], scores[inside], NEGATIVES)]
                out.append((*(np.full(len(best), v) for v in (anchor_id, p["positive_id"], p["positive_score"])), block.ids[place[best]], scores[best]))
    return _table(out, "anchor_id positive_id positive_score negative_id negative_score")


def _first(rows: DataFrame, keys: list[str], score: str, by: str, n: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), by)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows (``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    ``vectors`` has the columns ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on them. A score is the inner product of two vectors with components
    rounded down to 1 / ``SCALE``. An anchor's positives are the ``POSITIVES`` other vectors of its
    label with the highest scores. For each of them, ``rank`` counts from 1 the ``NEGATIVES``
    best vectors of other labels that score ``LEAST`` to ``MOST`` percent of it. All ties go to the smaller id.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part. Of
    rows that share an id, the one with the greatest label, then vector, counts. Shorter vectors are
    read as ending in zeros. Scores are exact up to 2**63. Other columns are ignored.
    """
    rows, n = materialize_counted(whole_vectors(vectors))
    anchors, n_anchors = materialize_counted(rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id"))
    parts, groups = ceil(n / ROWS) or 1, ceil(n_anchors / ANCHORS) or 1

    def every(k: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(k - 1)))

    def meet(asking: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Bring each block of vectors together with each block of anchors."""
        held = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), every(groups).alias("group"))
        asked = asking.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("group"), every(parts).alias("part"))
        return held.groupBy("part", "group").cogroup(asked.groupBy("part", "group")).applyInArrow(work, schema)

    found = meet(anchors, positives_in_block, "anchor_id long, positive_id long, positive_score long")
    positives = _first(found, ["anchor_id"], "positive_score", "positive_id", POSITIVES).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking, _ = materialize_counted(anchors.join(positives, "anchor_id"))
    near = meet(asking, negatives_in_block,
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
