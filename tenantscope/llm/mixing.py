"""Mixing sources to target weights by Poisson replication.

A source that should make up ``w`` of the mixture and holds ``s`` of the text
is repeated ``w / s`` times on average. Each document's number of copies is
drawn by inverting the Poisson distribution with that mean at a uniform number
hashed from its id, so a rerun draws the same. Copies are spread over all
partitions and ordered within them by another hash: a global shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.text import document_key
from tenantscope.session import materialize

# Without given weights a source's weight is its share to this power: small
# sources gain, large ones lose, and the order of sizes stays.
SMOOTHING = 0.7
SEED = 17
# A mean above this is drawn as a sum of equal parts, which has the same distribution.
LARGEST_PART = 8.0
MOST_COPIES_OF_A_PART = 60
BROADCAST_SOURCES = 100_000


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """Per ``source``: its ``size`` in characters (and one per document), ``weight`` and mean ``rate`` of copies.

    ``weights`` need not add up to 1; a source they do not name gets none. The mixture
    is ``epochs`` times as large as ``docs``. A null source is a source of its own, and
    only smoothed weights can serve it.
    """
    sizes = materialize(docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).alias("size")))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(SMOOTHING))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]) if weights else F.lit(None)
        weight = F.coalesce(named[F.coalesce("source", F.lit(""))] if weights else F.lit(0.0), F.lit(0.0))
        weight = F.when(F.col("source").isNull(), 0.0).otherwise(weight)
    weighted = sizes.withColumn("weight", weight)
    whole, total = weighted.agg(F.sum("size"), F.sum("weight")).first()
    if not total:
        return weighted.withColumn("rate", F.lit(0.0))
    return weighted.withColumn("weight", F.col("weight") / total).withColumn(
        "rate", F.col("weight") * (float(whole) * epochs) / F.col("size"))


def _uniform(*of: Column | str) -> Column:
    """A number in [0, 1) hashed from the given values."""
    return F.xxhash64(*of).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... copies."""
    none = F.exp(-mean)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_COPIES_OF_A_PART)),
        F.struct(none.alias("p"), F.array(none).alias("sums")),
        lambda s, k: F.struct((s["p"] * mean / k).alias("p"),
                              F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums")),
        lambda s: s["sums"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, seed: int = SEED) -> DataFrame:
    """The mixture: rows of ``docs``, each as often as drawn, in shuffled order.

    See ``repetition_rates`` for the weights. Null texts count as empty. Repeated rows
    are drawn alike; rows without an id are drawn by their text. The columns are those of ``docs``, whatever their names.
    """
    rates = repetition_rates(docs, weights, epochs)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_PART), F.lit(1)).cast("int")
    table = rates.select(F.struct("source").alias("of"), parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("sums"))
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), document_key(docs["doc_id"], docs["text"]).alias("key"))
    drawn = whole.join(table, F.col("doc.source").eqNullSafe(F.col("of.source"))).select("doc", "key", F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, i: n + F.size(F.filter("sums", lambda s: s <= _uniform(F.lit(seed), i, F.col("key"))))).alias("n"))
    copies = drawn.where("n > 0").select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("copy"), F.col("key"))
    return copies.select("doc", place.alias("place")).repartition("place").sortWithinPartitions("place").select("doc.*")
