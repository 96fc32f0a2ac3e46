"""Groups of equal texts, found by digest and confirmed on the full texts.

Texts are equal when they are the same after lower-casing A-Z. Copies are first
merged inside each task (Spark's partial aggregation), then by digest and text.
A digest that holds over one in ``HOT_SHARE`` of all rows is hot: its rows are
merged in ``SALTS`` separate parts, whose winners are then combined. Every merge
compares whole texts, not only digests. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.text import ascii_lower, whole_text
from tenantscope.session import materialize

HOT_SHARE = 10_000  # so at most this many digests are hot, and their list is small
SALTS = 64


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def equal_text_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    ``keep_id`` is the largest ``doc_id`` among equal texts and ``group_size`` their
    number of rows. Null texts equal the empty text. Rows that repeat a ``doc_id``
    are all kept or all dropped; rows without one are kept only if their group has
    no other. Other columns are ignored. Texts that differ but share a digest stay apart.
    """
    texts = docs.select("doc_id", ascii_lower(whole_text(F.col("text"))).alias("body"))
    texts = texts.withColumn("digest", digest(F.col("body")))
    rows = materialize(texts.select("doc_id", "digest"))
    hot = F.broadcast(rows.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") > rows.count() / HOT_SHARE + 1).select("digest"))

    winner = F.max("doc_id").alias("keep_id")
    cold = texts.join(hot, "digest", "left_anti").groupBy("digest", "body").agg(winner, F.count("*").alias("group_size"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    salted = texts.join(hot, "digest", "left_semi").groupBy("digest", "body", salt).agg(winner, F.count("*").alias("group_size"))
    combined = salted.groupBy("digest", "body").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = cold.unionByName(combined)

    owners = materialize(groups.groupBy("digest").agg(
        F.count("*").alias("n_texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")))
    plain = owners.where("n_texts = 1").drop("n_texts")
    found = rows.join(plain, "digest")
    shared = owners.where("n_texts > 1").select("digest")
    if not shared.isEmpty():  # different texts with one digest: their rows are matched by text
        found = found.unionByName(
            texts.join(shared, "digest", "left_semi").join(groups.join(shared, "digest", "left_semi"), ["digest", "body"]).drop("body"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest ``doc_id``.

    A group without any id keeps one row too, and of rows stored several times one stays.
    """
    groups = equal_text_groups(docs).where("kept")
    kept = materialize(groups.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(F.count("*").alias("_rows")))
    text = ascii_lower(whole_text(docs["text"]))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (sha256(text) == F.col("_digest"))
    out = docs.join(kept.where("_rows = 1"), same, "left_semi")
    repeated = kept.where("_rows > 1")
    if repeated.isEmpty():
        return out
    rows = docs.join(repeated, same, "left_semi").withColumn("_body", ascii_lower(whole_text(F.col("text"))))
    return out.unionByName(rows.dropDuplicates(["doc_id", "_body"]).drop("_body"))
