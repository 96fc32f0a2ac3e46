"""One function per job: ``(spark, root)`` gives the result over the tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm import (
    bpe, chat, exact_dedup, fingerprints, importance, licenses, line_templates, mixing, near_dedup, pii, secret_scan, toxicity)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _sha256(text) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; token count and digests of the ids and the decoded text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, bpe.read_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        _sha256(F.col("decoded_text")).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with that and with its neighbour."""
    return fingerprints.compare_with_edits(_table(spark, root, "documents")).select(
        "doc_id", "n_chars", _sha256(F.col("edited_text")).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples and summarise each from what was written."""
    read = chat.read_back(chat.training_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(turns).alias("turns_sha256"),
        F.char_length("trainable").cast("long").alias("loss_chars"), _sha256(F.col("trainable")).alias("loss_sha256"),
        "formatted_chars")


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return exact_dedup.equal_text_groups(_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return near_dedup.near_copy_groups(_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents mixed to smoothed source weights, repeated and shuffled."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def _held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, spark: SparkSession, root: str) -> toxicity.Model:
    """Fit the toxicity grammar to the labels that are not held out."""
    return toxicity.fit(docs, _table(spark, root, "labels").where(~_held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = _table(spark, root, "documents")
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), toxicity_model(docs, spark, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licence texts and notices in every document."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    found = pii.personal_spans(_table(spark, root, "documents"))
    n_base = len(pii.PATTERNS)
    names = F.array(*map(F.lit, pii.KINDS))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.PATTERNS],
        _sha256(listed(F.filter("spans", lambda s: s["kind"] < n_base))).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, root, "documents")).select("doc_id", "text", "dropped_lines")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and which documents are drawn for them."""
    return importance.importance_ranks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials, keys or tokens."""
    found = secret_scan.scan_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.PLAIN))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(secrets: F.Column) -> F.Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PLAIN],
        _sha256(listed(plain)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
