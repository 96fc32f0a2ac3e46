"""Personal data in texts, and the terms around it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. Each of them is an entity whose mention tells something about a person.
Other words can tell the same: if a term stands in the texts with one entity far more
often than in texts at large, reading the term reveals the entity, most of all where
the entity itself is absent. How strongly is the pointwise mutual information of the
two as a share of what the entity itself tells. Such terms are marked in every text.
Terms from ``GENERALISE_AT`` on are replaced by a general label, and from
``REMOVE_AT`` on removed. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.text import few_rows, whole_text
from tenantscope.session import materialize

GENERALISE_AT = 0.8
REMOVE_AT = 0.95
LEAST_TEXTS = 3  # a term and an entity must share so many different texts

LOCAL = r"[A-Za-z0-9._%+-]"
# Possessive forms match the same text as plain ones here, in linear time. A match of
# an address starts where its run of characters or the previous match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
TERM = r"\p{L}{3,}+"
SPAN = "array<struct<start:int,end:int,value:string>>"


def _spans(found: Column, between: Column) -> Column:
    """Where matches stand, from the matches and the pieces of text around them; characters from 0, end exclusive."""
    def step(s: Column, piece: Column) -> Column:
        start = s["at"] + F.char_length(piece["between"])
        end = start + F.char_length(piece["found"])
        return F.when(piece["found"].isNull(), s).otherwise(F.struct(
            end.alias("at"), F.concat(s["out"], F.array(F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("value")))).alias("out")))
    pieces = F.arrays_zip(between.alias("between"), found.alias("found"))
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out")), step, lambda s: s["out"])


def _with_spans(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """``df`` with an array of spans per pattern, in a column of its name."""
    found = df.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"{k}_found") for k, p in patterns.items()])
    split = found.select("*", *[F.when(F.size(f"{k}_found") > 0, F.split(text, p, -1)).alias(f"{k}_between") for k, p in patterns.items()])
    return split.select(*df.columns, *[
        F.coalesce(_spans(F.col(f"{k}_found"), F.col(f"{k}_between")), F.array().cast(SPAN)).alias(k) for k in patterns])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{UP_TO_255}(?:\.{UP_TO_255}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _of_kind(kind: str) -> Column:
    """The spans in the column of this name that pass their check, with the kind's place in ``KINDS``."""
    return F.transform(F.filter(kind, lambda s: _valid(kind, s["value"])), lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def _mentions(docs: DataFrame) -> DataFrame:
    """One row per entity found: where it stands, and its value in one spelling."""
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text"))
    spans = _with_spans(texts, "text", PATTERNS)
    every = F.concat(*[_of_kind(kind) for kind in PATTERNS])
    one = spans.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(every).alias("m")).select("doc_id", "text_key", "m.*")
    plain = F.when(F.col("kind") >= 2, F.regexp_replace("value", "[^0-9]", "")).otherwise(F.lower("value"))
    return materialize(one.select("doc_id", "text_key", "kind", "start", "end", plain.alias("entity")))


def _forms(text: Column) -> Column:
    """The different words of a text as they are written there. Those inside e-mail addresses are part of the address."""
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(outside, F.lit(TERM), F.lit(0)))


def _different_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Rows (``text_key``, ``text``), one for each different text, and their number. Only texts with copies are shuffled."""
    text = whole_text(F.col("text"))
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    rows = materialize(texts.groupBy("text_key").count())
    copied = few_rows(rows.where("count > 1").select("text_key"))
    single = texts.join(copied, "text_key", "left_anti")
    return single.unionByName(texts.join(copied, "text_key", "left_semi").dropDuplicates(["text_key"])), rows.count()


def disclosing_terms(docs: DataFrame, mentions: DataFrame, least: float = GENERALISE_AT) -> DataFrame:
    """Pairs (``entity``, ``term``) with the ``strength`` with which the term reveals the entity, from ``least`` on.

    All counts are of different texts, so copies of a document count once.
    """
    texts, n_texts = _different_texts(docs)
    where = mentions.select("entity", "text_key").distinct()
    entities = materialize(where.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= LEAST_TEXTS))
    # an entity in fewer texts cannot share enough of them with any term
    holding = where.join(few_rows(entities.select("entity")), "entity").groupBy("text_key").agg(F.collect_list("entity").alias("entities"))
    terms = F.array_distinct(F.transform(_forms(F.col("text")), F.lower))
    together = texts.join(few_rows(holding), "text_key").select("entities", F.explode(terms).alias("term")).select(
        F.explode("entities").alias("entity"), "term").groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    together = materialize(together.where(F.col("n_both") >= LEAST_TEXTS))
    # counted before the join, so that a frequent term is one row there
    counted = texts.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    counted = counted.join(few_rows(together.select("term").distinct()), "term")
    n = F.lit(float(n_texts))
    shared = F.log(F.col("n_both") / F.col("n_entity") * n / F.col("n_term"))
    own = F.log(n / F.col("n_entity"))
    return together.join(entities, "entity").join(counted, "term").select(
        "entity", "term", F.when(own > 0, F.least(shared / own, F.lit(1.0))).otherwise(0.0).alias("strength")).where(F.col("strength") >= least)


def _term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows (``doc_id``, ``text_key``, ``start``, ``end``, ``strength``): every place of the ``terms`` in any text."""
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    terms = few_rows(terms.groupBy("term").agg(F.max("strength").alias("strength")))
    forms = texts.select("doc_id", "text_key", F.explode(_forms(F.col("text"))).alias("form")).withColumn("term", F.lower("form"))
    held = forms.join(terms, "term").groupBy("doc_id", "text_key").agg(F.collect_set("form").alias("forms"))
    held = few_rows(held).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    found = texts.join(held, texts["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")))
    # an address is matched as a whole, so that words inside it are passed over
    places = F.concat(F.lit(PATTERNS["email"] + r"|(?<!\p{L})(?:"), F.array_join("forms", "|"), F.lit(r")(?!\p{L})"))
    found = found.select("doc_id", "text_key", "text", places.alias("places"))
    spans = _spans(F.regexp_extract_all("text", F.col("places"), F.lit(0)), F.split("text", F.col("places"), -1))
    each = found.select("doc_id", "text_key", F.explode(spans).alias("s")).where(~F.contains("s.value", F.lit("@")))
    return each.select("doc_id", "text_key", "s.start", "s.end", F.lower("s.value").alias("term")).join(terms, "term").drop("term")


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key`` and ``spans``, an array of (``kind``, ``start``, ``end``, ``strength``).

    ``kind`` is a place in ``KINDS``; positions are characters from 0, end exclusive; spans are
    sorted and may overlap across kinds. ``strength`` is 1 for the patterns. Null texts are
    empty and have no spans. Rows with equal ids and texts get equal spans.
    """
    mentions = _mentions(docs)
    terms = _term_spans(docs, disclosing_terms(docs, mentions))
    kinds = mentions.select("doc_id", "text_key", "kind", "start", "end", F.lit(1.0).alias("strength")).unionByName(
        terms.withColumn("kind", F.lit(KINDS.index("term"))))
    of_text = kinds.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end", "strength"))).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64(whole_text(F.col("text"))).alias("text_key")).alias("d")
    of_text = of_text.alias("s")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_key") == F.col("s.text_key"))
    return rows.join(of_text, same, "left").select("d.doc_id", "d.text_key", F.coalesce(
        "s.spans", F.array().cast("array<struct<kind:int,start:int,end:int,strength:double>>")).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` rewritten: entities and generalised terms become labels such as ``[email]``, revealing terms go.

    Where spans overlap, the one that starts first wins. Null texts become empty. Other columns and all rows stay.
    """
    spans = personal_spans(docs).distinct().withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key", "spans": "_spans"})
    text = whole_text(docs["text"])
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(text) == F.col("_text_key")))
    by_place = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["strength"].alias("strength"))))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(s: Column, x: Column) -> Column:
        label = F.when((x["kind"] == KINDS.index("term")) & (x["strength"] >= REMOVE_AT), "").otherwise(F.element_at(names, x["kind"] + 1))
        return F.when(x["start"] < s["at"], s).otherwise(F.struct(x["end"].alias("at"), F.concat(
            s["out"], F.array(F.substring(text, s["at"] + 1, x["start"] - s["at"]), label)).alias("out")))
    rewritten = F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), step,
                            lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.char_length(text))))
    return joined.select(*[rewritten.alias(c) if c == "text" else docs[c] for c in docs.columns])
