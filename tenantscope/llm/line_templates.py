"""Dropping lines that recur across documents, also when some of their words vary.

Lines are sorted into a tree of fixed depth, as log parsers do: by their number of
words, then by their first words, where words with digits count as variable. Within
a leaf a word is constant if it stands at its place in a large enough share of the
lines; other words are variable fields. Lines with the same constant words share a
template. A leaf may hold frequent and rare templates, so no single share suits all
of them: shares from the whole leaf down are tried, each half the one before. A
template mostly made of constants that occurs in many different texts is
boilerplate, and so is a line with digits that recurs as it is; their lines are
dropped. Near copies of one document share nearly all their lines, which makes none of
these boilerplate: such texts count as one. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.text import few_rows, whole_text
from tenantscope.session import materialize, scratch_path

LEAST_TEXTS = 10
LEADING_WORDS = 3
CONSTANT_SHARE = 0.6
# A text is taken for one of many copies if this share of it recurs; a short one, if nearly all does.
COPIED_SHARE = 0.8
COPIED_SHARE_IF_SHORT = 0.95
SHORT_CHARS = 300
VARIABLE = "<*>"
HOT_SHARE = 10_000  # a line is frequent above one in so many, so there are at most as many frequent lines


def _lines(docs: DataFrame) -> DataFrame:
    """Rows (``doc_id``, ``text_key``, ``line``, ``share``, ``chars``, ``words``, ``exact``, ``leaf``, ``line_key``) for the lines that have words.

    ``exact`` is a key of the line as it is; it differs from ``line_key`` where words with digits were made variable.
    ``chars`` is the line's length and ``share`` its share of the text.
    """
    text = whole_text(F.col("text"))
    each = docs.select("doc_id", F.xxhash64(text).alias("text_key"), (F.char_length(text) + 1).alias("whole"), F.posexplode(F.split(text, "\n")).alias("line", "body"))
    general = F.when(F.col("body").rlike("[0-9]"), F.regexp_replace("body", r"(?<!\S)[^\s0-9]*+[0-9]\S*+", VARIABLE)).otherwise(F.col("body"))
    exact = F.xxhash64(F.trim("body")).alias("exact")
    chars = F.char_length("body") + 1
    words = each.select("doc_id", "text_key", "line", chars.alias("chars"), (chars / F.col("whole")).cast("float").alias("share"), exact, F.trim(F.regexp_replace(general, r"\s{2,}|[^\S ]", " ")).alias("words")).where("words <> ''")
    leading = F.substring_index("words", " ", LEADING_WORDS)
    n = F.char_length("words") - F.char_length(F.replace("words", F.lit(" "))) + 1
    return words.select("*", F.xxhash64(n, leading).alias("leaf"), F.xxhash64("words").alias("line_key"))


def _templates(words: Column, constant_share: float) -> Column:
    """The templates of a line, one for each share at which its constant words differ.

    ``words`` holds a (``halvings``, ``fixed``) for each word: how often the leaf is halved until the
    word is constant, null if it never is, and a key of the word at its place.
    """
    def template(halvings: Column) -> Column:
        constant = F.filter(words, lambda w: w["halvings"] <= halvings)
        return F.when(F.size(constant) >= F.size(words) * F.lit(constant_share), F.aggregate(
            constant, F.lit(0).cast("long"), lambda key, w: key.bitwiseXOR(w["fixed"])))
    tried = F.array_distinct(F.filter(F.transform(words, lambda w: w["halvings"]), lambda h: h.isNotNull()))
    return F.array_distinct(F.filter(F.transform(tried, template), lambda t: t.isNotNull()))


def _copied_texts(recurring: DataFrame) -> DataFrame:
    """Rows (``text_key``, ``original``): texts made of recurring lines, and a key that near copies share: their least template."""
    lines = recurring.groupBy("text_key", "line").agg(
        F.first("chars").alias("chars"), F.first("share").alias("share"), F.min(F.xxhash64("leaf", "template")).alias("template"))
    texts = lines.groupBy("text_key").agg(F.sum("chars").alias("chars"), F.sum("share").alias("share"), F.min("template").alias("original"))
    least = F.when(F.col("chars") < SHORT_CHARS, COPIED_SHARE_IF_SHORT).otherwise(COPIED_SHARE)
    return texts.where(F.col("share") >= least).select("text_key", "original")


def recurring_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS, constant_share: float = CONSTANT_SHARE) -> DataFrame:
    """Rows (``doc_id``, ``text_key``, ``line``): the lines, counted from 0, that recur in ``least_texts`` different texts, as they are or by a template."""
    # written as columns, as the words of a line are read once more and the rest often
    lines, path = _lines(docs), scratch_path(docs.sparkSession, "lines")
    lines.write.parquet(path)
    lines = docs.sparkSession.read.schema(lines.schema).parquet(path)
    places = lines.drop("words")
    leaves = places.select("leaf", "text_key").distinct().groupBy("leaf").count().where(F.col("count") >= least_texts)
    leaves = few_rows(leaves.select("leaf"))
    # equal lines are merged before they are taken apart, so a very frequent one costs no more than others
    merged = materialize(lines.join(leaves, "leaf").groupBy("leaf", "line_key").agg(
        F.first("words").alias("words"), F.count("*").alias("n")))
    sizes = merged.groupBy("leaf").agg(F.sum("n").alias("n_leaf"))
    words = merged.select("leaf", "line_key", "n", F.posexplode(F.split("words", " ")).alias("place", "word"))
    constant = words.where(F.col("word") != VARIABLE).groupBy("leaf", "place", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_texts)
    constant = constant.join(sizes, "leaf").select(
        "leaf", "place", "word", F.ceil(F.log2(F.col("n_leaf") / F.col("n"))).cast("int").alias("halvings"), F.xxhash64("place", "word").alias("fixed"))
    found = words.drop("n").join(constant, ["leaf", "place", "word"], "left")
    by_line = found.groupBy("leaf", "line_key").agg(F.collect_list(F.struct("halvings", "fixed")).alias("found"))
    templates = materialize(by_line.select("leaf", "line_key", F.explode(_templates(F.col("found"), constant_share)).alias("template")))
    of_line = ["doc_id", "text_key", "line", "chars", "share", "leaf"]
    # the places of a very frequent line stay where they are; its few templates are sent to them
    frequent = merged.where(F.col("n") > (merged.agg(F.sum("n")).first()[0] or 0) / HOT_SHARE).select("leaf", "line_key")
    line = ["leaf", "line_key"]
    of_frequent = places.join(F.broadcast(templates.join(F.broadcast(frequent), line, "left_semi")), line)
    of_others = places.join(F.broadcast(frequent), line, "left_anti").join(templates, line)
    of_lines = of_frequent.unionByName(of_others).select(*of_line, "template")
    as_they_are = places.where(F.col("exact") != F.col("line_key")).join(leaves, "leaf", "left_semi").select(
        *of_line, F.col("exact").alias("template"))
    of_lines = materialize(of_lines.unionByName(as_they_are))
    in_texts = of_lines.select("leaf", "template", "text_key").distinct()
    common = in_texts.groupBy("leaf", "template").count().where(F.col("count") >= least_texts).drop("count")
    recurring = materialize(of_lines.join(common, ["leaf", "template"]))
    originals = recurring.select("leaf", "template", "text_key").distinct().join(_copied_texts(recurring), "text_key", "left").select(
        "leaf", "template", F.coalesce("original", "text_key").alias("original")).distinct()
    boilerplate = originals.groupBy("leaf", "template").count().where(F.col("count") >= least_texts).drop("count")
    return recurring.join(boilerplate, ["leaf", "template"]).select("doc_id", "text_key", "line").distinct()


def _without(text: Column, dropped: Column) -> Column:
    """The text without the numbered lines, in time that grows with their number and not with its square."""
    def rest(doc: Column) -> Column:  # holds the lines, so that they are split once
        numbers = F.array_except(F.sequence(F.lit(0), F.size(doc["lines"]) - 1), doc["dropped"])
        return F.array_join(F.transform(numbers, lambda i: doc["lines"][i]), "\n")
    return F.transform(F.array(F.struct(F.split(text, "\n").alias("lines"), dropped.alias("dropped"))), rest)[0]


def drop_recurring_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS, constant_share: float = CONSTANT_SHARE) -> DataFrame:
    """``docs`` without recurring lines, and with ``dropped_lines``, their sorted numbers from 0.

    Copies of a whole text count once, and so do near copies, so a document is not emptied for having them.
    Blank lines stay. Null texts become empty. All rows and other columns stay; a
    column named ``dropped_lines`` is replaced.
    """
    dropped = recurring_lines(docs, least_texts, constant_share).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set("line")).alias("_dropped")).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    text = whole_text(docs["text"])
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(text) == F.col("_text_key")), "left")
    kept: Column = F.when(F.col("_dropped").isNull(), text).otherwise(_without(text, F.col("_dropped")))
    return joined.select(*[kept.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "dropped_lines"],
                         F.coalesce("_dropped", F.array().cast("array<int>")).alias("dropped_lines"))
