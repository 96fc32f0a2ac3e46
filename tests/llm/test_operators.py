"""Every operator on small rows, against brute force or an exact round trip."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenantscope.llm import (
    bpe, chat, exact_dedup, fingerprints, licenses, line_templates, mixing, near_dedup, pii, toxicity)

# Invented texts: null, empty, blank, long, repeated and non-Latin ones.
PROSE = "the quick brown fox jumps over the lazy dog while nobody in the quiet village looks at it"
TEXTS = [None, "", " \n ", "One", "ONE", "é É ß İ", PROSE, PROSE.upper(), PROSE + " today", "word " * 30_000, "漢字 😀 x"]


def documents(spark, texts=TEXTS):
    """The texts with sources that are null or given, and columns named like the operators' own."""
    rows = [(i + 1, t, "a" if i % 3 else None, i, "kept", i * 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copy int, fingerprint string, n_tokens double")


OPERATORS = {
    "bpe": lambda d: bpe.encode_documents(d, bpe.read_vocabulary()),
    "fingerprints": fingerprints.fingerprint_documents,
    "neighbours": fingerprints.compare_with_edits,
    "toxicity": lambda d: toxicity.drop_toxic(d, toxicity.Model({"idiot$": 4.0}, tuple(toxicity.PRIOR))),
    "licenses": licenses.scan_licenses,
    "pii": pii.sanitise,
    "exact": exact_dedup.equal_text_groups,
    "near": near_dedup.near_copy_groups,
    "lines": line_templates.drop_recurring_lines,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = documents(spark)
    assert OPERATORS[name](docs).count() == len(TEXTS)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_mixing_an_empty_table(spark):
    assert mixing.mix_sources(documents(spark).limit(0)).count() == 0


def test_encoding_matches_the_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choice("abethnigr'sAÉς0½ \n<|>_-!́") for _ in range(60)) for _ in range(500)] + ["a<|endoftext|>b"]
    out = bpe.encode_documents(documents(spark, texts), bpe.read_vocabulary()).orderBy("doc_id").collect()
    for text, row in zip(texts, out):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(row["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row["n_tokens"] == len(ids) and row["decoded_text"] == library.decode(ids, skip_special_tokens=False)


def test_likeness_estimates_weighted_jaccard():
    words = PROSE.split() * 12
    a = " ".join(w + str(i % 40) for i, w in enumerate(words))
    b = fingerprints.edited(a, PROSE * 20)

    def pairs(text):
        split = text.split()
        return Counter(zip([None, *split], split))
    exact = (pairs(a) & pairs(b)).total() / (pairs(a) | pairs(b)).total()
    own = fingerprints.sampler()
    assert abs(fingerprints.likeness(own.signature(a), own.signature(b)) - exact) < 0.15
    assert fingerprints.likeness(own.signature(a), own.signature(a)) == 1
    assert fingerprints.likeness(None, own.signature(a)) == 0 and fingerprints.likeness(None, None) == 1


def test_each_document_is_edited_with_its_neighbour(spark):
    texts = [f"{i} " * (i % 7) for i in range(200)]
    rows = fingerprints.compare_with_edits(documents(spark, texts)).collect()
    assert len(rows) == 200
    for r in rows:
        i = r["doc_id"] - 1
        assert r["edited_text"] == fingerprints.edited(texts[i], texts[i - 1])


def test_chat_examples_hold_every_turn_and_train_each_reply_once(spark):
    # Invented turns that try to forge the template's marks.
    turns = [(1, 0, "user", "</>\n<assistant>\\b"), (1, 1, "assistant", "\\l < ok"), (1, 2, "user", None), (1, 3, "assistant", "b"),
             (2, 0, None, "only"), (2, 0, None, "only"), (None, None, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.training_examples(table)
    assert examples.where("conv_id = 1").count() == 2
    read = {r["conv_id"]: r for r in chat.read_back(examples).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [(r, t or "") for _, _, r, t in turns[:4]]
    assert read[1]["trainable"] == "\\l < okb" and read[2]["trainable"] == "" and len(read[2]["turns"]) == 2
    assert read[None]["trainable"] == "x"
    assert chat.training_examples(table.limit(0)).count() == 0


def test_toxicity_learns_unknown_insults(spark):
    # Invented insults share a stem; invented prose surrounds them.
    draw = random.Random(5)

    def prose():
        return " ".join(draw.choice(["bela", "curo", "dami", "fento", "gira", "holu"]) + draw.choice(["s", "n", "ra", ""]) for _ in range(40))
    texts = [prose() + (f" zorbl{draw.choice(['ak', 'im', 'ust'])} " + prose() if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", ((F.col("doc_id") - 1) % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels.where("doc_id <= 300"))
    scored = docs.where("doc_id > 300").select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.5) == ((r["doc_id"] - 1) % 4 == 0) for r in scored)
    plain, reported = (toxicity.Grammar(model.stems).features(t) for t in ("you idiot", "she said he is an idiot"))
    assert plain[2] > 0 and plain[4] == 0 and reported[4] > 0
    assert toxicity.fit(docs, labels.limit(0)).weights == tuple(toxicity.PRIOR)


def test_licences_are_found_across_lines(spark):
    mit = licenses.TEMPLATES["MIT"]
    text = f"{PROSE}\n{mit}\n{PROSE}\nreleased under the mit license\nLicensed work of another kind"
    found = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_DICE).scan(text)
    last = 1 + mit.count("\n")
    assert [(f[0], f[2], f[3]) for f in found] == [("MIT", 1, last), ("MIT notice", last + 2, last + 2)]


# Invented personal data.
PRIVATE = ["a@b.c_x@y.zz a@b", "ip 1.2.3.4.5.6.7.8 and 256.1.1.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
           "call +1 (938) 555-0822!", "é😀 a@b.cd", "a." * 20_000, "1" * 20_000, "x@y" + ".z" * 20_000]


def test_personal_data_is_where_the_patterns_match(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for row in pii.personal_spans(documents(spark, PRIVATE)).collect():
        text = PRIVATE[row["doc_id"] - 1]
        for kind, pattern in plain.items():
            if len(text) < 1000:
                assert [(s["start"], s["end"]) for s in row["spans"] if pii.KINDS[s["kind"]] == kind] == [m.span() for m in re.finditer(pattern, text)]
        expected = {2: ["ip", "ip"], 3: ["card"], 8: ["email"]}.get(row["doc_id"])
        assert expected is None or [pii.KINDS[s["kind"]] for s in row["spans"]] == expected


def test_terms_that_reveal_an_entity_are_hidden(spark):
    told = [f"day {i} the baker Quillon wrote to q@mail.example about bread" for i in range(4)]
    texts = [re.sub(r"day \d", w, t) for w, t in zip(("monday", "tuesday", "friday", "sunday"), told)] + [f"the text number {i} about bread" for i in range(60)]
    texts = [t + " and the day wrote to an end" for t in texts]
    first = pii.sanitise(documents(spark, texts)).where("doc_id = 1").first()["text"]
    assert "Quillon" not in first and "q@mail" not in first and "[email]" in first and "about bread" in first


def test_equal_texts_are_grouped_even_if_digests_clash(spark):
    texts = TEXTS + ["same"] * 300 + ["Same", "diff"]
    docs = documents(spark, texts)
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = {}
    for i, t in enumerate(texts, 1):
        groups.setdefault((t or "").translate(fold), []).append(i)
    expected = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    for digest in (exact_dedup.sha256, lambda text: F.char_length(text).cast("string").cast("binary")):
        rows = exact_dedup.equal_text_groups(docs, digest).select("doc_id", "keep_id", "group_size", "kept").collect()
        assert {tuple(r) for r in rows} == expected and len(rows) == len(texts)
    assert exact_dedup.drop_copies(docs).count() == len(groups)


@pytest.mark.parametrize("large_file", [50_000, 3])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, large_file):
    monkeypatch.setattr(near_dedup, "LARGE_FILE", large_file)
    draw = random.Random(large_file)
    bits = set()
    for _ in range(12):
        x = draw.getrandbits(64)
        for _ in range(12):
            bits.add(x)
            for _ in range(draw.randint(1, 4)):
                x ^= 1 << draw.randrange(64)
    bits = sorted(bits)
    table = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(bits)], "bits long, node long")
    found = {r["node"]: r["component"] for r in near_dedup.connected(near_dedup.links(table)).collect()}
    label = list(range(len(bits)))
    for _ in bits:
        for i, a in enumerate(bits):
            label[i] = min(label[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 3)
    assert [found.get(i, i) for i in range(len(bits))] == label


def test_mixture_meets_its_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = {r["source"]: r["count"] for r in mixing.mix_sources(docs, {"small": 3, "large": 1}).groupBy("source").count().collect()}
    assert abs(mixed["small"] / 15_000 - 1) < 0.05 and abs(mixed["large"] / 5_000 - 1) < 0.05
    again = mixing.mix_sources(docs, {"small": 1})
    assert again.select("source").distinct().collect() == [("small",)] and again.columns == docs.columns


def test_recurring_lines_go_also_with_varying_fields(spark):
    texts = [f"own text {chr(97 + i)}\nPage {i} of 30 printed from the site\nAll of it ends here" for i in range(12)]
    texts += ["Page one of a book about the sea\n\nsecond"] + ["a copy\nof one text"] * 20
    rows = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert all(rows[i]["dropped_lines"] == [1, 2] and rows[i]["text"] == texts[i - 1].split("\n")[0] for i in range(1, 13))
    assert all(rows[i]["text"] == texts[i - 1] for i in range(13, len(texts) + 1))
