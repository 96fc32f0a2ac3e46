"""Terms that reveal personal data. All names, addresses and texts here are made up for the tests."""

from tenantscope.llm import pii

FILLER = [f"notes about topic{chr(97 + i % 26)} and nothing else" for i in range(200)]


def marked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    term = pii.KINDS.index("term")
    return {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == term} for r in pii.personal_spans(docs).collect()}


def test_disclosing_terms_are_marked_in_every_text(spark):
    far = " and so on" * 20
    texts = ["Kowalski jan@x.com", f"jan@x.com wrote{far} to Kowalski", f"Kowalski{far} jan@x.com", "yesterday KOWALSKI called", "Kowalskis"]
    found = marked(spark, texts + [f"{t} {i}" for i, t in enumerate(FILLER)])
    assert [found[i] for i in range(5)] == [{"Kowalski"}, {"Kowalski"}, {"Kowalski"}, {"KOWALSKI"}, set()]


def test_copies_do_not_hide_a_disclosing_term(spark):
    texts = ["Kowalski jan@x.com", "from jan@x.com, Kowalski", "ask Kowalski or jan@x.com"] + ["ask Kowalski or jan@x.com"] * 300
    found = marked(spark, texts + [f"{t} {i}" for i, t in enumerate(FILLER)])
    assert all("Kowalski" in found[i] for i in range(len(texts)))


def test_words_inside_an_address_are_not_marked_again(spark):
    texts = [f"Kowalski kowalski.jan@x.com {i}" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts + FILLER)), "doc_id long, text string")
    spans = pii.personal_spans(docs).where("doc_id = 0").first().spans
    assert [(pii.KINDS[s.kind], s.start, s.end) for s in spans] == [("email", 9, 27), ("term", 0, 8)]
