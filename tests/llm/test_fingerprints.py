"""Fingerprints estimate how much two texts share. All texts here are made up for the tests."""

import pytest

from tenantscope.llm.fingerprints import as_text, compare_with_edits, likeness, sampler


def test_long_texts_without_a_common_word_are_unlike():
    a, b = (" ".join(f"{x}{i}" for i in range(100_000)) for x in "ab")
    assert likeness(sampler().signature(a), sampler().signature(b)) < 0.03


@pytest.mark.parametrize("shared", [0.2, 0.5, 0.8])
@pytest.mark.parametrize("repeats", [1, 3])
def test_likeness_is_near_the_true_similarity(shared, repeats):
    n, found = 2_000, []
    for k in range(10):
        common = [f"c{k}-{i}" for i in range(int(n * shared))]
        a, b = (common + [f"{x}{k}-{i}" for i in range(n - len(common))] for x in "ab")
        found.append(likeness(*(sampler().signature(" ".join(t * repeats)) for t in (a, b))))
    assert abs(sum(found) / len(found) - shared / (2 - shared)) < 0.05


def test_signatures_of_two_texts_equal_those_of_each():
    words = [f"w{i}" for i in range(900)]
    texts = ["", "one", " ".join(words), " ".join(words[:600] * 2 + words), " ".join(words[300:] + ["new"] * 5), "w0 " * 2_000]
    own = sampler()
    for a in texts:
        for b in texts:
            assert [as_text(s) for s in own.signatures(a, b)] == [as_text(own.signature(a)), as_text(own.signature(b))]


def test_every_document_is_compared_with_its_edited_text_and_neighbour(spark):
    texts = [None, "", "a b c d e f", "a b c d e f", "x y z " * 40, "é" * 31, "w " * 500] * 3
    docs = spark.createDataFrame([(i * 7 % 101, t) for i, t in enumerate(texts)], "doc_id long, text string")
    own, rows = sampler(), sorted(((i * 7 % 101, t or "") for i, t in enumerate(texts)), reverse=True)
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert len(found) == len(texts)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        n = len(text) // 3
        changed = text[:len(text) - n] + following[:n]
        a, b, c = map(own.signature, (text, changed, following))
        assert tuple(found[doc_id]) == (doc_id, len(text), changed, as_text(a), as_text(b), likeness(a, b), likeness(a, c))
