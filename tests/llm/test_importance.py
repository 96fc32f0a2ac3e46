"""Importance resampling against brute force over substrings. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tenantscope.llm import importance

WORDS = ["Alpha", "beta", "é", "ÄB", "x1", "漢字", "a", "of", "the", "the", "zeta" * 40]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def made_up(n, draw):
    return [None, "", " ,;", "One", "b " * 30_000] + [
        "".join(draw.choice(WORDS) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(draw.randint(1, 60))) for _ in range(n)]


def expected(texts, ids, target, percent):
    def bucket(f):
        return crc32(f.encode()) % importance.BUCKETS
    features = [runs(t) for t in texts]
    s = Counter(bucket(f) for _, fs in features for f in fs)
    t = Counter(bucket(f) for x in target for f in runs(x)[1])
    S, T, n = sum(s.values()), sum(t.values()), importance.BUCKETS
    rows = []
    for i, (n_words, fs) in zip(ids, features):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + n) / ((s[b] + 1) * (T + n)))) for b in map(bucket, fs))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20))
    eligible = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(eligible[:percent * len(eligible) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_crc_of_a_run_follows_from_two_prefixes():
    words = [b"a", b"bcd", b"x" * 5_000, b"\xc3\xa9", b"12"]
    for n, crcs in enumerate(importance.run_crcs(words, 6), 1):
        assert crcs.tolist() == [crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]


def test_ranks_match_brute_force(spark, monkeypatch):
    draw = random.Random(1)
    texts, target = made_up(700, draw), made_up(40, draw)[3:]
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, rank long").repartition(7)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    out = importance.importance_ranks(docs, goal, 20)
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == expected(texts, ids, target, 20)
    drawn = importance.resample(docs, goal, 20)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in out.where("rank is not null").collect()}


def test_blocks_do_not_change_the_features(monkeypatch):
    import pyarrow as pa
    texts = pa.array(made_up(50, random.Random(2)))
    def totals():
        return np.sum([np.bincount(b, minlength=importance.BUCKETS) for _, _, b in importance.features(texts)], 0)
    whole = totals()
    monkeypatch.setattr(importance, "BLOCK", 100)
    assert (totals() == whole).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "w " * 25), (1, "w " * 25), (1, "w " * 25), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    out = importance.importance_ranks(docs, none, 100).collect()
    assert sorted(r.rank for r in out if r.rank) == [1, 2, 3] and [r.n_features for r in out if r.doc_id == 2] == [0]
    assert importance.resample(docs, none, 100).count() == 3
    assert importance.importance_ranks(docs.limit(0), none).count() == 0 and importance.resample(docs.limit(0), none).count() == 0
