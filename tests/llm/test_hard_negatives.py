"""Hard negatives against comparing every anchor with every vector. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantscope.llm import hard_negatives
from tenantscope.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, part string"


def by_brute_force(rows, every):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in usable if i % every == 0):
        label, v = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("width, spread", [(5, 1.0), (40, 1.0), (12, 3e5)])
def test_result_equals_brute_force(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    draw = np.random.default_rng(width)
    centres = draw.normal(size=(4, width))
    rows = []
    for i in range(600):
        label = int(draw.integers(4))
        vector = np.float32(spread * (centres[label] * 0.3 + draw.normal(size=width)))
        rows.append((i, np.round(vector, 1).tolist() if i % 3 else vector.tolist(), label, "own"))
    rows[7:12] = [(7, None, 1, ""), (8, rows[8][1], None, ""), (9, [float("nan")] * width, 1, ""), (10, [None] * width, 1, ""), (11, [float("inf")] * width, 1, "")]
    rows += [(600 + i, rows[20][1], 2, "copy") for i in range(20)] + [(None, rows[20][1], 2, "")]
    out = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = by_brute_force(rows, 10)
    assert len(out) == len(expected) > 500 and set(map(tuple, out)) == expected


def test_odd_tables(spark):
    rows = [(0, [1.0, 0.5], 1, ""), (0, [1.0, 0.5], 1, ""), (1, [1.0], 1, ""), (2, [0.75], 2, ""), (3, [], 2, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert list(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 2, 65536, 49152)]
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0
