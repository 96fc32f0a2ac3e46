"""Decisive memberships equal those found by removing every membership in turn. All names are made up."""

import random

import pytest

from tenantscope.operators import decisive, shared_access
from tenantscope.operators.decisive import removal_impact


def access(edges, grants):
    """All (name, tenant) pairs, by search."""
    out = set()
    for name in {n for e in edges for n in e} | {i for _, i in grants}:
        seen, front = {name}, [name]
        while front:
            here = front.pop()
            new = {g for m, g in edges if m == here} - seen
            seen |= new
            front += new
        out |= {(name, t) for t, i in grants if i in seen}
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_impact_equals_removing_each_membership(spark, seed):
    draw = random.Random(seed)
    groups = [f"g{i}" for i in range(9)]
    edges = {(draw.choice(groups), draw.choice(groups)) for _ in range(14)} | {(f"u{i}", draw.choice(groups)) for i in range(12) for _ in range(1 + i % 3)}
    grants = {(draw.randrange(6), draw.choice(groups[4:])) for _ in range(6)} | {(1, "u3"), (2, "u4"), (3, "nobody")}
    rows = sorted(edges) + sorted(edges)[:5] + [("u1", None), (None, "g1")]
    members = spark.createDataFrame(rows, "member string, group_name string")
    table = spark.createDataFrame([(str(t), i) for t, i in grants] + [("x", "g0"), (None, "g1"), ("5", None)], "workspace_id string, identity_name string")
    whole, expected = access(edges, grants), set()
    for edge in edges:
        lost = whole - access(edges - {edge}, grants)
        expected.add((*edge, len({n for n, _ in lost}), len({t for _, t in lost}), len(lost)))
    got = [tuple(r) for r in removal_impact(members, table).collect()]
    assert len(got) == len(edges) and set(got) == expected


@pytest.mark.parametrize("widest", [1, 3])
def test_identities_with_and_without_a_bit_are_counted_together(spark, monkeypatch, widest):
    monkeypatch.setattr(shared_access, "WIDEST", widest)
    test_impact_equals_removing_each_membership(spark, 4)


def test_tenants_of_a_wide_group_are_not_listed_for_every_member(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(decisive, "materialize", lambda df, real=decisive.materialize: kept.append(real(df)) or kept[-1])
    members = spark.createDataFrame([(f"u{i}", "everyone") for i in range(100)], "member string, group_name string")
    grants = [(str(t), name) for t in range(100) for name in ("everyone", f"owner{t}")]
    got = removal_impact(members, spark.createDataFrame(grants, "workspace_id string, identity_name string")).collect()
    assert {tuple(r)[2:] for r in got} == {(1, 100, 100)} and len(got) == 100
    assert max(df.count() for df in kept) < 2000  # of 10,000 pairs
