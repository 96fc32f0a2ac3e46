"""Closure against a brute-force search, and the shape of the restricted-read plan."""

import contextlib
import io
import random
from collections import deque

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenantscope.operators.access import entitled_tenants, restrict, tenant_labels
from tenantscope.operators.grants import combine_grants
from tenantscope.operators.membership import caller_identities, membership_closure

NAMES = [f"n{i}" for i in range(7)]


def brute_force(edges, extra_names=()):
    """Least edge counts by breadth-first search from every named node, in plain Python."""
    nodes = {x for e in edges for x in e} | set(extra_names)
    out = {}
    for p in nodes:
        seen = {p: 0}
        queue = deque([p])
        while queue:
            cur = queue.popleft()
            for m, g in edges:
                if m == cur and g not in seen:
                    seen[g] = seen[cur] + 1
                    queue.append(g)
        out.update({(p, g): d for g, d in seen.items()})
    return out


edge_lists = st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES)), min_size=1, max_size=14)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_closure_matches_brute_force(spark, edges):
    # Repeated edges, self-loops and cycles all come up in random graphs.
    rows = edges + [(None, "n0"), ("n1", None)]
    members = spark.createDataFrame(rows, "member string, group_name string")
    got = {(r.principal, r.identity_name): r.depth for r in membership_closure(members).collect()}
    assert got == brute_force(edges, extra_names=["n0", "n1"])
    caller = edges[0][0]
    mine = {r.identity_name: r.depth for r in caller_identities(members, caller).collect()}
    assert mine == {g: d for (p, g), d in brute_force(edges).items() if p == caller}


@pytest.fixture(scope="module")
def restricted_plan(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("facts") / "facts")
    rng = random.Random(7)
    spark.createDataFrame([(i, rng.choice([1, 2, 3, None]), rng.random()) for i in range(200)],
                          "id int, workspace_id bigint, v double").write.parquet(path)
    facts = spark.read.parquet(path)
    tenants = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "workspace_id bigint, workspace_name string, creation_time bigint")
    synced = spark.createDataFrame([(1, "ann")], "workspace_id bigint, identity_name string")
    manual = spark.createDataFrame([("2", "team")], "workspace_id string, identity_name string")
    members = spark.createDataFrame([("ann", "team")], "member string, group_name string")
    ids = caller_identities(members, "ann")
    rows = restrict(facts.select("workspace_id", "v"),
                    entitled_tenants(combine_grants(synced, manual), ids, tenant_labels(tenants)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rows.explain()
    return rows, out.getvalue()


def test_plan_is_one_broadcast_join_with_pushed_filters(restricted_plan):
    rows, plan = restricted_plan
    first_join = plan[:plan.index("Join") + 4].rsplit(" ", 1)[-1]
    assert first_join.endswith("BroadcastHashJoin")   # the fact rows meet one broadcast join
    assert "IsNotNull(workspace_id)" in plan and "In(workspace_id" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert {r.workspace_id for r in rows.collect()} == {1, 2}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_caller_search_beyond_its_bounds_falls_back_exactly(spark, monkeypatch, edges):
    # Bounds this low send most searches to the distributed closure mid-way.
    from tenantscope.operators import membership
    monkeypatch.setattr(membership, "CALLER_NAMES_MAX", 2)
    monkeypatch.setattr(membership, "CALLER_EDGES_MAX", 1)
    members = spark.createDataFrame(edges + [(None, "n0")], "member string, group_name string")
    caller = edges[-1][0]
    mine = {r.identity_name: r.depth for r in caller_identities(members, caller).collect()}
    assert mine == {g: d for (p, g), d in brute_force(edges).items() if p == caller}


def least_shortest_paths(edges, caller):
    """Every shortest path from ``caller``, enumerated in plain Python; the least per end."""
    best = {caller: [caller]}
    frontier = [[caller]]
    while frontier:
        longer = [p + [g] for p in frontier for m, g in set(edges) if m == p[-1] and g not in best]
        ends = {}
        for p in longer:
            ends[p[-1]] = min(ends.get(p[-1], p), p)
        best.update(ends)
        frontier = [p for p in longer if p[-1] in ends]
    return best


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_membership_paths_are_least_shortest_paths(spark, edges):
    from tenantscope.operators.membership import membership_paths
    members = spark.createDataFrame(edges + [(None, "n0"), ("n1", None)], "member string, group_name string")
    caller = edges[0][0]
    got = {r.identity_name: list(r.path)
           for r in membership_paths(members, caller_identities(members, caller)).collect()}
    assert got == least_shortest_paths(edges, caller)
