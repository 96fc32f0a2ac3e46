"""The stored closure follows changing memberships and equals a fresh one. All names are made up."""

import datetime as dt
import random
from pathlib import Path

from tenantscope.operators.membership import membership_closure, search_groups
from tenantscope.plans import closure_upkeep as upkeep
from tenantscope.sinks.store import TableStore

PERIODS = "member string, group_name string, added_at timestamp, removed_at timestamp"
T0 = dt.datetime(2026, 7, 1)


def rows(df):
    return {(r.principal, r.identity_name): r.depth for r in df.collect()}


def test_closure_equals_a_fresh_one_after_random_changes(spark, work_dir):
    draw = random.Random(4)
    names = [f"g{i}" for i in range(12)] + [f"u{i}" for i in range(25)]
    edge = lambda: (draw.choice(names), draw.choice(names[:12]))  # cycles and self-loops included
    steps = [{edge() for _ in range(45)}]
    for _ in range(2):
        kept = {e for e in steps[-1] if draw.random() > 0.1}
        steps.append(kept | {edge() for _ in range(3)})
    steps += [set(), {("u0", "g0"), ("g0", "g1"), ("g1", "g0")}]
    periods, listing = [], []
    for i, edges in enumerate(steps):
        at = T0 + dt.timedelta(days=i)
        listing += [(i, at - dt.timedelta(hours=1)), (i, at)]
        periods += [(*e, at, at + dt.timedelta(days=1)) for e in edges] + [(None, "g0", at, None), ("u1", "g1", at, at)]
    periods = spark.createDataFrame(periods, PERIODS)
    listing = spark.createDataFrame(listing, "run_id long, listed_at timestamp")

    fresh = [rows(membership_closure(spark.createDataFrame(sorted(s), "member string, group_name string"))) for s in steps]
    store = TableStore(spark, work_dir)
    upkeep.follow_runs(store, listing.where("run_id <= 1"), periods)
    assert rows(store.read(upkeep.CLOSURE_TABLE)) == fresh[1]
    for _ in range(2):  # following finished runs again changes nothing
        changes = upkeep.follow_runs(TableStore(spark, work_dir), listing, periods)
        assert rows(store.read(upkeep.CLOSURE_TABLE)) == fresh[-1]
        expected = set()
        for i, (old, new) in enumerate(zip(fresh, fresh[1:]), 1):
            for pair in old.keys() | new.keys():
                if old.get(pair) != new.get(pair):
                    change = "removed" if pair not in new else "added" if pair not in old else "depth"
                    expected.add((i, *pair, change, new.get(pair)))
        assert sorted(map(tuple, changes.collect()), key=str) == sorted(expected, key=str)


def test_only_affected_principals_are_derived(spark, work_dir, monkeypatch):
    edges = [(f"u{i}", f"g{i % 10}") for i in range(200)] + [(f"g{i}", "all") for i in range(10)]
    periods = spark.createDataFrame([(*e, T0, None if e != ("g3", "all") else T0 + dt.timedelta(days=1)) for e in edges], PERIODS)
    listing = spark.createDataFrame([(i, T0 + dt.timedelta(days=i)) for i in range(2)], "run_id long, listed_at timestamp")
    store = TableStore(spark, work_dir)
    upkeep.follow_runs(store, listing.where("run_id = 0"), periods)
    stored = {str(f) for f in Path(work_dir, upkeep.CLOSURE_TABLE).rglob("*.parquet")}
    searched = []
    monkeypatch.setattr(upkeep, "search_groups", lambda seeds, steps: (searched.append(seeds.count()), search_groups(seeds, steps))[1])
    changes = upkeep.follow_runs(store, listing, periods).collect()
    assert searched == [1] and {r.principal for r in changes} == {"g3"} | {f"u{i}" for i in range(3, 200, 10)}
    assert {(r.identity_name, r.change, r.depth) for r in changes} == {("all", "removed", None)}
    assert len(stored & {str(f) for f in Path(work_dir, upkeep.CLOSURE_TABLE).rglob("*.parquet")}) > len(stored) / 3
