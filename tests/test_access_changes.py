"""Changes of wide groups reach every member without being stored for each. All names are made up."""

import pytest

from tenantscope.operators import access_changes
from tenantscope.operators.membership import membership_closure
from tenantscope.plans.changes import principal_access_changes
from tenantscope.plans.past_access import access_change_causes
from tests.test_past_access import GRANT, at, listed

BEFORE, AFTER = set(range(1, 21)), set(range(11, 41))  # what the group "everyone" is granted in runs 1 and 2
MANUAL = {("u3", 5), ("u4", 35), ("u5", 15)}  # hand-kept grants hold in both runs


@pytest.fixture()
def tables(spark, monkeypatch):
    """The listing, export and hand-kept grants, and the rows stored on the way."""
    export = [(w, run, [((None, "everyone", None, None, 1), ["USER"])] if w in held else [], None)
              for run, held in ((1, BEFORE), (2, AFTER)) for w in range(1, 41)]
    stored, materialize = [], access_changes.materialize
    monkeypatch.setattr(access_changes, "materialize", lambda df: (stored.append(df.count()), materialize(df))[1])
    return (listed(spark, [(w, run, 2 * run) for run in (1, 2) for w in range(1, 41)]),
            spark.createDataFrame(export, f"workspace_id bigint, run_id bigint, assignments {GRANT}, error string"),
            spark.createDataFrame([(str(w), n) for n, w in MANUAL], "workspace_id string, identity_name string")), stored


def changed(names):
    return {(2, n, w, "gained" if w in AFTER else "lost") for n in names for w in BEFORE ^ AFTER if (n, w) not in MANUAL}


def test_all_members_gain_and_lose_the_tenants_of_their_group(spark, tables):
    inputs, stored = tables
    members = [f"u{i}" for i in range(100)]
    closure = membership_closure(spark.createDataFrame([(m, "everyone") for m in members], "member string, group_name string"))
    got = [tuple(r) for r in principal_access_changes(*inputs, closure).collect()]
    assert len(got) == len(set(got)) and set(got) == changed([*members, "everyone"])
    assert sum(stored) < len(got) / 3


def test_causes_of_changes_that_reach_all_members(spark, tables):
    inputs, stored = tables
    members, joined = [f"u{i}" for i in range(100)], [f"v{i}" for i in range(10)]
    periods = [(m, "everyone", at(1), None) for m in members] + [(m, "everyone", at(3), None) for m in joined]
    got = [tuple(r) for r in access_change_causes(*inputs, spark.createDataFrame(
        periods, "member string, group_name string, added_at timestamp, removed_at timestamp")).collect()]
    expected = {(*row, "grants") for row in changed([*members, "everyone"])}
    expected |= {(2, m, w, "gained", "memberships" if w in BEFORE else "both") for m in joined for w in AFTER}
    assert len(got) == len(set(got)) and set(got) == expected
    assert sum(stored) < len(got) / 3
