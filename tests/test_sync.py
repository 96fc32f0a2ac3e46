"""Triage of assignment responses, expansion, and the replayed sync jobs."""

import pytest
from pyspark.sql import functions as F

from tenantscope.plans import sync
from tenantscope.sinks.store import TableStore
from tenantscope.sources.assignments import TOLERATED_ERROR, expand_assignments, triage_responses
from tenantscope.sources.schemas import ASSIGNMENT_EXPORT, LISTING


def listing(spark, rows):
    """rows: (workspace_id, run_id, name, status); other listing fields null."""
    full = []
    for ws, run, name, status in rows:
        d = dict.fromkeys(LISTING.fieldNames())
        d.update(workspace_id=ws, run_id=run, workspace_name=name, workspace_status=status,
                 account_id="acct", cloud="aws", creation_time=ws * 10)
        full.append(tuple(d[f] for f in LISTING.fieldNames()))
    return spark.createDataFrame(full, LISTING)


def user(name, perms=("USER",)):
    return ((name, None, None, name.title()), list(perms))


def export(spark, rows):
    """rows: (run_id, workspace_id, error, assignments)."""
    return spark.createDataFrame([(r, w, None, e, a) for r, w, e, a in rows], ASSIGNMENT_EXPORT)


@pytest.mark.parametrize("first", [True, False])
def test_triage_and_expand(spark, first):
    order = [1, 2, 3, 4, 5] if first else [5, 4, 3, 2, 1]
    lst = listing(spark, [(w, 7, f"t{w}", "RUNNING") for w in order])
    exp = export(spark, [
        (7, 1, None, [user("ann"), user("bo")]),
        (7, 2, None, []),
        (7, 3, TOLERATED_ERROR, None),
        (7, 4, "HTTP 500", None),
        (7, 9, None, [user("gone")]),     # a tenant not listed in the run
    ])
    status = {r.workspace_id: (r.status, r.n_assignments) for r in triage_responses(lst, exp).collect()}
    assert status == {1: ("ok", 2), 2: ("empty", 0), 3: ("skipped", 0), 4: ("failed", 0), 5: ("missing", 0)}
    rows = expand_assignments(lst, exp).collect()
    assert sorted((r.workspace_id, r.position, r.principal.user_name) for r in rows) == [
        (1, 1, "ann"), (1, 2, "bo")]


def test_sync_grants_aborts_before_writing(spark, work_dir):
    store = TableStore(spark, work_dir)
    lst = listing(spark, [(1, 1, "a", "RUNNING"), (1, 2, "a", "RUNNING"), (2, 2, "b", "RUNNING")])
    ok = export(spark, [(1, 1, None, [user("ann")]), (2, 1, None, [user("bo")])])
    first = sync.apply_grant_run(store, lst.where("run_id = 1"), ok.where("run_id = 1"), 1)
    assert first.committed
    before = sorted(r.identity_name for r in store.read(sync.SYNCED).collect())
    bad = export(spark, [(2, 1, None, [user("cy")])])   # tenant 2 has no response in run 2
    with pytest.raises(sync.SyncAbortedError):
        sync.sync_grants(store, lst, ok.unionByName(bad))
    assert sorted(r.identity_name for r in store.read(sync.SYNCED).collect()) == before == ["ann"]


def test_revoked_grants_disappear(spark, work_dir):
    store = TableStore(spark, work_dir)
    lst = listing(spark, [(1, 1, "a", "RUNNING"), (1, 2, "a", "RUNNING")])
    exp = export(spark, [(1, 1, None, [user("ann"), user("bo")]), (2, 1, None, [user("ann")])])
    out = sync.sync_grants(store, lst, exp)
    assert [r.identity_name for r in out.collect()] == ["ann"]


def test_sync_tenants_resumes_and_matches_one_pass(spark, work_dir):
    lst = listing(spark, [(1, 1, "a", "RUNNING"), (2, 1, "b", "RUNNING"), (2, 1, "b", "RUNNING"),
                          (1, 2, "a2", "FAILED"), (3, 3, "c", "RUNNING")])
    store = TableStore(spark, work_dir)
    store.ensure(sync.TENANTS, LISTING, in_parts=True)
    sync.apply_tenant_run(store, lst, 1)
    resumed = sync.sync_tenants(TableStore(spark, work_dir), lst)   # a new process resumes at run 2
    expected = sorted(tuple(r) for r in sync.current_tenants(lst).collect())
    assert sorted(tuple(r) for r in resumed.collect()) == expected
    files = sorted(resumed.inputFiles())
    assert sorted(sync.sync_tenants(TableStore(spark, work_dir), lst).inputFiles()) == files  # nothing left to apply


def test_conflicting_rows_in_one_run_fail_before_writing(spark, work_dir):
    lst = listing(spark, [(1, 1, "a", "RUNNING"), (1, 1, "a", "FAILED")])
    store = TableStore(spark, work_dir)
    with pytest.raises(Exception, match="duplicate"):
        sync.sync_tenants(store, lst)
    assert store.read(sync.TENANTS).count() == 0


def test_history_commits_tenants_even_when_grants_abort(spark, work_dir):
    lst = listing(spark, [(1, 1, "a", "RUNNING"), (1, 2, "a", "RUNNING"), (2, 2, "b", "RUNNING")])
    exp = export(spark, [(1, 1, None, [user("ann")]), (2, 1, "HTTP 500", None), (2, 2, None, [])])
    hist = {r.run_id: r for r in sync.sync_history(TableStore(spark, work_dir), lst, exp).collect()}
    assert hist[1].grants_committed and hist[1].grant_rows == 1 and hist[1].tenant_rows == 1
    assert not hist[2].grants_committed and hist[2].n_failed == 1 and hist[2].tenant_rows == 2
    assert hist[2].grant_rows == 1
    again = sync.sync_history(TableStore(spark, work_dir), lst, exp)
    assert again.count() == 2
