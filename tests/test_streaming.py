"""Streaming jobs survive restarts without loss or repetition."""

import datetime as dt
import os
from decimal import Decimal as D

from tenantscope import jobs
from tenantscope.plans.sync import current_tenants
from tenantscope.sinks.store import TableStore
from tenantscope.sources.schemas import LISTING
from tenantscope.streaming import jobs as streams
from tests.test_sync import export, user

T0 = dt.datetime(2026, 7, 1, 10, 0, 0)
AUDIT = "event_id string, event_time timestamp, ingested_at timestamp, workspace_id bigint, status_code int"


def audit_rows():
    # Event e3 is delivered twice (identical rows) and e5 arrives two days late.
    rows = [
        ("e1", T0, T0 + dt.timedelta(seconds=5), 1, 200),
        ("e2", T0 + dt.timedelta(minutes=70), T0 + dt.timedelta(minutes=71), 1, 500),
        ("e3", T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=11), 2, 404),
        ("e3", T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=11), 2, 404),
        ("e4", T0 + dt.timedelta(minutes=20), T0 + dt.timedelta(minutes=21), None, 200),
        ("e5", T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(days=2), 1, 200),
    ]
    return rows


def land(spark, landing, rows, schema):
    """Append one file of rows to the landing folder, as an upstream writer would."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_restricted_copy_restart(spark, work_dir):
    landing = f"{work_dir}/landing"
    rows = audit_rows()
    entitled = spark.createDataFrame([(1, "alpha"), (2, None)], "workspace_id bigint, workspace_name string")
    land(spark, landing, rows[:3], AUDIT)
    q = streams.stream_restricted_copy(spark, landing, spark.createDataFrame([], AUDIT).schema, entitled,
                                       f"{work_dir}/sink", f"{work_dir}/ck")
    streams.run_to_end(q)
    land(spark, landing, rows[3:], AUDIT)
    q = streams.stream_restricted_copy(spark, landing, spark.createDataFrame([], AUDIT).schema, entitled,
                                       f"{work_dir}/sink", f"{work_dir}/ck")
    streams.run_to_end(q)
    out = sorted(r.event_id for r in spark.read.parquet(f"{work_dir}/sink").collect())
    assert out == ["e1", "e2", "e3", "e3", "e5"]   # each delivery once, late rows kept, null tenant hidden


def test_current_copy_follows_grants_between_batches_and_restarts(spark, work_dir):
    root, landing = f"{work_dir}/tables", f"{work_dir}/tables/audit_log.parquet"
    day = dt.timedelta(days=1)
    lst = listing_rows([(1, 1, "a"), (2, 1, "b"), (1, 3, "a3")])  # listed at T0 plus as many days as the run's number
    tables = {
        "workspaces": spark.createDataFrame(lst, LISTING),
        "assignment_export": export(spark, [(1, 1, None, [user("staff")]), (1, 2, None, []), (3, 1, None, [])]),
        "membership_periods": spark.createDataFrame([("ann", "staff", T0, T0 + 2 * day)],
                                                    "member string, group_name string, added_at timestamp, removed_at timestamp"),
        "group_members": spark.createDataFrame([], "member string, group_name string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")

    def grant(*pairs):
        spark.createDataFrame(pairs, "workspace_id string, identity_name string").write.mode("overwrite").parquet(f"{root}/manual_grants.parquet")

    def events(*rows):
        land(spark, landing, [(e, T0, T0 + days * day, ws, 200) for e, days, ws in rows], AUDIT)
        got = jobs.stream_audit_current_grants(spark, root, "ann", f"{work_dir}/work").collect()
        return sorted((r.event_id, r.workspace_name) for r in got)

    grant(("2", "ann"))
    # Tenant 1 is readable through staff from run 1 until ann leaves; tenant 2 has no name before it is listed.
    first = [("b0", None), ("b1", "b"), ("s1", "a"), ("s1", "a")]
    assert events(("s0", 0.5, 1), ("s1", 1, 1), ("s1", 1, 1), ("s2", 2, 1), ("b0", 0.5, 2), ("b1", 1, 2), ("n", 1, None)) == first
    grant(("1", "ann"))  # the grant on tenant 2 is revoked while the stream is stopped
    assert events(("late", 2.5, 1), ("new", 3, 1), ("b2", 3, 2)) == first[:2] + [("late", "a"), ("new", "a3")] + first[2:]
    assert events(("b3", 3, 2)) == first[:2] + [("late", "a"), ("new", "a3")] + first[2:]


def test_audit_counts_dedupe_across_restarts(spark, work_dir):
    landing = f"{work_dir}/landing"
    rows = audit_rows()
    store = TableStore(spark, f"{work_dir}/store")
    schema = spark.createDataFrame([], AUDIT).schema
    land(spark, landing, rows[:3], AUDIT)
    streams.run_to_end(streams.stream_audit_counts(spark, landing, schema, store, "counts", f"{work_dir}/ck"))
    land(spark, landing, rows[3:], AUDIT)   # holds the redelivered copy of e3
    streams.run_to_end(streams.stream_audit_counts(spark, landing, schema, store, "counts", f"{work_dir}/ck"))
    got = sorted((r.workspace_id or 0, r.window_start.hour, r.n_events, r.n_failed)
                 for r in TableStore(spark, f"{work_dir}/store").read("counts").collect())
    assert got == [(0, 10, 1, 0), (1, 10, 2, 0), (1, 11, 1, 1), (2, 10, 1, 1)]


def listing_rows(rows):
    out = []
    for ws, run, name in rows:
        d = dict.fromkeys(LISTING.fieldNames())
        d.update(workspace_id=ws, run_id=run, workspace_name=name, account_id="a", cloud="aws",
                 workspace_status="RUNNING", listed_at=T0 + dt.timedelta(days=run))
        out.append(tuple(d[f] for f in LISTING.fieldNames()))
    return out


def test_tenant_upserts_never_regress(spark, work_dir):
    landing = f"{work_dir}/landing"
    runs = [[(1, 1, "a"), (2, 1, "b"), (2, 1, "b")], [(1, 2, "a2"), (3, 2, "c")], [(3, 3, "c3")]]
    store = TableStore(spark, f"{work_dir}/store")
    # The second and third runs land together, the first one afterwards: order of arrival
    # must not matter because a row never replaces one from a later run.
    land(spark, landing, listing_rows(runs[1] + runs[2]), LISTING)
    streams.run_to_end(streams.stream_tenant_upserts(spark, landing, store, "tenants", f"{work_dir}/ck"))
    land(spark, landing, listing_rows(runs[0]), LISTING)
    streams.run_to_end(streams.stream_tenant_upserts(spark, landing, store, "tenants", f"{work_dir}/ck"))
    got = sorted(tuple(r) for r in TableStore(spark, f"{work_dir}/store").read("tenants").collect())
    every = spark.createDataFrame(listing_rows(runs[0] + runs[1] + runs[2]), LISTING)
    assert got == sorted(tuple(r) for r in current_tenants(every).collect())
    assert [(r[0], r[1], r[4]) for r in got] == [(1, 2, "a2"), (2, 1, "b"), (3, 3, "c3")]
    # A lost checkpoint replays everything into the kept store, together with new rows.
    land(spark, landing, listing_rows([(4, 1, "d")]), LISTING)
    streams.run_to_end(streams.stream_tenant_upserts(spark, landing, store, "tenants", f"{work_dir}/ck2"))
    again = sorted(tuple(r) for r in store.read("tenants").collect())
    assert again[:3] == got and [r[0] for r in again] == [1, 2, 3, 4]


def test_usage_rollup_restart(spark, work_dir):
    landing = f"{work_dir}/landing"
    usage = "record_id string, workspace_id bigint, usage_start_time timestamp, usage_quantity decimal(24,6)"
    entitled = spark.createDataFrame([(1, "alpha"), (2, None)], "workspace_id bigint, workspace_name string")
    store = TableStore(spark, f"{work_dir}/store")
    schema = spark.createDataFrame([], usage).schema
    land(spark, landing, [("r1", 1, T0, D(1)), ("r2", 2, T0, D(2))], usage)
    streams.run_to_end(streams.stream_usage_rollup(spark, landing, schema, entitled, store, "roll", f"{work_dir}/ck"))
    land(spark, landing, [("r3", 1, T0 - dt.timedelta(hours=5), D(4)), ("r4", 1, T0, D(-1)),
                          ("r5", 9, T0, D(8))],
         usage)
    streams.run_to_end(streams.stream_usage_rollup(spark, landing, schema, entitled, store, "roll", f"{work_dir}/ck"))
    got = sorted((r.workspace_name or "", r.window_start.hour, r.n_records, float(r.total_quantity))
                 for r in TableStore(spark, f"{work_dir}/store").read("roll").collect())
    assert got == [("", 10, 1, 2.0), ("alpha", 5, 1, 4.0), ("alpha", 10, 2, 0.0)]

    # The last batch's checkpoint commit is lost, as in a crash right after the store's commit.
    last = max(int(n) for n in os.listdir(f"{work_dir}/ck/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.replace(f"{work_dir}/ck/commits/{name}", f"{work_dir}/{name}.lost")
    streams.run_to_end(streams.stream_usage_rollup(spark, landing, schema, entitled, store, "roll", f"{work_dir}/ck"))
    assert sorted((r.workspace_name or "", r.window_start.hour, r.n_records, float(r.total_quantity))
                  for r in store.read("roll").collect()) == got
