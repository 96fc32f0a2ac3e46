"""Past access, cluster owners and lineage on small hand-built tables."""

import datetime as dt
import random
from decimal import Decimal

from tenantscope.plans.lineage import lineage_impact
from tenantscope.plans.past_access import access_change_causes, events_without_access, membership_over_time
from tenantscope.plans.reports import cost_by_cluster_owner
from tenantscope.sources.schemas import LISTING


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_membership_over_time_matches_a_search_per_moment(spark):
    rng = random.Random(5)
    names = ["a", "b", "c", "d", "e", None]
    rows = [(rng.choice(names), rng.choice(names), at(rng.randint(1, 9)), rng.choice([None, at(rng.randint(1, 9))])) for _ in range(22)]
    periods = spark.createDataFrame(rows + rows[:3], "member string, group_name string, added_at timestamp, removed_at timestamp")
    got = membership_over_time(periods).collect()
    for day in range(1, 11):
        moment = int(at(day).timestamp() * 1_000_000)
        held = {(m, g) for m, g, since, until in rows if m and g and since <= at(day) and (until is None or at(day) < until)}
        while longer := {(m, h) for m, g in held for k, h in held if g == k} - held:
            held |= longer
        found = [(r.member, r.group_name) for r in got if r.since <= moment < r.until]
        assert sorted(found) == sorted(held), day


GRANT = "array<struct<principal:struct<user_name:string,group_name:string,service_principal_name:string,display_name:string,principal_id:bigint>,permissions:array<string>>>"


def listed(spark, rows):
    """A listing of (workspace_id, run_id, day)."""
    listing = spark.createDataFrame([(w, run, at(day)) for w, run, day in rows], "workspace_id bigint, run_id bigint, listed_at timestamp")
    for f in LISTING.fields:
        if f.name not in listing.columns:
            listing = listing.selectExpr("*", f"cast(null as {f.dataType.simpleString()}) as {f.name}")
    return listing


def test_access_change_causes_match_a_search_per_run(spark):
    rng = random.Random(257)
    names, tenants, days = list("abcdefgh"), range(1, 6), {1: 2, 2: 4, 3: 6, 4: 8}
    periods = [(rng.choice([*names, None]), rng.choice(names), at(rng.randint(1, 8)), rng.choice([None, at(rng.randint(2, 9))])) for _ in range(16)]
    granted = {run: {w: set(rng.sample(names, rng.randint(0, 1))) for w in tenants} for run in days}
    manual = [("1", "a"), ("1", "a"), ("02", "b"), ("9", "c"), (None, "d"), ("3", None)]
    export = [(w, run, [((n, None, None, None, 1), ["USER"]) for n in held], None)
              for run, by_tenant in granted.items() for w, held in by_tenant.items() if run != 3] + [(1, 3, None, "timeout")]
    got = access_change_causes(
        listed(spark, [(w, run, day) for run, day in days.items() for w in tenants]),
        spark.createDataFrame(export, f"workspace_id bigint, run_id bigint, assignments {GRANT}, error string"),
        spark.createDataFrame(manual, "workspace_id string, identity_name string"),
        spark.createDataFrame(periods + periods[:4], "member string, group_name string, added_at timestamp, removed_at timestamp"))

    def access(grants_of, members_of):
        moment = at(days[members_of])
        held = {(n, n) for n in names} | {(m, g) for m, g, since, until in periods if m and since <= moment and (until is None or moment < until)}
        while longer := {(m, h) for m, g in held for k, h in held if g == k} - held:
            held |= longer
        pairs = {(n, w) for w, ns in granted[grants_of].items() for n in ns} | {("a", 1), ("c", 9)}
        return {(m, w) for m, g in held for n, w in pairs if g == n}

    expected = set()
    for p, r in [(1, 2), (2, 4)]:  # run 3 failed
        before, after = access(p, p), access(r, r)
        for pair in before ^ after:
            by_grants, by_members = [(pair in a) == (pair in after) for a in (access(r, p), access(p, r))]
            cause = {(True, True): "either", (True, False): "grants", (False, True): "memberships", (False, False): "both"}[by_grants, by_members]
            expected.add((r, *pair, "gained" if pair in after else "lost", cause))
    assert len({row[3:] for row in expected}) == 8  # every cause, gained and lost
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_events_without_access(spark):
    person = "struct<email:string,subject_name:string>"
    listing = listed(spark, [(1, 1, 2), (1, 2, 4), (1, 3, 6)])
    # Run 1 grants the tenant to ann, run 2 to the group staff; run 3 failed and changes nothing.
    export = spark.createDataFrame(
        [(1, 1, [(("ann", None, None, None, 1), ["USER"])], None), (1, 2, [((None, "staff", None, None, 2), ["USER"])], None), (1, 3, None, "timeout")],
        f"workspace_id bigint, run_id bigint, assignments {GRANT}, error string")
    manual = spark.createDataFrame([("7", "bo"), ("07", "ann")], "workspace_id string, identity_name string")
    members = spark.createDataFrame(
        [("bo", "team", at(1), at(5)), ("team", "staff", at(1), None)],
        "member string, group_name string, added_at timestamp, removed_at timestamp")
    events = [("early", 1, 1, "ann"), ("ann-run-1", 3, 1, "ann"), ("bo-run-1", 3, 1, "bo"), ("bo-run-2", 4, 1, "bo"),
              ("ann-run-2", 4, 1, "ann"), ("bo-left", 5, 1, "bo"), ("bo-left", 5, 1, "bo"), ("bo-manual", 7, 7, "bo"),
              ("ann-malformed", 7, 7, "ann"), ("no-tenant", 7, 0, "ann"), ("null-tenant", 7, None, "ann"), ("no-actor", 7, 1, None)]
    audit = spark.createDataFrame(
        [(e, at(day), tenant, "s", "a", 200, (who, None)) for e, day, tenant, who in events],
        f"event_id string, event_time timestamp, workspace_id bigint, service_name string, action_name string, status_code int, actor {person}")
    got = events_without_access(audit, listing, export, manual, members).collect()
    assert sorted((r.event_id, r.run_id) for r in got) == [
        ("ann-malformed", 2), ("ann-run-2", 2), ("bo-left", 2), ("bo-run-1", 1)]


def test_cost_by_cluster_owner(spark):
    rows = spark.createDataFrame(
        [(1, "s", at(d, h), at(d).date(), Decimal(q), (c,)) for d, h, q, c in
         [(1, 0, 5, "x"), (3, 0, 2, "x"), (3, 1, -1, "x"), (9, 0, 4, "x"), (3, 0, 8, "y"), (3, 0, 100, None)]],
        "workspace_id bigint, sku_name string, usage_start_time timestamp, usage_date date, usage_quantity decimal(24,6), usage_metadata struct<cluster_id:string>")
    clusters = spark.createDataFrame(
        [("x", 1, "ann", at(3)), ("x", 1, "ann", at(3)), ("x", 1, None, at(8)), ("y", 2, "bo", at(1))],
        "cluster_id string, workspace_id bigint, owner string, change_time timestamp")
    prices = spark.createDataFrame(
        [("s", at(2), None, "USD", Decimal("0.5"))],
        "sku_name string, price_start_time timestamp, price_end_time timestamp, currency_code string, unit_price decimal(18,6)")
    got = {(r.owner, r.currency_code): (r.n_clusters, r.n_records, int(r.total_quantity), r.total_cost)
           for r in cost_by_cluster_owner(rows, clusters, prices).collect()}
    assert got == {("ann", "USD"): (1, 2, 1, 0.5), (None, "USD"): (2, 2, 12, 6.0), (None, None): (1, 1, 5, None)}


def test_lineage_impact(spark):
    rows = [("raw", "a", 1, at(1)), ("raw", "a", 2, at(3)), ("a", "b", 1, at(2)), ("b", "b", 1, at(5)), ("b", "a", 2, at(4)),
            ("b", "raw", 1, at(9)), ("other", "b", 3, at(9)), ("raw", None, 1, at(9)), (None, "c", 1, at(9))]
    lineage = spark.createDataFrame(
        rows + rows, "source_table_full_name string, target_table_full_name string, workspace_id bigint, event_time timestamp")
    got = sorted((r.table_full_name, r.depth, r.n_tenants, r.last_event_time.day) for r in lineage_impact(lineage, "raw").collect())
    assert got == [("a", 1, 2, 4), ("b", 2, 1, 5)]
    assert lineage_impact(lineage, "unknown").count() == 0
