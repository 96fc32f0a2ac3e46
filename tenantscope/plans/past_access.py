"""Who could read which tenant at a given time, from grants and memberships that come and go.

Grants and memberships are periods, from ``since`` up to but not including
``until``, in microseconds. What a chain of them gives holds while all of them do:
the intersection of their periods. Overlapping periods of one pair are merged, so
the search over nested groups ends once no pair gains any time.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.ids import parse_canonical_id
from tenantscope.operators.access_changes import AFTER, NEW_GRANTS, NEW_MEMBERS, access_changes, allows
from tenantscope.plans.changes import committed_grant_pairs, committed_runs, gained_or_lost, grants_by_step
from tenantscope.session import broadcast_if_small, materialize_counted, reusable

OPEN = (1 << 63) - 1  # the end of a period that has not ended


def _always() -> list[Column]:
    return [F.lit(-OPEN).alias("since"), F.lit(OPEN).alias("until")]


def merged_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the fewest periods that cover the same time; empty ones go."""
    earlier = Window.partitionBy(*keys).orderBy("since", "until")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.col("since") > F.max("until").over(before), F.lit(True))
    marked = periods.where("since < until").select(*keys, "since", "until", gap.cast("int").alias("_new"))
    numbered = marked.withColumn("_run", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_run")


def _through(first: DataFrame, then: DataFrame, on: list[str], *keys: str) -> DataFrame:
    """Chain the periods of ``first`` with those of ``then`` where ``on`` is equal, merged per ``keys``."""
    second = then.withColumnsRenamed({"since": "_since", "until": "_until"})
    both = first.join(second, on).select(
        *keys, F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until"))
    return merged_periods(both, *keys)


def _direct_memberships(periods: DataFrame) -> DataFrame:
    known = periods.where(F.col("member").isNotNull() & F.col("group_name").isNotNull())
    return reusable(merged_periods(known.select(
        "member", "group_name", F.unix_micros("added_at").alias("since"),
        F.coalesce(F.unix_micros("removed_at"), F.lit(OPEN)).alias("until")), "member", "group_name"))


def membership_over_time(periods: DataFrame) -> DataFrame:
    """``(member, group_name, since, until)``: when each member belongs to each group, nesting included.

    Only groups take part in the search; everyone else joins their direct groups' results.
    """
    direct = _direct_memberships(periods)
    groups = direct.select(F.col("group_name").alias("member")).distinct()
    nested = reusable(direct.join(groups, "member", "left_semi"))
    steps = broadcast_if_small(nested.select(F.col("member").alias("_via"), F.col("group_name").alias("_next"), "since", "until"))
    found, new = nested, nested
    while True:
        further = _through(new.withColumnRenamed("group_name", "_via"), steps, ["_via"], "member", "_next")
        longer, _ = materialize_counted(merged_periods(
            found.unionByName(further.withColumnRenamed("_next", "group_name")), "member", "group_name"))
        new, gained = materialize_counted(longer.join(found, longer.columns, "left_anti"))
        found = longer
        if not gained:
            break
    groups_of_groups = broadcast_if_small(found.select(F.col("member").alias("_via"), F.col("group_name").alias("_next"), "since", "until"))
    indirect = _through(direct.withColumnRenamed("group_name", "_via"), groups_of_groups, ["_via"], "member", "_next")
    return merged_periods(direct.unionByName(indirect.withColumnRenamed("_next", "group_name")), "member", "group_name")


def grant_periods(listing: DataFrame, export: DataFrame, manual: DataFrame, runs: DataFrame) -> DataFrame:
    """``(workspace_id, identity_name, since, until)``: synced grants hold until the next run, hand-kept ones always."""
    synced = committed_grant_pairs(listing, export).join(F.broadcast(runs), "run_id")
    kept = manual.where(F.col("identity_name").isNotNull()).select(
        parse_canonical_id("workspace_id").alias("workspace_id"), "identity_name", *_always()).where(F.col("workspace_id").isNotNull())
    return merged_periods(synced.drop("run_id").unionByName(kept), "workspace_id", "identity_name")


def run_periods(listing: DataFrame, export: DataFrame) -> DataFrame:
    """``(run_id, since, until)``: the time in which each committed run's grants are in force."""
    times = listing.groupBy("run_id").agg(F.max(F.unix_micros("listed_at")).alias("since")).join(
        committed_runs(listing, export), "run_id", "left_semi")
    return times.withColumn("until", F.coalesce(F.lead("since").over(Window.orderBy("since", "run_id")), F.lit(OPEN)))


def identities_over_time(periods: DataFrame, caller: str) -> DataFrame:
    """``(identity_name, since, until)``: when ``caller`` acts as which names, itself always included."""
    steps = _direct_memberships(periods).withColumnsRenamed({"member": "_via", "group_name": "identity_name"})
    found = new = periods.sparkSession.range(1).select(F.lit(caller).alias("identity_name"), *_always())
    while True:
        further = _through(new.withColumnRenamed("identity_name", "_via"), steps, ["_via"], "identity_name")
        longer, _ = materialize_counted(merged_periods(found.unionByName(further), "identity_name"))
        new, gained = materialize_counted(longer.join(found, longer.columns, "left_anti"))
        found = longer
        if not gained:
            return found


def caller_access_over_time(listing: DataFrame, export: DataFrame, manual: DataFrame, periods: DataFrame, caller: str) -> DataFrame:
    """``(workspace_id, since, until)``: when ``caller`` may read which tenant; the periods of a tenant do not overlap."""
    grants = grant_periods(listing, export, manual, run_periods(listing, export))
    return _through(identities_over_time(periods, caller), grants, ["identity_name"], "workspace_id")


def names_over_time(listing: DataFrame) -> DataFrame:
    """``(workspace_id, workspace_name, since, until)``: each tenant's name in the greatest run listing it so far."""
    times = listing.groupBy("run_id").agg(F.max(F.unix_micros("listed_at")).alias("since"))
    listed = listing.select("run_id", "workspace_id", "workspace_name").distinct().join(F.broadcast(times), "run_id")
    in_order = Window.partitionBy("workspace_id").orderBy("since", "run_id")
    latest = F.max(F.struct("run_id", "workspace_name")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.lead("since").over(in_order), F.lit(OPEN))
    return listed.select("workspace_id", latest["workspace_name"].alias("workspace_name"), "since", until.alias("until")).where("since < until")


def events_without_access(audit: DataFrame, listing: DataFrame, export: DataFrame, manual: DataFrame,
                          memberships: DataFrame) -> DataFrame:
    """Events on a tenant that their actor could not read at that time, each once.

    ``run_id`` is the sync run whose grants were in force. Events before the first
    run, without an actor's address or outside any tenant are left out.
    """
    runs = reusable(run_periods(listing, export))
    in_force = [(r.since, r.run_id) for r in runs.where("since < until").collect()]  # one row a sync run
    if not in_force:
        in_force = [(None, None)]
    at = F.unix_micros("event_time")
    known = F.array(*[F.struct(F.lit(since).cast("long").alias("since"), F.lit(run).cast("long").alias("run_id")) for since, run in in_force])
    events = audit.where(F.col("actor.email").isNotNull() & (F.col("workspace_id") != 0)).select(
        "event_id", "event_time", "workspace_id", F.col("actor.email").alias("actor_email"), "service_name", "action_name",
        "status_code", F.array_max(F.filter(known, lambda r: r["since"] <= at))["run_id"].alias("run_id")).where(F.col("run_id").isNotNull())

    pairs = reusable(events.select("actor_email", "workspace_id").distinct())
    actors = pairs.select("actor_email").distinct()
    acts_as = actors.select("actor_email", F.col("actor_email").alias("identity_name"), *_always()).unionByName(
        membership_over_time(memberships).withColumnsRenamed({"member": "actor_email", "group_name": "identity_name"})
        .join(actors, "actor_email", "left_semi"))
    access = _through(pairs.join(acts_as, "actor_email"), broadcast_if_small(grant_periods(listing, export, manual, runs)),
                      ["workspace_id", "identity_name"], "actor_email", "workspace_id")
    held = access.withColumnsRenamed({"actor_email": "_email", "workspace_id": "_tenant"})
    had = (F.col("actor_email") == F.col("_email")) & (F.col("workspace_id") == F.col("_tenant")) & (at >= F.col("since")) & (at < F.col("until"))
    return events.join(held, had, "left_anti").dropDuplicates(["event_id"])


def access_change_causes(listing: DataFrame, export: DataFrame, manual: DataFrame, memberships: DataFrame) -> DataFrame:
    """Access gained or lost from one committed run to the next, and what caused it.

    ``cause`` is ``grants`` or ``memberships`` if replacing these alone makes the
    change, ``either`` if each does and ``both`` if only the two together do.
    """
    times = {r.run_id: r.since for r in run_periods(listing, export).collect()}  # one row a sync run
    runs = sorted(times)
    steps = [(now, times[before], times[now]) for before, now in zip(runs, runs[1:])]
    known = F.from_json(F.lit(json.dumps([dict(zip(("run_id", "old", "new"), s)) for s in steps])), "array<struct<run_id:bigint,old:bigint,new:bigint>>")
    grants = grants_by_step(listing, export, manual)

    def at(moment: Column) -> Column:
        return (F.col("since") <= moment) & (moment < F.col("until"))
    # Each period once for every step in which it holds before or after it.
    in_force = F.transform(known, lambda s: F.struct(s["run_id"].alias("run_id"), at(s["old"]).alias("m_old"), at(s["new"]).alias("m_new")))
    keys = ["run_id", "principal", "identity_name"]
    reached = (membership_over_time(memberships).toDF("principal", "identity_name", "since", "until").where("principal <> identity_name")
               .select("principal", "identity_name", F.explode(F.filter(in_force, lambda s: s["m_old"] | s["m_new"])).alias("_s"))
               .select("principal", "identity_name", "_s.*").groupBy(*keys).agg(F.max("m_old").alias("m_old"), F.max("m_new").alias("m_new")))
    itself = grants.select("run_id", F.col("identity_name").alias("principal"), "identity_name",
                           F.lit(True).alias("m_old"), F.lit(True).alias("m_new")).distinct()

    by_grants, by_members = [allows("ways", b) == allows("ways", AFTER) for b in (NEW_GRANTS, NEW_MEMBERS)]
    return access_changes(reached.unionByName(itself), grants).select(
        "run_id", "principal", "workspace_id", gained_or_lost(),
        F.when(by_grants & by_members, "either").when(by_grants, "grants").when(by_members, "memberships").otherwise("both").alias("cause"))
