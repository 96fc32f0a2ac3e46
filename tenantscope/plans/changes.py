"""Changes between consecutive runs: tenants, synced grants and access.

Consecutive runs are paired through a tiny ``(run_id, prev_run_id)`` table
built with a window over the distinct run ids, so comparing two runs is an
equi-join on the tenant key, never a self-join over all runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.ids import parse_canonical_id
from tenantscope.operators.access_changes import AFTER, access_changes, allows
from tenantscope.plans.sync import listing_rows, resolved_grants_by_run, run_status
from tenantscope.session import broadcast_if_small, materialize


def run_pairs(runs: DataFrame) -> DataFrame:
    """``(run_id, prev_run_id)`` for each run after the first of ``runs(run_id)``."""
    w = Window.orderBy("run_id")
    return (runs.select("run_id").distinct()
            .withColumn("prev_run_id", F.lag("run_id").over(w))
            .where(F.col("prev_run_id").isNotNull()))


def _compare_sets(pairs: DataFrame, sets: DataFrame, keys: list[str],
                  now_label: str, before_label: str) -> DataFrame:
    """Rows of ``sets(run_id, *keys)`` present only after (or only before) each run."""
    pairs = broadcast_if_small(pairs)
    now = sets.join(pairs, "run_id")
    before = (sets.withColumnRenamed("run_id", "prev_run_id").join(pairs, "prev_run_id"))
    added = now.join(before, ["run_id", "prev_run_id", *keys], "left_anti") \
        .select("run_id", *keys, F.lit(now_label).alias("change"))
    removed = before.join(now, ["run_id", "prev_run_id", *keys], "left_anti") \
        .select("run_id", *keys, F.lit(before_label).alias("change"))
    return added.unionByName(removed)


def tenant_changes_between_runs(listing: DataFrame) -> DataFrame:
    rows = (listing_rows(listing).dropDuplicates(["run_id", "workspace_id"])
            .select("run_id", "workspace_id", "workspace_name", "workspace_status"))
    pairs = broadcast_if_small(run_pairs(rows))
    now = rows.join(pairs, "run_id")
    before = rows.select(F.col("run_id").alias("prev_run_id"), "workspace_id",
                         F.col("workspace_name").alias("old_name"),
                         F.col("workspace_status").alias("old_status")).join(pairs, "prev_run_id")
    both = now.join(before, ["run_id", "prev_run_id", "workspace_id"], "full")
    created = F.col("old_name").isNull() & F.col("old_status").isNull() & F.col("workspace_name").isNotNull()
    deleted = F.col("workspace_name").isNull() & F.col("workspace_status").isNull() & F.col("old_name").isNotNull()
    present = ~created & ~deleted
    def event(cond, change, old, new):
        return F.when(cond, F.struct(F.lit(change).alias("change"),
                                     old.cast("string").alias("old_value"),
                                     new.cast("string").alias("new_value")))

    none = F.lit(None)
    events = F.array(
        event(created, "created", none, F.col("workspace_name")),
        event(deleted, "deleted", F.col("old_name"), none),
        event(present & ~F.col("old_name").eqNullSafe(F.col("workspace_name")), "renamed",
              F.col("old_name"), F.col("workspace_name")),
        event(present & ~F.col("old_status").eqNullSafe(F.col("workspace_status")), "status_changed",
              F.col("old_status"), F.col("workspace_status")),
    )
    return (both.select("run_id", "workspace_id", F.explode(events).alias("e"))
            .where(F.col("e").isNotNull())
            .select("run_id", "workspace_id", "e.change", "e.old_value", "e.new_value"))


def tenant_name_history(listing: DataFrame) -> DataFrame:
    rows = listing.select("workspace_id", "workspace_name", "run_id").distinct()
    return rows.groupBy("workspace_id", "workspace_name").agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.count_distinct("run_id").alias("n_runs"))


def committed_runs(listing: DataFrame, export: DataFrame) -> DataFrame:
    """``(run_id)`` of runs whose synced grants were committed."""
    return run_status(listing, export).where("complete").select("run_id")


def committed_grant_pairs(listing: DataFrame, export: DataFrame) -> DataFrame:
    """``(run_id, workspace_id, identity_name)`` written by each committed run."""
    resolved = resolved_grants_by_run(listing, export)
    return (resolved.join(broadcast_if_small(committed_runs(listing, export)), "run_id", "left_semi")
            .where(F.col("identity_name").isNotNull())
            .select("run_id", "workspace_id", "identity_name").distinct())


def grant_changes_between_runs(listing: DataFrame, export: DataFrame) -> DataFrame:
    sets = committed_grant_pairs(listing, export)
    pairs = run_pairs(committed_runs(listing, export))
    return _compare_sets(pairs, sets, ["workspace_id", "identity_name"], "added", "revoked")


def grants_by_step(listing: DataFrame, export: DataFrame, manual: DataFrame) -> DataFrame:
    """``(run_id, workspace_id, identity_name, g_old, g_new)``: the grants in force before or after each committed run but the first."""
    synced = committed_grant_pairs(listing, export)
    pairs = broadcast_if_small(run_pairs(committed_runs(listing, export)))
    kept = (manual.where(F.col("identity_name").isNotNull())
            .select(parse_canonical_id("workspace_id").alias("workspace_id"), "identity_name")
            .where(F.col("workspace_id").isNotNull()).distinct())

    def held(grants: DataFrame, old: bool, new: bool) -> DataFrame:
        return grants.select("run_id", "workspace_id", "identity_name", F.lit(old).alias("g_old"), F.lit(new).alias("g_new"))
    before = synced.withColumnRenamed("run_id", "prev_run_id").join(pairs, "prev_run_id")
    rows = held(synced.join(pairs, "run_id"), False, True).unionByName(held(before, True, False)).unionByName(held(kept.crossJoin(pairs), True, True))
    return materialize(rows.groupBy("run_id", "workspace_id", "identity_name").agg(F.max("g_old").alias("g_old"), F.max("g_new").alias("g_new")))


def gained_or_lost() -> Column:
    return F.when(allows("ways", AFTER), "gained").otherwise("lost").alias("change")


def principal_access_changes(listing: DataFrame, export: DataFrame, manual: DataFrame,
                             closure: DataFrame) -> DataFrame:
    """Access gained or lost per principal and tenant between committed runs.

    Memberships and hand-kept grants are the same for every run.
    """
    grants = grants_by_step(listing, export, manual)
    always = F.lit(True)
    held = closure.select("principal", "identity_name").crossJoin(F.broadcast(grants.select("run_id").distinct())).select(
        "run_id", "principal", "identity_name", always.alias("m_old"), always.alias("m_new"))
    return access_changes(held, grants).select("run_id", "principal", "workspace_id", gained_or_lost())


def grant_audit_trail(listing: DataFrame, export: DataFrame) -> DataFrame:
    """Per synced (tenant, identity): the committed runs that granted it.

    ``first_run_id`` and ``last_run_id`` bound the committed runs writing the
    pair, ``n_runs`` counts them, and ``n_gaps`` counts committed runs between
    the two that did not, so access reviews see grants that came and went.
    Committed runs are numbered through a tiny window over the run ids.
    """
    order = committed_runs(listing, export).withColumn("_i", F.row_number().over(Window.orderBy("run_id")))
    pairs = committed_grant_pairs(listing, export).join(broadcast_if_small(order), "run_id")
    return (pairs.groupBy("workspace_id", "identity_name")
            .agg(F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
                 F.count(F.lit(1)).alias("n_runs"),
                 (F.max("_i") - F.min("_i") + 1 - F.count(F.lit(1))).cast("bigint").alias("n_gaps")))
