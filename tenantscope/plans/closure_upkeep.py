"""Keeping the stored membership closure current without deriving it anew.

The closure holds each principal's identities with their least depth. When memberships
come and go, a principal's rows can change only if

* a removed membership lies on one of its shortest paths, or
* an added one leads it to a group sooner than before, or at all.

Both show in the stored rows. Only such principals are searched again, and their search
ends at every group that is not one of them, whose stored rows are still right. The
memberships that the closure was made from are its own rows of depth 1, so bringing it
up to date twice changes nothing, and an interrupted update can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantscope.operators.membership import membership_closure, membership_edges, principal_names, search_groups
from tenantscope.session import broadcast_if_small, materialize
from tenantscope.sinks.store import TableStore, hashed
from tenantscope.sources.schemas import CLOSURE

CLOSURE_TABLE = "membership_closure"
CHANGES = "closure_changes"
RUNS = "closure_runs"
CHANGES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("principal", T.StringType()), T.StructField("identity_name", T.StringType()),
    T.StructField("change", T.StringType()), T.StructField("depth", T.IntegerType())])
RUNS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType())])
PARTS = 64


def differing(now: DataFrame, old: DataFrame) -> DataFrame:
    """The rows in only one of two tables of distinct rows without nulls; ``added`` tells those of ``now``."""
    both = now.withColumn("_now", F.lit(True)).join(old.withColumn("_old", F.lit(True)), now.columns, "full")
    return both.where("_now IS NULL OR _old IS NULL").select(*now.columns, F.col("_now").isNotNull().alias("added"))


def affected_principals(stored: DataFrame, edges: DataFrame) -> DataFrame:
    """``(principal)``: those whose identities or depths may differ once the memberships are ``edges``."""
    old = stored.where("depth = 1").select(F.col("principal").alias("member"), F.col("identity_name").alias("group_name"))
    now = edges.where("member <> group_name")
    changed = broadcast_if_small(differing(now, old))
    through = stored.withColumnRenamed("identity_name", "member").join(changed, "member").groupBy("principal", "group_name", "added").agg(
        (F.min("depth") + 1).alias("_through"))
    held = stored.withColumnRenamed("identity_name", "group_name")
    sooner = F.col("depth").isNull() | (F.col("_through") < F.col("depth"))
    return (through.join(held, ["principal", "group_name"], "left")
            .where(F.when(F.col("added"), sooner).otherwise(F.col("_through") == F.col("depth"))).select("principal").distinct())


def derive(principals: DataFrame, edges: DataFrame, stored: DataFrame) -> DataFrame:
    """The closure rows of ``principals``; ``stored`` has the right rows of everyone else.

    Groups are searched first, as in ``membership_closure``; all others then join their direct groups' rows.
    """
    groups = edges.select(F.col("group_name").alias("principal")).distinct()
    searched = materialize(principals.join(groups, "principal", "left_semi"))
    itself = F.col("principal").alias("identity_name"), F.lit(0).alias("depth")
    steps = edges.join(searched.withColumnRenamed("principal", "member"), "member", "left_semi")
    reached = materialize(search_groups(searched.select("principal", *itself), steps))
    right = materialize(stored.join(groups, "principal", "left_semi").join(searched, "principal", "left_anti"))

    def onward(first: DataFrame, then: DataFrame) -> DataFrame:
        """``first``, and what its identities reach by ``then``."""
        via = then.toDF("_via", "_to", "_more")
        return first.join(via, F.col("identity_name") == F.col("_via")).select(
            "principal", F.col("_to").alias("identity_name"), (F.col("depth") + F.col("_more")).alias("depth"))

    least = F.min("depth").cast("int").alias("depth")
    of_groups = materialize(reached.unionByName(onward(reached, right)).groupBy("principal", "identity_name").agg(least))
    others = principals.join(groups, "principal", "left_anti")
    direct = edges.withColumnsRenamed({"member": "principal", "group_name": "identity_name"}).withColumn("depth", F.lit(1)).join(
        others, "principal", "left_semi")
    return of_groups.unionByName(others.select("principal", *itself)).unionByName(
        onward(direct, right.unionByName(of_groups)).groupBy("principal", "identity_name").agg(least))


def update_closure(store: TableStore, members: DataFrame, run_id: int | None = None) -> DataFrame:
    """Bring the stored closure up to date with ``members``; return what changed.

    ``change`` is ``added``, ``removed`` or ``depth``, with the new depth (null if removed).
    Changes are kept in a table under ``run_id``. Rows of principals that are not affected are
    neither derived nor, unless they share a partition with one that is, written again.
    """
    part = hashed("principal", parts=PARTS)
    edges, names = materialize(membership_edges(members)), principal_names(members)
    stored = store.read(CLOSURE_TABLE)
    known = stored.where("depth = 0").select("principal")
    moved = materialize(differing(names, known))
    gone, new = (moved.where(F.col("added") == came).select("principal") for came in (False, True))
    again = materialize(affected_principals(stored, edges).unionByName(new).distinct().join(gone, "principal", "left_anti"))
    touched = broadcast_if_small(again.unionByName(gone))

    old = stored.join(touched, "principal", "left_semi").withColumnRenamed("depth", "_old")
    fresh = materialize(derive(again, edges, stored.join(touched, "principal", "left_anti")).select(*CLOSURE.fieldNames()))
    both = fresh.join(old, ["principal", "identity_name"], "full")
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("depth").isNull(), "removed").otherwise("depth")
    changes = materialize(both.where(~F.col("depth").eqNullSafe(F.col("_old"))).select(
        F.lit(run_id).cast("long").alias("run_id"), "principal", "identity_name", kind.alias("change"), "depth"))
    # The report goes first: a repeated update finds nothing to report once the closure is written.
    store.replace_parts(CHANGES, changes, F.coalesce(F.col("run_id").cast("string"), F.lit("none")))
    differ = materialize(changes.select("principal").distinct())
    kept = store.read_parts(CLOSURE_TABLE, differ, part).join(differ, "principal", "left_anti")
    emptied = gone.select(part.alias("part")).distinct().join(names.select(part.alias("part")).distinct(), "part", "left_anti")
    store.replace_parts(CLOSURE_TABLE, kept.unionByName(fresh.join(differ, "principal", "left_semi")), part, emptied)
    return changes


def follow_runs(store: TableStore, listing: DataFrame, periods: DataFrame) -> DataFrame:
    """Store the closure at the first sync run, bring it up to date at each later one, and return all changes.

    A run's memberships are those in force at its time, the latest ``listed_at`` of its
    listing. Runs already followed are skipped.
    """
    store.ensure(CLOSURE_TABLE, CLOSURE, comment="Principal -> identities it acts as, with least depth", in_parts=True)
    store.ensure(CHANGES, CHANGES_SCHEMA, comment="What each run changed in the membership closure", in_parts=True)
    store.ensure(RUNS, RUNS_SCHEMA, comment="Sync runs that the membership closure has followed")
    last = store.read(RUNS).agg(F.max("run_id")).first()[0]
    times = listing.groupBy("run_id").agg(F.max("listed_at").alias("at")).orderBy("run_id").collect()  # one row a run
    for run in times:
        if last is not None and run["run_id"] <= last:
            continue
        at = F.lit(run["at"])
        members = periods.where((F.col("added_at") <= at) & (F.col("removed_at").isNull() | (at < F.col("removed_at"))))
        members = members.where(F.col("member").isNotNull() & F.col("group_name").isNotNull())
        if last is None:
            store.replace_parts(CLOSURE_TABLE, membership_closure(members).select(*CLOSURE.fieldNames()), hashed("principal", parts=PARTS))
        else:
            update_closure(store, members, run["run_id"])
        last = run["run_id"]
        store.append(RUNS, store.spark.createDataFrame([(last,)], RUNS_SCHEMA))
    return store.read(CHANGES)
