"""Group membership: who acts as which identities, through nested groups.

Edges are ``member -> group_name`` rows with both ends non-null, counted once.
Reachability is computed breadth first, one join per level, so ``depth`` is
the least number of edges and cycles end the search naturally: a level adds
only pairs not found before, and the search stops when a level adds nothing.
Each level is checkpointed, which keeps plans and recovery lineage flat. The
number of levels is the longest shortest path, never an arbitrary cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.session import broadcast_if_small, materialize_counted, materialize_measured, may_broadcast, reusable

# Bounds of the literal-list search for one caller (see caller_identities):
# edges collected per level, and names found in all.
CALLER_EDGES_MAX = 50_000
CALLER_NAMES_MAX = 10_000

IDENTITY_SCHEMA = "identity_name string, depth int"


def membership_edges(members: DataFrame) -> DataFrame:
    return (members.where(F.col("member").isNotNull() & F.col("group_name").isNotNull())
            .select("member", "group_name").distinct())


def principal_names(members: DataFrame) -> DataFrame:
    """Every non-null name on either side of a membership row."""
    return (members.select(F.col("member").alias("principal"))
            .unionByName(members.select(F.col("group_name").alias("principal")))
            .where(F.col("principal").isNotNull()).distinct())


def search_groups(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first closure from ``seeds(principal, identity_name, depth=0)``.

    Every level is checkpointed and measured by the same job, so the next
    level's plan reads it as one leaf; the found set is the union of those
    leaves. Its size is known from theirs, so while it is small the
    anti join against it is a broadcast and a level costs one shuffle.
    """
    step_edges = broadcast_if_small(edges.select(
        F.col("member").alias("identity_name"), F.col("group_name").alias("_next")))
    level, found_rows, found_bytes = materialize_measured(seeds)
    parts = [level]
    depth = 0
    while True:
        depth += 1
        found = _union(parts).select("principal", "identity_name")
        if may_broadcast(found_rows, found_bytes):
            found = F.broadcast(found)
        nxt = (level.join(step_edges, "identity_name")
               .select("principal", F.col("_next").alias("identity_name"))
               .join(found, ["principal", "identity_name"], "left_anti")
               .distinct()
               .withColumn("depth", F.lit(depth)))
        level, n, size = materialize_measured(nxt)
        if n == 0:
            break
        parts.append(level)
        found_rows += n
        found_bytes += size
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def membership_closure(members: DataFrame, principals: DataFrame | None = None) -> DataFrame:
    """``(principal, identity_name, depth)`` for every principal.

    Principals default to every name in ``members``; each acts as itself at
    depth 0 and as every group it reaches, at the least number of edges.

    Only groups take part in the search. All other names, which are by far the
    most, get their identities in one join of their direct groups with those
    groups' own identities.
    """
    edges = reusable(membership_edges(members))
    groups = edges.select(F.col("group_name").alias("principal")).distinct()
    nested = edges.join(groups.withColumnRenamed("principal", "member"), "member", "left_semi")
    itself = F.col("principal").alias("identity_name"), F.lit(0).alias("depth")
    of_groups = reusable(search_groups(groups.select("principal", *itself), nested))

    names = principal_names(members) if principals is None else principals.select("principal").distinct()
    names = reusable(names)
    leaves = names.join(groups, "principal", "left_anti")
    direct = edges.withColumnRenamed("member", "principal").join(leaves, "principal", "left_semi")
    # A group that holds nearly everyone is a hot key here unless its side is broadcast.
    through = broadcast_if_small(of_groups.withColumnRenamed("principal", "group_name"))
    reached = (direct.join(through, "group_name").groupBy("principal", "identity_name")
               .agg((F.min("depth") + 1).alias("depth")))
    return reusable(of_groups.join(names, "principal", "left_semi")
                    .unionByName(leaves.select("principal", *itself)).unionByName(reached))


def caller_identities(members: DataFrame, caller: str) -> DataFrame:
    """``(identity_name, depth)``: the caller at depth 0 plus every group it reaches.

    One caller's groups are few, so the search first runs with the found names
    held as a literal list: each level is a single filtered scan of the cached
    edges, collecting at most ``CALLER_EDGES_MAX`` rows. If a level brings more
    edges than that, or more than ``CALLER_NAMES_MAX`` names are found, the
    search restarts as the distributed closure, which has no size bound.
    """
    spark = members.sparkSession
    edges = reusable(membership_edges(members))
    found = {caller: 0}
    frontier = [caller]
    depth = 0
    while frontier:
        depth += 1
        rows = (edges.where(F.col("member").isin(frontier)).select("group_name")
                .limit(CALLER_EDGES_MAX + 1).collect())
        if len(rows) > CALLER_EDGES_MAX:
            return _caller_closure(spark, edges, caller)
        frontier = sorted({r[0] for r in rows} - found.keys())
        found.update((name, depth) for name in frontier)
        if len(found) > CALLER_NAMES_MAX:
            return _caller_closure(spark, edges, caller)
    return spark.createDataFrame(sorted(found.items()), IDENTITY_SCHEMA)


def _caller_closure(spark, edges: DataFrame, caller: str) -> DataFrame:
    seeds = spark.range(1).select(F.lit(caller).alias("principal"),
                                  F.lit(caller).alias("identity_name"),
                                  F.lit(0).alias("depth"))
    return search_groups(seeds, edges).select("identity_name", "depth")


def membership_paths(members: DataFrame, identities: DataFrame) -> DataFrame:
    """``(identity_name, path)``: one shortest membership path to each identity.

    ``identities`` is one caller's ``(identity_name, depth)``; the path lists
    the names from the caller to the identity, both ends included. Among the
    shortest paths the least in name order is kept: such a path to a group at
    depth d extends the least path of one of its parents at depth d - 1, so
    one ``min`` per level over the parents' paths finds it, level by level.
    """
    edges = membership_edges(members)
    ids = reusable(identities.select("identity_name", "depth"))
    deepest = ids.agg(F.max("depth")).first()[0]
    level = ids.where(F.col("depth") == 0).select("identity_name", F.array("identity_name").alias("path"))
    parts = [level]
    for depth in range(1, (deepest or 0) + 1):
        targets = ids.where(F.col("depth") == depth).select(F.col("identity_name").alias("group_name"))
        step = (level.join(edges.withColumnRenamed("member", "identity_name"), "identity_name")
                .join(targets, "group_name", "left_semi")
                .groupBy("group_name")
                .agg(F.min(F.concat("path", F.array("group_name"))).alias("path"))
                .select(F.col("group_name").alias("identity_name"), "path"))
        level, _ = materialize_counted(step)
        parts.append(level)
    return _union(parts)


def membership_cycles(members: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Names that reach themselves in one or more edges, with the shortest cycle length."""
    edges = membership_edges(members)
    closure = membership_closure(members) if closure is None else closure
    back = closure.select(F.col("principal").alias("_from"), F.col("identity_name").alias("group_name"),
                          "depth")
    return (edges.join(back.withColumnRenamed("group_name", "_to"),
                       (F.col("group_name") == F.col("_from")) & (F.col("member") == F.col("_to")))
            .groupBy(F.col("member").alias("group_name"))
            .agg((F.min("depth") + 1).cast("int").alias("cycle_length")))


def group_sizes(members: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Per group: distinct direct members, and leaf principals reaching it through nesting."""
    edges = membership_edges(members)
    closure = membership_closure(members) if closure is None else closure
    groups = edges.select("group_name").distinct()
    direct = edges.groupBy("group_name").agg(F.count("member").alias("n_direct"))
    leaves = (closure.where(F.col("depth") >= 1)
              .join(groups.withColumnRenamed("group_name", "principal"), "principal", "left_anti")
              .groupBy(F.col("identity_name").alias("group_name"))
              .agg(F.count_distinct("principal").alias("n_leaf")))
    return (direct.join(leaves, "group_name", "left")
            .select("group_name", "n_direct",
                    F.coalesce("n_leaf", F.lit(0)).cast("bigint").alias("n_leaf")))
