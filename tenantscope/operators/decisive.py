"""Memberships that alone give access: removing one ends what it gave.

A membership is decisive for a name and an identity if every path from the name to the
identity uses it. For the identity itself there is none. For any other name it is what the
paths through all its groups have in common: the membership in a group, and what is decisive
for that group. Groups start with nothing ruled out and are worked through until nothing
changes, so cycles end. A decisive membership lies on the shortest path too, so their lists
stay short. Names that are nobody's group, by far the most, need one step after the groups
are done.

A name loses a tenant with a membership that is decisive for all identities that give it the
tenant. The widest identities give many names the same tenants, so these are counted by the
sets of such identities that they are granted to (see ``shared_access``). Where a name also
has another identity for such a tenant, what was counted too much is taken off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.operators.grants import granted_pairs
from tenantscope.operators.membership import membership_edges
from tenantscope.operators.shared_access import bits_of_widest
from tenantscope.session import broadcast_if_small, materialize, reusable


def _common(paths: Column) -> Column:
    """What several lists of memberships have in common."""
    return F.array_sort(F.aggregate(F.slice(paths, 2, F.size(paths)), F.get(paths, F.lit(0)), F.array_intersect))


def _step(edges: DataFrame, known: DataFrame) -> DataFrame:
    """(``principal``, ``identity_name``, ``decisive``) of the members in ``edges``, from what is known of their groups."""
    through = edges.join(known.withColumnRenamed("principal", "group_name"), "group_name").where("member <> identity_name").select(
        F.col("member").alias("principal"), "identity_name", F.array_union(F.array("edge"), "decisive").alias("decisive"))
    return through.groupBy("principal", "identity_name").agg(_common(F.collect_list("decisive")).alias("decisive"))


def decisive_memberships(edges: DataFrame, identities: DataFrame) -> DataFrame:
    """(``principal``, ``identity_name``, ``decisive``): the numbered ``edges`` on every path to each of ``identities``."""
    groups = edges.select(F.col("group_name").alias("principal")).distinct()
    nested = broadcast_if_small(edges.where("member <> group_name").join(groups.withColumnRenamed("principal", "member"), "member", "left_semi"))
    itself = identities.select(F.col("identity_name").alias("principal"), "identity_name", F.array().cast("array<bigint>").alias("decisive"))
    start = materialize(itself.join(groups, "principal", "left_semi"))
    known, state = start, None
    while True:
        now = known.agg(F.count("*"), F.bit_xor(F.xxhash64("principal", "identity_name", "decisive")), F.sum(F.size("decisive"))).first()
        if now == state:
            break
        state = now
        known = materialize(start.unionByName(_step(nested, known)))

    leaves = edges.join(groups.withColumnRenamed("principal", "member"), "member", "left_anti")
    return known.unionByName(itself.join(groups, "principal", "left_anti")).unionByName(_step(leaves, known))


def removal_impact(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Per membership: how many principals would lose how many tenants, and pairs of both, if it alone were removed."""
    edges = reusable(membership_edges(members).withColumn("edge", F.xxhash64("member", "group_name")))
    pairs = reusable(granted_pairs(grants))
    widths = reusable(pairs.groupBy("identity_name").agg(F.count("*").alias("n_tenants")))
    paths = materialize(decisive_memberships(edges, widths))
    bits = bits_of_widest(paths.join(widths, "identity_name"))

    shared = broadcast_if_small(pairs.join(bits, "identity_name").groupBy("workspace_id").agg(F.bit_or("bit").alias("granted_to")))
    sets = F.broadcast(shared.groupBy("granted_to").agg(F.count("*").alias("n_tenants")))
    wide = materialize(paths.join(bits, "identity_name").groupBy("principal").agg(
        F.bit_or("bit").alias("acts_as"), F.collect_list(F.struct("bit", "decisive")).alias("ways")))
    in_common = F.col("acts_as").bitwiseAND(F.col("granted_to")) != 0
    of_ways = _common(F.transform(F.filter("ways", lambda w: w["bit"].bitwiseAND(F.col("granted_to")) != 0), lambda w: w["decisive"]))
    through_wide = materialize(wide.join(sets, in_common).select(F.explode(of_ways).alias("edge"), "principal", "granted_to", "n_tenants"))

    single = (paths.join(bits, "identity_name", "left_anti").join(pairs, "identity_name").groupBy("principal", "workspace_id")
              .agg(_common(F.collect_list("decisive")).alias("decisive")).join(shared, "workspace_id", "left").join(wide, "principal", "left"))
    changed = F.when(in_common, F.struct(F.lit(-1).alias("n"), F.array_except(of_ways, "decisive").alias("edges"))).otherwise(
        F.struct(F.lit(1).alias("n"), F.col("decisive").alias("edges")))
    changes = materialize(single.select("principal", "workspace_id", "granted_to", changed.alias("c")).select(
        F.explode("c.edges").alias("edge"), "principal", "workspace_id", "granted_to", F.col("c.n").cast("bigint").alias("n")))

    of_names = through_wide.select("edge", "principal", F.col("n_tenants").alias("n")).unionByName(changes.select("edge", "principal", "n"))
    lost = of_names.groupBy("edge", "principal").agg(F.sum("n").alias("n")).where("n > 0").groupBy("edge").agg(
        F.count("*").alias("n_principals"), F.sum("n").alias("n_pairs"))
    losers = through_wide.groupBy("edge", "granted_to").agg(F.count("*").alias("names"), F.first("n_tenants").alias("n_tenants"))
    names = F.coalesce("names", F.lit(0))
    corrected = changes.groupBy("edge", "workspace_id", "granted_to").agg(F.sum("n").alias("n")).join(losers, ["edge", "granted_to"], "left").select(
        "edge", ((names + F.col("n") > 0).cast("bigint") - (names > 0).cast("bigint")).alias("n_tenants"))
    tenants = losers.select("edge", "n_tenants").unionByName(corrected).groupBy("edge").agg(F.sum("n_tenants").alias("n_tenants"))
    return edges.join(lost, "edge", "left").join(tenants, "edge", "left").select(
        "member", "group_name", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_principals", "n_tenants", "n_pairs")])
