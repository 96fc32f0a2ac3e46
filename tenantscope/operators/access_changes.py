"""Who gains or loses which tenant when grants and memberships are replaced.

A tenant that a wide group gains or loses changes for all its members, so most changes come
from a few identities. These have bits (see ``shared_access``): those a principal acts as, and
those a tenant is granted to, each before and after. Which sets of bits make a change is found
once for all principals and tenants that have them. What a principal reads through other identities
is compared singly; where it decides a change of the wide groups too, it is kept with the principal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.operators.shared_access import bits_of_widest
from tenantscope.session import broadcast_if_small, materialize

# Access under the old or new grants (first) and memberships (second), as bits of ``ways``.
BEFORE, AFTER, NEW_GRANTS, NEW_MEMBERS = 1, 2, 4, 8


def allows(ways: str, bit: int) -> Column:
    return F.col(ways).bitwiseAND(bit) != 0


def _ways(old_old: Column, new_new: Column, new_old: Column, old_new: Column) -> Column:
    given = zip((old_old, new_new, new_old, old_new), (BEFORE, AFTER, NEW_GRANTS, NEW_MEMBERS))
    return sum((F.when(holds, bit).otherwise(0) for holds, bit in given), F.lit(0))


def _through_bits() -> Column:
    def common(granted: str, acts: str) -> Column:
        return F.col(granted).bitwiseAND(F.col(acts)) != 0
    return _ways(common("t_old", "a_old"), common("t_new", "a_new"), common("t_new", "a_old"), common("t_old", "a_new"))


def _changes(ways: str) -> Column:
    return allows(ways, BEFORE) != allows(ways, AFTER)


def _bits(flag: str, name: str) -> Column:
    return F.bit_or(F.when(F.col(flag), F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(name)


def access_changes(held: DataFrame, grants: DataFrame) -> DataFrame:
    """(``run_id``, ``principal``, ``workspace_id``, ``ways``) of every pair readable only before or only after a run.

    ``held`` has each principal's identities per run with ``m_old`` and ``m_new``, whether it acts as
    them before and after; ``grants`` has the tenants of identities with ``g_old`` and ``g_new``. No row repeats.
    """
    sizes = grants.groupBy("identity_name").agg(F.count("*").alias("n_tenants"))
    held = materialize(held.join(broadcast_if_small(sizes), "identity_name"))
    bits = bits_of_widest(held)
    acts = materialize(held.join(bits, "identity_name").groupBy("run_id", "principal").agg(_bits("m_old", "a_old"), _bits("m_new", "a_new")))
    given = broadcast_if_small(grants.join(bits, "identity_name").groupBy("run_id", "workspace_id").agg(_bits("g_old", "t_old"), _bits("g_new", "t_new")))

    single = held.join(bits, "identity_name", "left_anti").drop("n_tenants").join(acts, ["run_id", "principal"], "left").join(
        grants, ["run_id", "identity_name"])
    ways = _ways(F.expr("g_old AND m_old"), F.expr("g_new AND m_new"), F.expr("g_new AND m_old"), F.expr("g_old AND m_new"))
    other = (single.groupBy("run_id", "principal", "workspace_id").agg(F.bit_or(ways).alias("other"), F.first("a_old").alias("a_old"), F.first("a_new").alias("a_new"))
             .join(given, ["run_id", "workspace_id"], "left").withColumn("wide", _through_bits()))
    other = materialize(other.withColumn("ways", F.col("other").bitwiseOR(F.col("wide"))).where(_changes("ways") | _changes("wide"))
                        .select("run_id", "principal", "workspace_id", "wide", "ways"))

    decided = other.where(_changes("wide")).groupBy("run_id", "principal").agg(F.collect_list("workspace_id").alias("decided"))
    sets = (acts.select("run_id", "a_old", "a_new").distinct().join(F.broadcast(given.select("run_id", "t_old", "t_new").distinct()), "run_id")
            .withColumn("ways", _through_bits()).where(_changes("ways")))
    # The few members would end up in one or two tasks, which list all their tenants.
    n_tasks = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = acts.join(decided, ["run_id", "principal"], "left").repartition(n_tasks, "principal")
    through = (members.join(F.broadcast(sets), ["run_id", "a_old", "a_new"]).join(given, ["run_id", "t_old", "t_new"])
               .where(F.col("decided").isNull() | ~F.array_contains("decided", F.col("workspace_id"))))
    columns = "run_id", "principal", "workspace_id", "ways"
    return through.select(*columns).unionByName(other.where(_changes("ways")).select(*columns))
