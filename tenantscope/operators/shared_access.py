"""Access in two parts: what wide groups give to many, and what each principal reads besides.

A few groups hold many tenants and have many members, so listing every member's tenants
repeats the same lists over and over. Here the widest identities are set apart. Each gets
a bit: a principal has the bits of those it acts as, and a tenant the bits of those it is
granted to. The principal reads the tenant through one of them if they have a bit in
common. All other readable pairs are listed singly, and there are few of them.

Tenants with equal bits are read by the same principals, so reports add them up first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.operators.grants import granted_pairs
from tenantscope.session import broadcast_if_small, reusable

WIDEST = 10  # identities with a bit; there are then at most 1,024 different sets of them


def _in_common() -> Column:
    return F.col("acts_as").bitwiseAND(F.col("granted_to")) != 0


@dataclass(frozen=True)
class SharedAccess:
    members: DataFrame  # (principal, acts_as): every principal that reads anything, with its bits
    shared: DataFrame  # (workspace_id, granted_to): the tenants of the widest identities, with their bits
    rest: DataFrame  # (principal, workspace_id): what a principal reads through other identities only

    def of_members(self, of_tenants: DataFrame) -> DataFrame:
        """Rows of ``of_tenants``, keyed by ``granted_to``, for each ``acts_as`` that reads these tenants."""
        return F.broadcast(self.members.select("acts_as").distinct()).join(of_tenants, _in_common()).drop("granted_to")

    def readable(self, labels: DataFrame) -> DataFrame:
        """Every readable pair once, with the tenant's row of ``labels``; only names and tenants are moved, not the pairs."""
        shared = broadcast_if_small(self.shared.join(labels, "workspace_id", "left"))
        sets = F.broadcast(self.shared.select("granted_to").distinct())
        # The few members would end up in one or two tasks, which list all their tenants.
        members = self.members.where("acts_as <> 0").repartition(int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions")), "principal")
        through = members.join(sets, _in_common()).join(shared, "granted_to").drop("acts_as", "granted_to")
        return through.unionByName(self.rest.join(broadcast_if_small(labels), "workspace_id", "left"))

    def readers(self) -> DataFrame:
        """(``workspace_id``, ``n_principals``): how many principals read each tenant."""
        sizes = self.members.groupBy("acts_as").agg(F.count("*").alias("n"))
        through = F.broadcast(sizes).join(self.shared.select("granted_to").distinct(), _in_common()).groupBy("granted_to").agg(F.sum("n").alias("n"))
        single = self.rest.groupBy("workspace_id").agg(F.count("*").alias("n"))
        return (self.shared.join(F.broadcast(through), "granted_to").select("workspace_id", "n").unionByName(single)
                .groupBy("workspace_id").agg(F.sum("n").alias("n_principals")))


def bits_of_widest(held: DataFrame) -> DataFrame:
    """(``identity_name``, ``bit``) of the widest identities; ``held`` has each principal's identities with their ``n_tenants``."""
    by_width = held.groupBy("identity_name").agg((F.count("*") * F.first("n_tenants")).alias("width"))
    widest = [r.identity_name for r in by_width.orderBy(F.desc("width"), "identity_name").limit(WIDEST).collect()]
    return F.broadcast(held.sparkSession.createDataFrame([(n, 1 << i) for i, n in enumerate(widest)], "identity_name string, bit long"))


def shared_access(grants: DataFrame, closure: DataFrame) -> SharedAccess:
    """Split what the principals of ``closure`` read through ``grants``; every readable pair is in exactly one part."""
    return split_access(granted_pairs(grants), closure)


def split_access(pairs: DataFrame, closure: DataFrame) -> SharedAccess:
    """As ``shared_access``, from distinct ``(identity_name, workspace_id)``."""
    pairs = reusable(pairs)
    sizes = pairs.groupBy("identity_name").agg(F.count("*").alias("n_tenants"))
    held = reusable(closure.select("principal", "identity_name").join(sizes, "identity_name"))
    bits = bits_of_widest(held)

    members = reusable(held.join(bits, "identity_name", "left").groupBy("principal").agg(F.coalesce(F.bit_or("bit"), F.lit(0)).alias("acts_as")))
    shared = reusable(pairs.join(bits, "identity_name").groupBy("workspace_id").agg(F.bit_or("bit").alias("granted_to")))
    single = (held.join(bits, "identity_name", "left_anti").join(broadcast_if_small(pairs), "identity_name")
              .select("principal", "workspace_id").distinct())
    rest = (single.join(members, "principal").join(broadcast_if_small(shared), "workspace_id", "left")
            .where(F.col("granted_to").isNull() | ~_in_common()).select("principal", "workspace_id"))
    return SharedAccess(members, shared, broadcast_if_small(rest))
