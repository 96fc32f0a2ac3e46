"""Written per-group copies of a restricted table, for readers kept off base tables.

All groups are served by one scan: the fact table is joined once with the
small ``(group, tenant, name)`` relation and written partitioned by group.
Each group's table then lies over its own partition, and is empty for a group
with no rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.operators.grants import principal_tenants
from tenantscope.operators.membership import membership_closure
from tenantscope.session import broadcast_if_small
from tenantscope.sinks.store import TableStore

# The account-wide groups that receive written copies by default.
ACCOUNT_GROUPS = ("all-staff", "platform-readers", "platform-admins", "data-stewards",
                  "all-analysts", "auditors", "contractors")


def copy_table_name(prefix: str, group: str) -> str:
    return f"{prefix}__{re.sub(r'[^0-9A-Za-z_]', '_', group)}"


def group_entitlements(groups: Sequence[str], grants: DataFrame, members: DataFrame,
                       labels: DataFrame) -> DataFrame:
    """``(_g, group_name, workspace_id, workspace_name)`` for each group's readable tenants."""
    spark = members.sparkSession
    names = spark.createDataFrame([(i, g) for i, g in enumerate(groups)], "_g int, principal string")
    closure = membership_closure(members, names.select("principal"))
    pairs = principal_tenants(grants, closure)
    return (pairs.join(F.broadcast(names), "principal")
            .join(labels, "workspace_id", "left")
            .select("_g", F.col("principal").alias("group_name"), "workspace_id", "workspace_name"))


def materialize_group_copies(store: TableStore, facts: DataFrame, grants: DataFrame,
                             members: DataFrame, labels: DataFrame, columns: Sequence[str],
                             groups: Sequence[str] = ACCOUNT_GROUPS,
                             prefix: str = "usage_copy") -> DataFrame:
    """Write one copy per group with ``group_name`` then ``columns``; return all copies.

    ``columns`` may name ``workspace_name``, the tenant's current name.
    """
    entitled = broadcast_if_small(group_entitlements(groups, grants, members, labels))
    out_cols = ["group_name", *columns]
    tagged = facts.join(entitled, "workspace_id").select("_g", *out_cols)
    folder = store.path(prefix)
    tagged.write.mode("overwrite").partitionBy("_g").parquet(folder)
    for i, group in enumerate(groups):
        store.lay_over(copy_table_name(prefix, group), f"{folder}/_g={i}", tagged.drop("_g").schema)
    copies = [store.read(copy_table_name(prefix, g)).select(*out_cols) for g in groups]
    out = copies[0]
    for c in copies[1:]:
        out = out.unionByName(c)
    return out
