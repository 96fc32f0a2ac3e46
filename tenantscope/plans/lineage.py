"""What a table feeds, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.operators.membership import caller_identities
from tenantscope.session import broadcast_if_small, reusable


def lineage_impact(lineage: DataFrame, start: str) -> DataFrame:
    """Every table fed by ``start``: least number of steps, tenants feeding it and the latest time.

    ``lineage`` has one row per read and write. Its repeats are merged before the
    search, so the search works on distinct steps between tables. Rows that only
    read or only write lead nowhere.
    """
    source, target = F.col("source_table_full_name"), F.col("target_table_full_name")
    steps = reusable(lineage.where(source.isNotNull() & target.isNotNull())
                     .groupBy(source.alias("source"), target.alias("table_full_name"), F.col("workspace_id").alias("tenant"))
                     .agg(F.max("event_time").alias("last_event_time")))
    # Tables lead to tables as members lead to groups.
    reached = broadcast_if_small(caller_identities(
        steps.select(F.col("source").alias("member"), F.col("table_full_name").alias("group_name")), start))
    fed = steps.join(reached.select(F.col("identity_name").alias("source")), "source", "left_semi")
    per_tenant = fed.where(F.col("table_full_name") != start).groupBy("table_full_name", "tenant").agg(
        F.max("last_event_time").alias("last_event_time"))
    per_table = per_tenant.groupBy("table_full_name").agg(
        F.count(F.lit(1)).alias("n_tenants"), F.max("last_event_time").alias("last_event_time"))
    return (per_table.join(reached.withColumnRenamed("identity_name", "table_full_name"), "table_full_name")
            .select("table_full_name", "depth", "n_tenants", "last_event_time"))
