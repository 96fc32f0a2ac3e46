"""Grants: the union of synced and hand-kept grants, and what a caller holds.

A grant is a (tenant id text, identity name) pair; any grant gives read
access, there are no deny rules, and identity names match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.functions.ids import canonical_text, parse_canonical_id


def combine_grants(synced: DataFrame, manual: DataFrame) -> DataFrame:
    """All grants as ``(workspace_id STRING, identity_name, source)``, a bag.

    Synced BIGINT ids become their canonical text; hand-kept rows are kept
    as given, malformed ids included (they match no tenant later).
    """
    s = synced.select(canonical_text("workspace_id").alias("workspace_id"),
                      F.col("identity_name").cast("string").alias("identity_name"),
                      F.lit("synced").alias("source"))
    m = manual.select(F.col("workspace_id").cast("string").alias("workspace_id"),
                      F.col("identity_name").cast("string").alias("identity_name"),
                      F.lit("manual").alias("source"))
    return s.unionByName(m)


def held_by(grants: DataFrame, identities: DataFrame) -> DataFrame:
    """The grants whose identity is one of ``identities.identity_name``."""
    return grants.join(identities.select("identity_name").distinct(), "identity_name", "left_semi") \
        .select(*grants.columns)


def granted_tenant_ids(grants: DataFrame) -> DataFrame:
    """Distinct BIGINT tenant ids that the grants' canonical id texts name."""
    return (grants.select(parse_canonical_id("workspace_id").alias("workspace_id"))
            .where(F.col("workspace_id").isNotNull()).distinct())


def granted_pairs(grants: DataFrame) -> DataFrame:
    """Distinct ``(identity_name, workspace_id)`` that grant something: a name, and the BIGINT id that a canonical text names."""
    return (grants.where(F.col("identity_name").isNotNull())
            .select("identity_name", parse_canonical_id("workspace_id").alias("workspace_id"))
            .where(F.col("workspace_id").isNotNull()).distinct())


def principal_tenants(grants: DataFrame, closure: DataFrame) -> DataFrame:
    """``(principal, workspace_id)``: tenants each principal reads through any identity."""
    return (closure.select("principal", "identity_name").join(granted_pairs(grants), "identity_name")
            .select("principal", "workspace_id").distinct())


def dedupe_grants(grants: DataFrame) -> DataFrame:
    """One row per (tenant id, identity) pair."""
    return grants.dropDuplicates(["workspace_id", "identity_name"])


def grant_summary(manual: DataFrame) -> DataFrame:
    """Per tenant id text (null included): the sorted distinct non-null identities.

    Pairs are made distinct first, so a tenant with many rows is spread over
    the shuffle before its set is collected.
    """
    pairs = dedupe_grants(manual.select("workspace_id", "identity_name"))
    return pairs.groupBy("workspace_id").agg(
        F.sort_array(F.collect_set("identity_name")).alias("identity_name"))
