"""Assignment responses: triage, expansion to one row per assignment, resolution.

The export holds one response per listed tenant per sync run: an error text,
or a (possibly empty) list of assignments. Identical repeated responses count
once. Only responses of tenants listed in the same run are considered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.functions.principals import identity_name, identity_type

# The one error an account service answers for tenants without assignment APIs.
TOLERATED_ERROR = "Permission assignment APIs are not available for this workspace."

TRIAGE_STATUSES = ("ok", "empty", "skipped", "failed", "missing")

RUN_KEYS = ["run_id", "workspace_id"]


def listed_tenants(listing: DataFrame) -> DataFrame:
    """Distinct (run_id, workspace_id) of a tenant listing."""
    return listing.select(*RUN_KEYS).distinct()


def unique_responses(export: DataFrame) -> DataFrame:
    """One response per (run_id, workspace_id); repeated responses are copies."""
    return export.dropDuplicates(RUN_KEYS)


def triage_responses(listing: DataFrame, export: DataFrame,
                     tolerated_error: str = TOLERATED_ERROR) -> DataFrame:
    """Classify each listed tenant's response per run.

    ``missing`` (no response), ``skipped`` (the tolerated error), ``failed``
    (any other error), ``empty`` (no error, null or empty list), else ``ok``.
    """
    # Only the list length crosses the shuffle, never the assignments themselves.
    responses = unique_responses(export.select(
        *RUN_KEYS, "error", F.when(F.col("assignments").isNotNull(), F.size("assignments")).alias("_n")))
    joined = listed_tenants(listing).join(
        responses.withColumn("_answered", F.lit(True)), RUN_KEYS, "left")
    n = F.col("_n")
    status = (
        F.when(F.col("_answered").isNull(), "missing")
        .when(F.col("error") == F.lit(tolerated_error), "skipped")
        .when(F.col("error").isNotNull(), "failed")
        .when(n.isNull() | (n == 0), "empty")
        .otherwise("ok")
    )
    return joined.select(
        *RUN_KEYS,
        status.alias("status"),
        F.col("error"),
        F.when(status == "ok", n).otherwise(0).cast("bigint").alias("n_assignments"),
    )


def expand_assignments(listing: DataFrame, export: DataFrame) -> DataFrame:
    """One row per element of each usable response, tagged with run, tenant and name.

    Usable responses have no error and a non-null list. ``position`` is the
    1-based index in the list; repeated elements stay separate rows.
    """
    pairs = listing.select(*RUN_KEYS, "workspace_name").distinct()
    usable = (unique_responses(export)
              .where(F.col("error").isNull() & F.col("assignments").isNotNull())
              .select(*RUN_KEYS, "assignments"))
    return (pairs.join(usable, RUN_KEYS, "inner")
            .select(*RUN_KEYS, "workspace_name",
                    F.posexplode("assignments").alias("_pos", "_a"))
            .select(*RUN_KEYS, "workspace_name",
                    (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_a.principal").alias("principal"),
                    F.col("_a.permissions").alias("permissions")))


def resolve_principals(expanded: DataFrame) -> DataFrame:
    """Flatten tagged assignments to identity name and kind; drop exact duplicates."""
    return expanded.select(
        "run_id", "workspace_id", "workspace_name",
        identity_name("principal").alias("identity_name"),
        identity_type("principal").alias("identity_type"),
        "permissions",
        F.col("principal.display_name").alias("display_name"),
    ).distinct()


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate per-tenant batches by column name; missing columns become null."""
    if not frames:
        raise ValueError("no batches to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def load_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON assignment records, inferring one schema over all records."""
    return spark.read.option("samplingRatio", 1.0).json(path)
