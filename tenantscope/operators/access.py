"""Row visibility: current tenant names, entitled tenants and the restricted read.

A restricted read keeps the rows of tenants the caller holds a grant on and
puts the tenant's current name first. The entitled tenants are one small
relation ``(workspace_id, workspace_name)`` with one row per tenant, so a
single inner join both filters and labels the fact table without ever
multiplying rows; it is broadcast when a count proves it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantscope.functions.ids import canonical_text
from tenantscope.operators.grants import granted_tenant_ids, held_by
from tenantscope.session import broadcast_if_small, may_broadcast, reusable, row_bytes

# Entitled tenants up to this many are also pushed into the fact scan as an IN
# filter, so Parquet skips row groups (or partitions) of other tenants.
PUSHDOWN_MAX_KEYS = 1000

KEY = "workspace_id"
LABEL = "workspace_name"
RENAMED_LABEL = "source_workspace_name"


def tenant_labels(tenants: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """One ``(key, label)`` per tenant: the newest by creation_time (nulls last),
    ties to the greatest name."""
    newest = F.max(F.struct(F.col("creation_time").isNotNull().alias("_has"),
                            F.col("creation_time").alias("_t"), F.col(label).alias("_n")))
    return tenants.groupBy(key).agg(newest.alias("_m")).select(key, F.col("_m._n").alias(label))


def _without_label_clash(df: DataFrame, label: str) -> DataFrame:
    clash = [c for c in df.columns if c.lower() == label.lower()]
    for c in clash:
        df = df.withColumnRenamed(c, RENAMED_LABEL)
    return df


def attach_label(df: DataFrame, labels: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Prefix each row with its tenant's current name; unknown tenants keep null."""
    src = _without_label_clash(df, label)
    cols = src.columns
    joined = src.join(broadcast_if_small(labels.select(key, label)), key, "left")
    return joined.select(label, *cols)


def _small_side(src: DataFrame, side: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Prepare the join of ``src`` with the tenant relation ``side`` (unique keys).

    A side of at most ``PUSHDOWN_MAX_KEYS`` rows is read once; its keys become
    an IN filter on ``src`` that reaches the scan. Either way the side is
    broadcast only if it is measured to be small.
    """
    side = reusable(side)
    head = side.select(key, row_bytes(side)).limit(PUSHDOWN_MAX_KEYS + 1).collect()
    if len(head) <= PUSHDOWN_MAX_KEYS:
        keys = [r[0] for r in head]
        small = may_broadcast(len(head), sum(r[1] for r in head))
        return src.where(F.col(key).isin(keys)), F.broadcast(side) if small else side
    return src, broadcast_if_small(side)


def filter_entitled(df: DataFrame, tenant_ids: DataFrame, key: str = KEY) -> DataFrame:
    """Keep rows whose tenant is in ``tenant_ids``; a semi join never duplicates rows."""
    ids = tenant_ids.select(key)
    if isinstance(df.schema[key].dataType, T.StringType):
        ids = ids.select(canonical_text(key).alias(key))
    src, side = _small_side(df, ids.distinct(), key)
    return src.join(side, key, "left_semi").select(*df.columns)


def entitled_tenants(grants: DataFrame, identities: DataFrame, labels: DataFrame,
                     key: str = KEY, label: str = LABEL) -> DataFrame:
    """``(key, label)`` for every tenant the identities hold a grant on.

    Tenants never listed stay, with a null name.
    """
    ids = granted_tenant_ids(held_by(grants, identities))
    return ids.join(labels.select(key, label), key, "left")


def restrict(df: DataFrame, entitled: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Rows of ``df`` on entitled tenants, labelled: ``label`` then ``df``'s columns.

    A source column clashing with the label is renamed ``source_workspace_name``.
    Null tenant keys match nothing, so such rows are visible to nobody.
    """
    src = _without_label_clash(df, label)
    cols = src.columns
    side = entitled.select(key, label)
    if isinstance(src.schema[key].dataType, T.StringType):
        # A text fact key matches the canonical text of the tenant id exactly.
        side = side.select(canonical_text(key).alias(key), label)
    src, side = _small_side(src, side, key)
    return src.join(side, key, "inner").select(label, *cols)
