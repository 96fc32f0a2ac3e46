"""The hand-kept grant store: bootstrap, summary view and quarantine.

The store is append-only. Bootstrapping creates it (with its schema) if
absent, publishes the per-tenant summary view over it, and appends only the
supplied pairs not yet stored, comparing nulls as equal and values exactly.
No sample or built-in rows are ever added, so rerunning with the same batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.plans import reports
from tenantscope.sinks.store import TableStore, quote
from tenantscope.sources.schemas import MANUAL_GRANTS

MANUAL = "manual_grants"
QUARANTINE = "manual_grants_quarantine"
STORE_COMMENT = "Hand-kept read grants: (tenant id text, identity name); append-only"

# The summary view: per tenant id, the sorted set of distinct granted identities.
SUMMARY_VIEW_SQL = """
SELECT workspace_id, sort_array(collect_set(identity_name)) AS identity_name
FROM (SELECT DISTINCT workspace_id, identity_name FROM {table})
GROUP BY workspace_id
"""


def new_pairs(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct pairs of ``batch`` that no stored row equals (nulls equal nulls)."""
    b = batch.select("workspace_id", "identity_name").distinct()
    s = stored.select(F.col("workspace_id").alias("_w"), F.col("identity_name").alias("_i")).distinct()
    cond = F.col("workspace_id").eqNullSafe(F.col("_w")) & F.col("identity_name").eqNullSafe(F.col("_i"))
    return b.join(s, cond, "left_anti")


def publish_summary_view(store: TableStore, database: str, name: str = MANUAL) -> str:
    """Create or replace ```database`.`v_<name>``` over the store's published table."""
    store.publish(name, database)
    view = f"{quote(database)}.{quote('v_' + name)}"
    store.spark.sql(f"CREATE OR REPLACE VIEW {view} AS "
                    + SUMMARY_VIEW_SQL.format(table=f"{quote(database)}.{quote(name)}"))
    return f"{database}.v_{name}"


def bootstrap_manual_grants(store: TableStore, batch: DataFrame, database: str,
                            name: str = MANUAL) -> DataFrame:
    """Set up the store, publish its summary view and append the new pairs."""
    store.ensure(name, MANUAL_GRANTS, comment=STORE_COMMENT)
    publish_summary_view(store, database, name)
    batch = batch.select(F.col("workspace_id").cast("string"), F.col("identity_name").cast("string"))
    store.append(name, new_pairs(batch, store.read(name)))
    publish_summary_view(store, database, name)
    return store.read(name)


def quarantine_manual_grants(store: TableStore, manual: DataFrame, listing: DataFrame,
                             name: str = QUARANTINE) -> DataFrame:
    """Check every hand-kept row; write the rows that can grant nothing to ``name``."""
    checked = reports.validate_manual_grants(manual, listing)
    bad = checked.where(F.col("status") != "ok")
    store.replace(name, bad, bad.schema, comment="Hand-kept grant rows that grant nothing")
    return checked
