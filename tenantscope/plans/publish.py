"""Mirroring a catalog as views, restricted per reader or passed through.

Each mirrored table ``<schema>.<table>`` becomes ``<dest>_<schema>.v_<table>``.
Scoped tables get a restricted view that binds the reading session's user
with ``current_user()`` on every query and reads grants, memberships and
tenant names from stored tables at query time, so grant changes show
without republishing. Global tables get a plain ``SELECT *`` view; tables
whose tenant key exists only nested are refused, never published open.

A filtered view is only as strong as the privileges on its base tables; in
deployments where readers can also reach the base tables, give them
written copies instead (:func:`materialize_group_copies`).
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantscope.plans.sync import sync_history
from tenantscope.session import materialize
from tenantscope.sinks.store import TableStore, quote
from tenantscope.sources.catalog import DEFAULT_EXCLUDED, classify_tables

MANIFEST = T.StructType([T.StructField(n, T.StringType(), True) for n in (
    "table_schema", "table_name", "view_schema", "view_name", "action", "status")])

READS = "usage_reads"
READS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("workspace_id", T.LongType()),
    T.StructField("workspace_name", T.StringType()), T.StructField("n_records", T.LongType()),
    T.StructField("total_quantity", T.DecimalType(34, 6))])

ACTIONS = {"scoped": "restricted", "global": "passthrough", "refused": "refused"}

# Tenant ids that the session user may read, possibly with a null.
ENTITLED_IDS_SQL = """
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(workspace_id AS BIGINT) AS STRING) = workspace_id
                         THEN TRY_CAST(workspace_id AS BIGINT) END AS workspace_id
    FROM (SELECT CAST(workspace_id AS STRING) AS workspace_id, identity_name FROM {synced}
          UNION ALL
          SELECT workspace_id, identity_name FROM {manual}) AS all_grants
    WHERE identity_name IN (
      SELECT current_user()
      UNION ALL
      SELECT identity_name FROM {closure} WHERE principal = current_user())
"""

# Restricted view body: entitled tenants of the session user, labelled.
RESTRICTED_VIEW_SQL = """
SELECT e.workspace_name, {columns}
FROM {source} AS s
JOIN (
  SELECT g.workspace_id, l.workspace_name
  FROM (""" + ENTITLED_IDS_SQL + """  ) AS g
  LEFT JOIN {labels} AS l ON l.workspace_id = g.workspace_id
  WHERE g.workspace_id IS NOT NULL
) AS e ON {match}
"""

LABELS_VIEW_SQL = """
SELECT workspace_id,
       max(struct(creation_time IS NOT NULL, creation_time, workspace_name)).workspace_name AS workspace_name
FROM {tenants} GROUP BY workspace_id
"""


def view_location(dest: str, table_schema: str, table_name: str) -> tuple[str, str]:
    return f"{dest}_{table_schema}", f"v_{table_name}"


def publish_config(store: TableStore, database: str, names: dict[str, str]) -> dict[str, str]:
    """Publish the stored config tables and the labels view; returns quoted names."""
    spark = store.spark
    out = {}
    for role, name in names.items():
        store.publish(name, database)
        out[role] = f"{quote(database)}.{quote(name)}"
    labels = f"{quote(database)}.{quote('tenant_labels')}"
    spark.sql(f"CREATE OR REPLACE VIEW {labels} AS " + LABELS_VIEW_SQL.format(tenants=out["tenants"]))
    out["labels"] = labels
    return out


def restricted_view_sql(spark: SparkSession, source: str, config: dict[str, str],
                        key: str, label: str = "workspace_name") -> str:
    """The restricted view body for ``source``; a source label column is renamed."""
    cols = []
    schema = spark.table(source).schema
    for c in schema.names:
        if c.lower() == label.lower():
            cols.append(f"s.{quote(c)} AS {quote('source_' + label)}")
        else:
            cols.append(f"s.{quote(c)}")
    match = f"s.{quote(key)} = e.workspace_id"
    if isinstance(schema[key].dataType, T.StringType):  # text ids match only in canonical form
        match = f"s.{quote(key)} = CAST(e.workspace_id AS STRING)"
    return RESTRICTED_VIEW_SQL.format(
        columns=", ".join(cols), source=source, synced=config["synced"], manual=config["manual"],
        closure=config["closure"], labels=config["labels"], match=match)


def _holds(kind: T.DataType, key: str) -> bool:
    """Whether a column type has a struct field named ``key``, ignoring case, at any depth."""
    if isinstance(kind, T.StructType):
        return any(f.name.lower() == key or _holds(f.dataType, key) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return _holds(kind.elementType, key)
    return isinstance(kind, T.MapType) and (_holds(kind.keyType, key) or _holds(kind.valueType, key))


def live_class(schema: T.StructType, key: str = "workspace_id") -> tuple[str, str | None]:
    """How a table's present columns let it be published, and its tenant column if it has one."""
    found = next((n for n in schema.names if n.lower() == key), None)
    if found:
        return "restricted", found
    return ("refused" if _holds(schema, key) else "passthrough"), None


def default_source_name(source_catalog: str) -> Callable[[str, str], str]:
    """Source tables live in the session catalog as ``<catalog>_<schema>.<table>``."""
    return lambda schema, table: f"{quote(source_catalog + '_' + schema)}.{quote(table)}"


def mirror_catalog(spark: SparkSession, columns: DataFrame, config: dict[str, str],
                   source_catalog: str = "ops", dest: str = "bu",
                   excluded: Iterable[str] = DEFAULT_EXCLUDED,
                   source_name: Callable[[str, str], str] | None = None) -> DataFrame:
    """Create destination schemas and one view per mirrored table; return the manifest.

    Only the classified table list (one row per table) reaches the driver. A
    table that fails is reported with its error and does not stop the rest.
    A table is published by its columns at this moment where they ask for more
    care than the listing. No older view stays open for a table that is now
    refused, or whose restricted view could not be made.
    """
    resolve = source_name or default_source_name(source_catalog)
    classes = classify_tables(columns, source_catalog, excluded, dest).orderBy(
        "table_schema", "table_name").collect()
    rows = []
    for schema_name in sorted({c.table_schema for c in classes}):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(dest + '_' + schema_name)}")
    for c in classes:
        view_schema, view_name = view_location(dest, c.table_schema, c.table_name)
        action = ACTIONS[c.kind]
        target = f"{quote(view_schema)}.{quote(view_name)}"
        status = "not_published"
        try:
            if action != "refused":
                source = resolve(c.table_schema, c.table_name)
                live, column = live_class(spark.table(source).schema)
                if action == "passthrough" or live == "refused":
                    action = live
                if action == "restricted":
                    body = restricted_view_sql(spark, source, config, column or c.tenant_column)
                else:
                    body = f"SELECT * FROM {source}"
            if action != "refused":
                spark.sql(f"CREATE OR REPLACE VIEW {target} AS {body}")
                status = "created"
        except Exception as exc:
            status = f"failed: {str(exc) or type(exc).__name__}"
        if status != "created" and action != "passthrough":
            spark.sql(f"DROP VIEW IF EXISTS {target}")
        rows.append((c.table_schema, c.table_name, view_schema, view_name, action, status))
    return spark.createDataFrame(rows, MANIFEST)


def mirror_view_columns(columns: DataFrame, manifest: DataFrame, source_catalog: str = "ops",
                        label: str = "workspace_name") -> DataFrame:
    """The column list each published view exposes, from the catalog listing."""
    from pyspark.sql import Window

    published = manifest.where(F.col("action").isin("restricted", "passthrough")).select(
        "table_schema", "table_name", "view_schema", "view_name", "action")
    src = (columns.where(F.col("table_catalog") == F.lit(source_catalog))
           .select("table_schema", "table_name", "column_name", "ordinal_position", "data_type")
           .distinct())
    joined = src.join(published, ["table_schema", "table_name"])
    w = Window.partitionBy("view_schema", "view_name").orderBy("ordinal_position", "column_name")
    restricted = F.col("action") == "restricted"
    renamed = F.when(restricted & (F.lower("column_name") == label.lower()), F.lit("source_" + label)) \
        .otherwise(F.col("column_name"))
    body = joined.select(
        "view_schema", "view_name",
        (F.row_number().over(w) + F.when(restricted, 1).otherwise(0)).cast("int").alias("ordinal"),
        renamed.alias("column_name"), "data_type")
    first = published.where(restricted).select(
        "view_schema", "view_name", F.lit(1).alias("ordinal"), F.lit(label).alias("column_name"),
        F.lit("string").alias("data_type"))
    return body.unionByName(first)


@contextlib.contextmanager
def session_user(spark: SparkSession, user: str) -> Iterator[None]:
    """Run queries in this thread as ``user``, as a multi-user SQL endpoint does per
    connection; ``current_user()`` resolves to it while the block runs."""
    ctx = spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    previous = ctx.get()
    ctx.set(user)
    try:
        yield
    finally:
        if previous is None:
            ctx.remove()
        else:
            ctx.set(previous)


def read_view_as(spark: SparkSession, view: str, user: str, out_path: str) -> DataFrame:
    """Read ``view`` as ``user`` into a written copy at ``out_path`` and return it.

    The user is bound while the view is evaluated; the copy keeps the rows
    that user saw, so later plans never re-resolve ``current_user()``.
    """
    with session_user(spark, user):
        spark.table(view).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def rows_read(spark: SparkSession, manifest: DataFrame, user: str) -> DataFrame:
    """Per table of a ``manifest``: its action, and the columns and rows that ``user`` reads in its view.

    Both counts are null for a table without a view.
    """
    rows = []
    with session_user(spark, user):
        for m in manifest.collect():
            n_columns = n_rows = None
            if m.status == "created":
                view = spark.table(f"{quote(m.view_schema)}.{quote(m.view_name)}")
                n_columns, n_rows = len(view.columns), view.count()
            rows.append((m.table_schema, m.table_name, m.action, n_columns, n_rows))
    return spark.createDataFrame(rows, "table_schema string, table_name string, action string, n_columns int, visible_rows bigint")


def usage_read_by_run(store: TableStore, source: str, listing: DataFrame, export: DataFrame, config: dict[str, str],
                      view: str, user: str) -> DataFrame:
    """What ``user`` reads of ``source``, a usage table, after each sync run.

    The restricted ``view`` is made once; the runs are then committed to ``store``, whose
    published tables (``config``) the view reads. Runs whose reads are stored stay as they are.
    """
    spark = store.spark
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {restricted_view_sql(spark, source, config, 'workspace_id')}")
    store.ensure(READS, READS_SCHEMA, comment="What one user read after each sync run")

    def read(run_id: int) -> None:
        if not store.read(READS).where(F.col("run_id") == run_id).isEmpty():
            return
        with session_user(spark, user):
            seen = spark.table(view).groupBy("workspace_id", "workspace_name").agg(
                F.count("*").alias("n_records"), F.sum("usage_quantity").alias("total_quantity"))
            store.append(READS, seen.select(F.lit(run_id).cast("long").alias("run_id"), "*"))

    sync_history(store, listing, export, after_run=read)
    return store.read(READS)


def stale_views(spark: SparkSession, earlier: DataFrame, columns: DataFrame, source_catalog: str = "ops",
                dest: str = "bu", excluded: Iterable[str] = DEFAULT_EXCLUDED, drop: bool = False) -> DataFrame:
    """Views of an ``earlier`` manifest whose table a mirror of ``columns`` no longer covers.

    ``reason`` is ``dropped`` if the table is no longer listed at all, else ``excluded``.
    A view whose refresh merely failed is not stale. The views stay unless ``drop`` is set.
    """
    covered = classify_tables(columns, source_catalog, excluded, dest).select("table_schema", "table_name")
    listed = columns.where(F.col("table_catalog") == source_catalog).select(
        "table_schema", "table_name", F.lit(True).alias("listed")).distinct()
    stale = materialize(
        earlier.where("action <> 'refused'").join(covered, ["table_schema", "table_name"], "left_anti")
        .join(listed, ["table_schema", "table_name"], "left")
        .select("view_schema", "view_name", "table_schema", "table_name",
                F.when(F.col("listed"), "excluded").otherwise("dropped").alias("reason")))
    if drop:
        for v in stale.collect():
            spark.sql(f"DROP VIEW IF EXISTS {quote(v.view_schema)}.{quote(v.view_name)}")
    return stale
