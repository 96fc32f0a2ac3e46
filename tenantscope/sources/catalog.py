"""The source catalog's column listing: tables, exclusions and classification.

Discovery works from a column listing (``table_catalog, table_schema,
table_name, table_type, column_name, ordinal_position, data_type``), as an
``information_schema.columns`` export or :func:`session_column_listing`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.sources.schemas import CATALOG_COLUMNS

# Schemas that are never mirrored: the catalog's own metadata and the default.
ALWAYS_EXCLUDED = ("information_schema", "default")
DEFAULT_EXCLUDED = frozenset({"__internal_logging"})

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col):
    """Lower-case ASCII letters only, so matching ignores ASCII case exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


def list_tables(columns: DataFrame, source_catalog: str = "ops") -> DataFrame:
    """One row per (table_schema, table_name) of the source catalog."""
    return (columns.where(F.col("table_catalog") == F.lit(source_catalog))
            .groupBy("table_schema", "table_name")
            .agg(F.max("table_type").alias("table_type"),
                 F.count_distinct("column_name").alias("n_columns")))


def exclude_schemas(tables: DataFrame, excluded: Iterable[str] = DEFAULT_EXCLUDED,
                    dest: str = "bu") -> DataFrame:
    """Drop tables in metadata, default, configured and mirror-owned schemas."""
    skip = sorted(set(ALWAYS_EXCLUDED) | set(excluded))
    s = F.col("table_schema")
    return tables.where(~s.isin(skip) & ~s.startswith(f"{dest}_"))


# A struct type string declaring a field named workspace_id at any depth.
_NESTED_TENANT_FIELD = r"(?i)[<,]\s*`?workspace_id`?\s*:"


def classify_tables(columns: DataFrame, source_catalog: str = "ops",
                    excluded: Iterable[str] = DEFAULT_EXCLUDED, dest: str = "bu",
                    key: str = "workspace_id", label: str = "workspace_name") -> DataFrame:
    """Mark each mirrored table ``scoped``, ``global`` or ``refused``.

    Scoped tables have a top-level column named like ``key`` ignoring ASCII
    case. A table whose key exists only inside a struct is refused, so it is
    never published unfiltered. Everything else is global.
    """
    kept = exclude_schemas(list_tables(columns, source_catalog), excluded, dest).select(
        "table_schema", "table_name")
    cols = (columns.where(F.col("table_catalog") == F.lit(source_catalog))
            .select("table_schema", "table_name", "column_name", "ordinal_position", "data_type")
            .distinct()
            .join(kept, ["table_schema", "table_name"], "left_semi"))
    is_key = ascii_lower("column_name") == F.lit(key.lower())
    nested = F.lower(F.col("data_type")).contains("struct<") & F.col("data_type").rlike(
        _NESTED_TENANT_FIELD.replace("workspace_id", key))
    per_table = cols.groupBy("table_schema", "table_name").agg(
        F.min(F.when(is_key, F.struct("ordinal_position", "column_name", "data_type"))).alias("_k"),
        F.max(nested).alias("_nested"),
        F.max(ascii_lower("column_name") == F.lit(label.lower())).alias("_label"),
    )
    kind = (F.when(F.col("_k").isNotNull(), "scoped")
            .when(F.col("_nested"), "refused").otherwise("global"))
    return kept.join(per_table, ["table_schema", "table_name"], "left").select(
        "table_schema", "table_name", kind.alias("kind"),
        F.col("_k.column_name").alias("tenant_column"),
        F.col("_k.data_type").alias("tenant_type"),
        (F.col("_k").isNotNull() & F.coalesce(F.col("_label"), F.lit(False))).alias("renames_label"),
    )


def session_column_listing(spark: SparkSession, source_catalog: str) -> DataFrame:
    """The present columns of a source catalog, shaped like ``information_schema.columns``.

    The session catalog holds its schemas as databases ``<source_catalog>_<schema>``.
    Only table and column names cross to the driver; temporary views, which
    the catalog lists alongside tables, are left out.
    """
    prefix = f"{source_catalog}_"
    rows = []
    for db in (d.name for d in spark.catalog.listDatabases() if d.name.startswith(prefix)):
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            kind = "VIEW" if t.tableType == "VIEW" else "MANAGED"
            for pos, c in enumerate(spark.catalog.listColumns(f"`{db}`.`{t.name}`"), start=1):
                rows.append((source_catalog, db.removeprefix(prefix), t.name, kind, c.name, pos, c.dataType))
    return spark.createDataFrame(rows, CATALOG_COLUMNS)
