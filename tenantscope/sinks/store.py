"""The library's own tables: ordinary Parquet tables of the session's catalog, kept in one folder.

All writes go through Spark's writer. Tables that are updated in place are split into
partitions by their key; an update then overwrites only the partitions it touches, and
Spark replaces those when the whole write has succeeded. Other tables are replaced as a
whole, from rows computed beforehand, so a failing computation leaves them as they were.
One writer per table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantscope.functions.schema import require_schema
from tenantscope.operators.merge import merge_rows, require_unique_keys
from tenantscope.session import materialize

PART = "part"  # the partition column, which readers of a table do not see


def hashed(*keys: str, parts: int = 16) -> Column:
    """Rows split evenly by ``keys``, for tables whose updates may touch any key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string")


def by_day(time: str) -> Column:
    """Rows split by day, for tables whose updates touch few days."""
    return F.date_format(time, "yyyy-MM-dd")


class TableStore:
    """The tables in the folder ``root``; every object for one folder sees the same tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "tables_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(self.database)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """The table's full name, for SQL."""
        return f"{quote(self.database)}.{quote(name)}"

    def exists(self, name: str) -> bool:
        """Whether the table is there; one written by an earlier session is entered in this session's catalog."""
        if self.spark.catalog.tableExists(self.table(name)):
            return True
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return False
        self.spark.catalog.createTable(self.table(name), path=self.path(name), source="parquet")
        if self._in_parts(name):
            self.spark.catalog.recoverPartitions(self.table(name))
        return True

    def _in_parts(self, name: str) -> bool:
        return PART in self.spark.table(self.table(name)).columns

    def ensure(self, name: str, schema: T.StructType, comment: str | None = None, in_parts: bool = False) -> bool:
        """Create ``name`` empty with ``schema`` if absent; True when created."""
        if self.exists(name):
            return False
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        parts = f", {quote(PART)} string) USING parquet PARTITIONED BY ({quote(PART)})" if in_parts else ") USING parquet"
        note = f" COMMENT {literal(comment)}" if comment else ""
        self.spark.sql(f"CREATE TABLE {self.table(name)} ({columns}{parts} LOCATION {literal(self.path(name))}{note}")
        return True

    def comment(self, name: str) -> str | None:
        return self.spark.catalog.getTable(self.table(name)).description if self.exists(name) else None

    # -- reads ------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return self.spark.table(self.table(name)).drop(PART)

    def read_parts(self, name: str, like: DataFrame, part: Column) -> DataFrame:
        """The rows in those partitions into which any row of ``like`` falls."""
        touched = [r[0] for r in like.select(part.alias(PART)).distinct().collect()]
        return self.spark.table(self.table(name)).where(F.col(PART).isin(touched)).drop(PART)

    # -- writes -----------------------------------------------------------
    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None, comment: str | None = None) -> None:
        """Replace the whole table with ``df``, checked against ``schema``; create it if absent."""
        require_schema(df, schema or (self.read(name).schema if self.exists(name) else df.schema))
        rows = materialize(df)
        self.ensure(name, schema or df.schema, comment)
        rows.write.insertInto(self.table(name), overwrite=True)

    def append(self, name: str, df: DataFrame) -> None:
        """Add ``df``'s rows; earlier rows are kept."""
        require_schema(df, self.read(name).schema).write.insertInto(self.table(name))

    def append_parts(self, name: str, df: DataFrame, part: Column, options: dict[str, str] | None = None) -> None:
        """Add ``df``'s rows to a table in parts, as new files written with the given Parquet ``options``."""
        rows = require_schema(df, self.read(name).schema).withColumn(PART, part)
        rows.write.mode("append").options(**(options or {})).partitionBy(PART).parquet(self.path(name))
        self.spark.catalog.recoverPartitions(self.table(name))
        self.spark.catalog.refreshTable(self.table(name))

    def replace_parts(self, name: str, df: DataFrame, part: Column, emptied: DataFrame | None = None) -> None:
        """Replace the partitions into which rows of ``df`` fall; ``df`` may read the table itself.

        ``emptied`` holds the values of ``part`` whose partitions are left without rows.
        Rows are gathered by partition first: otherwise every task writes a file into each
        partition, and the number of files grows with tasks times partitions.
        """
        rows = require_schema(df, self.read(name).schema).withColumn(PART, part).hint("rebalance", F.col(PART))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self.path(name)))
        self.spark.catalog.recoverPartitions(self.table(name))
        self.spark.catalog.refreshTable(self.table(name))
        if emptied is not None:
            values = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in df.schema.fields)
            for (value,) in emptied.collect():
                self.spark.sql(f"INSERT OVERWRITE {self.table(name)} PARTITION ({quote(PART)} = {literal(value)}) SELECT {values} WHERE FALSE")

    def upsert(self, name: str, source: DataFrame, keys: Sequence[str], part: Column) -> None:
        """Upsert ``source`` on ``keys`` (see ``merge_rows``); ``part`` must follow from the keys."""
        rows = materialize(require_schema(source, self.read(name).schema))
        require_unique_keys(rows, keys)
        self.replace_parts(name, merge_rows(self.read_parts(name, rows, part), rows, keys, check_keys=False), part)

    # -- catalog ----------------------------------------------------------
    def lay_over(self, name: str, path: str, schema: T.StructType) -> None:
        """Make ``name`` the table of the Parquet files in ``path``; it is empty while there are none."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")  # only the entry: the files of such tables stay
        self.spark.catalog.createTable(self.table(name), path=path, source="parquet", schema=schema)

    def publish(self, name: str, database: str) -> str:
        """Show the table as ```database`.`name```, a view that follows every later write."""
        columns = ", ".join(map(quote, self.read(name).columns))
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(database)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote(database)}.{quote(name)} AS SELECT {columns} FROM {self.table(name)}")
        return f"{database}.{name}"


def stage_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` for SQL in this session (a temporary view) and return it."""
    df.createOrReplaceTempView(name)
    return df


def quote(identifier: str) -> str:
    """Quote one SQL identifier with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote one SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
