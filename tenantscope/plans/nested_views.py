"""Views of tables whose tenant ids lie inside structs and arrays.

Such a row can belong to several tenants, so it cannot be shown or hidden as a whole. A
reader sees only the parts of its own tenants: of an array the elements, of a struct all
or nothing. Rows without any such part are left out.

The reader's tenants are looked up in one value: their ids, dealt to ``BUCKETS`` short
lists by hash. So rows are neither multiplied nor shuffled, however long their arrays are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tenantscope.plans.publish import ENTITLED_IDS_SQL
from tenantscope.sinks.store import quote

BUCKETS = 1024
LOOKUP = "_own_tenants"

LOOKUP_SQL = """
SELECT transform(array_sort(collect_list(struct(b.id, coalesce(t.ids, array()) AS ids))), x -> x.ids)
FROM range({buckets}) AS b LEFT JOIN (
  SELECT pmod(xxhash64(workspace_id), {buckets}) AS bucket, collect_list(workspace_id) AS ids
  FROM ({entitled}) AS e GROUP BY 1) AS t ON t.bucket = b.id
"""


class UnsupportedKeyError(ValueError):
    """A tenant id lies where parts cannot be told apart: at the top level or in a map."""


def holds_key(kind: T.DataType, key: str) -> bool:
    """Whether a struct inside ``kind`` has a field named ``key``, ignoring case."""
    if isinstance(kind, T.StructType):
        return any(f.name.lower() == key or holds_key(f.dataType, key) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return holds_key(kind.elementType, key)
    if isinstance(kind, T.MapType) and (holds_key(kind.keyType, key) or holds_key(kind.valueType, key)):
        raise UnsupportedKeyError(f"{key} lies inside a map")
    return False


def _is_own(value: str, kind: T.DataType) -> str:
    """SQL for whether ``value`` is an id of one of the reader's tenants; text must be the id's usual form."""
    if isinstance(kind, T.StringType):
        return f"({_is_own(f'TRY_CAST({value} AS BIGINT)', T.LongType())} AND CAST(TRY_CAST({value} AS BIGINT) AS STRING) = {value})"
    number = f"CAST({value} AS BIGINT)"
    return f"coalesce(array_contains({LOOKUP}[CAST(pmod(xxhash64({number}), {BUCKETS}) AS INT)], {number}), false)"


def own_parts(value: str, kind: T.DataType, key: str, depth: int = 0) -> str:
    """SQL for what the reader sees of ``value``: null for a struct of another tenant."""
    if not holds_key(kind, key):
        return value
    if isinstance(kind, T.ArrayType):
        x = f"x{depth}"
        return f"filter(transform({value}, {x} -> {own_parts(x, kind.elementType, key, depth + 1)}), {x} -> {x} IS NOT NULL)"
    fields = ", ".join(f"'{f.name}', {own_parts(f'{value}.{quote(f.name)}', f.dataType, key, depth)}" for f in kind.fields)
    seen = " AND ".join([f"{value} IS NOT NULL"] + [_is_own(f"{value}.{quote(f.name)}", f.dataType) for f in kind.fields if f.name.lower() == key])
    return f"CASE WHEN {seen} THEN named_struct({fields}) END"


def _any_own(value: str, kind: T.DataType, key: str, depth: int = 0) -> str:
    """SQL for whether anything with a tenant id is left of what ``own_parts`` made of ``value``."""
    if isinstance(kind, T.ArrayType):
        x = f"x{depth}"
        return f"coalesce(exists({value}, {x} -> {_any_own(x, kind.elementType, key, depth + 1)}), false)"
    if any(f.name.lower() == key for f in kind.fields):
        return f"{value} IS NOT NULL"
    inner = [_any_own(f"{value}.{quote(f.name)}", f.dataType, key, depth) for f in kind.fields if holds_key(f.dataType, key)]
    return f"({' OR '.join(inner)})"


def publish_nested_view(spark: SparkSession, source: str, view: str, config: dict[str, str], key: str = "workspace_id") -> None:
    """Make ``view`` show each reader its own parts of the table ``source``.

    ``config`` names the stored grants and memberships, which are read at query time.
    Columns without tenant ids are shown with every row that is. Null ids belong to nobody.
    """
    schema = spark.table(source).schema
    if any(f.name.lower() == key for f in schema.fields) or not holds_key(schema, key):
        raise UnsupportedKeyError(f"{source} has no {key} inside its columns, or has one of its own")
    nested = [f for f in schema.fields if holds_key(f.dataType, key)]
    columns = ", ".join(f"{own_parts(quote(f.name), f.dataType, key)} AS {quote(f.name)}" for f in schema.fields)
    lookup = LOOKUP_SQL.format(buckets=BUCKETS, entitled=ENTITLED_IDS_SQL.format(**config))
    kept = " OR ".join(_any_own(quote(f.name), f.dataType, key) for f in nested)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM (SELECT {columns} FROM (SELECT *, ({lookup}) AS {LOOKUP} FROM {source})) WHERE {kept}")
