"""Schema equality for writes: names, order and types count; nullability does not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """A DataFrame's schema differs from the declared one."""


def _strip(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip(dt.keyType), _strip(dt.valueType), True)
    return dt


def same_shape(a: T.StructType, b: T.StructType) -> bool:
    return _strip(a) == _strip(b)


def require_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` unchanged, or raise if its schema differs from ``schema``."""
    if not same_shape(df.schema, schema):
        raise SchemaMismatchError(
            f"schema mismatch:\n expected {schema.simpleString()}\n got      {df.schema.simpleString()}"
        )
    return df
