"""Tenant listings typed into the aws or azure tenant schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantscope.functions.schema import require_schema
from tenantscope.sources.schemas import TENANT_VARIANTS


def variant_schema(variant: str) -> T.StructType:
    try:
        return TENANT_VARIANTS[variant]
    except KeyError:
        raise ValueError(f"unknown tenant variant {variant!r}; expected one of {sorted(TENANT_VARIANTS)}")


def shape_tenants(records: DataFrame, variant: str) -> DataFrame:
    """Project tenant records onto the chosen variant's columns.

    Fields the records lack become typed nulls, extra fields are dropped and
    values are cast to the declared types; the result is schema-checked.
    """
    schema = variant_schema(variant)
    present = set(records.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return require_schema(records.select(*cols), schema)


def read_tenants(spark: SparkSession, path: str, variant: str, fmt: str = "parquet") -> DataFrame:
    """Read a tenant export with the variant's schema declared on read (JSON or Parquet)."""
    schema = variant_schema(variant)
    df = spark.read.schema(schema).format(fmt).load(path)
    return require_schema(df, schema)
