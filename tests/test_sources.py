"""Typed tenant records, batch unions, catalog classification and id parsing."""

import pytest
from pyspark.sql import functions as F

from tenantscope.functions.ids import is_canonical_id, parse_canonical_id
from tenantscope.functions.schema import SchemaMismatchError, require_schema
from tenantscope.operators.grants import grant_summary
from tenantscope.sinks.store import stage_view
from tenantscope.sources.assignments import union_batches
from tenantscope.sources.catalog import classify_tables
from tenantscope.sources.files import scan_table
from tenantscope.sources.schemas import AWS_TENANT, AZURE_TENANT, CATALOG_COLUMNS
from tenantscope.sources.tenants import read_tenants, shape_tenants


def test_canonical_ids(spark):
    texts = ["42", "-5", "0", "0042", " 42", "42 ", "+42", "-0", "oops", None, "9223372036854775808", "4.2e1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.ok, r.v) for r in df.select("t", is_canonical_id("t").alias("ok"),
                                                parse_canonical_id("t").alias("v")).collect()}
    assert got["42"] == (True, 42) and got["-5"] == (True, -5) and got["0"] == (True, 0)
    for bad in ["0042", " 42", "42 ", "+42", "-0", "oops", "9223372036854775808", "4.2e1"]:
        assert got[bad] == (False, None), bad
    assert got[None] == (False, None)


@pytest.mark.parametrize("variant,schema", [("aws", AWS_TENANT), ("azure", AZURE_TENANT)])
def test_shape_tenants_fills_and_drops(spark, variant, schema):
    records = spark.createDataFrame(
        [(7, "alpha ", "AWS-ONLY", '{"a": 1}', "extra")],
        "workspace_id bigint, workspace_name string, aws_region string, azure_workspace_info string, junk string")
    out = shape_tenants(records, variant)
    assert out.columns == schema.fieldNames()
    row = out.first().asDict()
    assert row["workspace_id"] == 7 and row["workspace_name"] == "alpha "   # values unchanged
    assert row.get("aws_region") in (None, "AWS-ONLY")
    if variant == "azure":
        assert row["azure_workspace_info"] == '{"a": 1}' and row["location"] is None
    assert "junk" not in out.columns


def test_read_tenants_declares_schema_on_read(spark, work_dir):
    path = f"{work_dir}/tenants.json"
    spark.createDataFrame([(1, "a", "x")], "workspace_id bigint, workspace_name string, other string") \
        .write.json(path)
    out = read_tenants(spark, path, "azure", fmt="json")
    assert out.columns == AZURE_TENANT.fieldNames() and out.count() == 1
    with pytest.raises(ValueError):
        read_tenants(spark, path, "gcp", fmt="json")


def test_require_schema_checks_order_and_types(spark):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    require_schema(df, df.schema)
    with pytest.raises(SchemaMismatchError):
        require_schema(df.select("v", "k"), df.schema)
    with pytest.raises(SchemaMismatchError):
        require_schema(df.select(F.col("k").cast("int"), "v"), df.schema)


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "workspace_id bigint, error string")
    b = spark.createDataFrame([("y", 2)], "error string, workspace_id bigint")
    c = spark.createDataFrame([(3,)], "workspace_id bigint")
    got = sorted((r.workspace_id, r.error) for r in union_batches([a, b, c]).collect())
    assert got == [(1, "x"), (2, "y"), (3, None)]


def test_scan_table_and_stage_view(spark, work_dir):
    df = spark.createDataFrame([(1,)], "x int")
    df.write.parquet(f"{work_dir}/t")
    assert scan_table(spark, f"{work_dir}/t").count() == 1
    stage_view(df, "staged_for_sql")
    assert scan_table(spark, "staged_for_sql").count() == 1


def test_grant_summary_nulls_and_exact_names(spark):
    manual = spark.createDataFrame(
        [("1", "b"), ("1", "a"), ("1", "a"), ("1", "A"), ("1", "a "), ("2", None), (None, "z")],
        "workspace_id string, identity_name string")
    got = {r.workspace_id: r.identity_name for r in grant_summary(manual).collect()}
    assert got == {"1": ["A", "a", "a ", "b"], "2": [], None: ["z"]}


def test_classify_tables(spark):
    rows = [
        ("ops", "s", "plain", "MANAGED", "Workspace_Id", 2, "bigint"),
        ("ops", "s", "plain", "MANAGED", "workspace_NAME", 1, "string"),
        ("ops", "s", "nested", "MANAGED", "meta", 1, "struct<inner:struct<WORKSPACE_ID:bigint>>"),
        ("ops", "s", "longer", "MANAGED", "provider_workspace_id", 1, "bigint"),
        ("ops", "s", "longer_nested", "MANAGED", "meta", 1, "struct<provider_workspace_id:bigint>"),
        ("ops", "default", "d", "MANAGED", "workspace_id", 1, "bigint"),
        ("ops", "bu_s", "v_plain", "VIEW", "workspace_id", 1, "bigint"),
        ("other", "s", "elsewhere", "MANAGED", "workspace_id", 1, "bigint"),
    ]
    got = {r.table_name: (r.kind, r.tenant_column, r.renames_label)
           for r in classify_tables(spark.createDataFrame(rows, CATALOG_COLUMNS)).collect()}
    assert got == {"plain": ("scoped", "Workspace_Id", True), "nested": ("refused", None, False),
                   "longer": ("global", None, False), "longer_nested": ("global", None, False)}
