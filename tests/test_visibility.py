"""Row visibility on hand-built tenants, grants, memberships and facts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenantscope import jobs
from tenantscope.operators.access import entitled_tenants, filter_entitled, restrict, tenant_labels
from tenantscope.operators.grants import combine_grants, granted_tenant_ids, held_by
from tenantscope.operators.membership import caller_identities, membership_closure
from tenantscope.plans import reports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def case(spark):
    tenants = spark.createDataFrame(
        [(1, "alpha-old", 100), (1, "alpha", 200), (2, "beta", 100), (4, "gamma", 100)],
        "workspace_id bigint, workspace_name string, creation_time bigint")
    synced = spark.createDataFrame(
        [(1, "ann"), (1, "analysts"), (2, "svc-etl"), (4, None)], "workspace_id bigint, identity_name string")
    manual = spark.createDataFrame(
        [("3", "analysts"), ("3", "analysts"), ("oops", "analysts"), ("004", "analysts"), (None, "analysts")],
        "workspace_id string, identity_name string")
    members = spark.createDataFrame(
        [("ann", "analysts"), ("bo", "interns"), ("interns", "analysts"), ("analysts", "interns"),
         ("root-admin", "admins")], "member string, group_name string")
    facts = spark.createDataFrame(
        [(10, "1"), (11, "1"), (12, "2"), (13, "3"), (14, "4"), (15, None)], "id int, workspace_id string")
    return dict(labels=tenant_labels(tenants), grants=combine_grants(synced, manual), members=members,
                facts=facts)


def visible(case, caller, facts=None):
    facts = case["facts"] if facts is None else facts
    ids = caller_identities(case["members"], caller)
    rows = restrict(facts, entitled_tenants(case["grants"], ids, case["labels"]))
    return sorted((r.id, r.workspace_name) for r in rows.collect())


ANN = [(10, "alpha"), (11, "alpha"), (13, None)]


@pytest.mark.parametrize("caller,expected", [
    ("ann", ANN),            # two grants do not duplicate rows; newest name; unlabelled tenant kept
    ("bo", ANN),             # nested groups with a cycle
    ("svc-etl", [(12, "beta")]),
    ("ANN", []),             # names are case-sensitive
    ("nobody", []),          # default is deny
    ("root-admin", []),      # no admin bypass
])
def test_visibility(case, caller, expected):
    assert visible(case, caller) == expected


def test_bigint_fact_key_gives_the_same_rows(case):
    facts = case["facts"].withColumn("workspace_id", F.col("workspace_id").cast("bigint"))
    assert visible(case, "ann", facts) == ANN
    assert visible(case, "bo", facts) == ANN


def test_restricted_columns_label_first(case):
    ids = caller_identities(case["members"], "ann")
    rows = restrict(case["facts"], entitled_tenants(case["grants"], ids, case["labels"]))
    assert rows.columns == ["workspace_name", "id", "workspace_id"]


def test_source_label_column_is_renamed(spark, case):
    facts = case["facts"].withColumn("Workspace_Name", F.lit("src"))
    ids = caller_identities(case["members"], "ann")
    rows = restrict(facts, entitled_tenants(case["grants"], ids, case["labels"]))
    assert rows.columns == ["workspace_name", "id", "workspace_id", "source_workspace_name"]


def test_view_is_sub_bag_and_grants_only_add(spark, case):
    facts = case["facts"].unionByName(case["facts"])  # repeated rows stay repeated
    ids = caller_identities(case["members"], "ann")
    base = sorted(r.id for r in filter_entitled(facts, granted_tenant_ids(held_by(case["grants"], ids)))
                  .collect())
    assert base == sorted([10, 10, 11, 11, 13, 13])
    more = case["grants"].unionByName(spark.createDataFrame([("2", "ann", "manual")], case["grants"].schema))
    doubled = case["grants"].unionByName(case["grants"])
    wider = sorted(r.id for r in filter_entitled(facts, granted_tenant_ids(held_by(more, ids))).collect())
    same = sorted(r.id for r in filter_entitled(facts, granted_tenant_ids(held_by(doubled, ids))).collect())
    assert set(base) <= set(wider) and sorted(wider) == sorted(base + [12, 12])
    assert same == base


def test_closure_depths_and_cycles(spark, case):
    rows = {(r.principal, r.identity_name): r.depth
            for r in membership_closure(case["members"]).collect()}
    assert rows[("bo", "bo")] == 0
    assert rows[("bo", "interns")] == 1
    assert rows[("bo", "analysts")] == 2
    assert rows[("analysts", "analysts")] == 0   # a cycle never lowers or repeats a pair
    assert ("ann", "admins") not in rows
    ids = {r.identity_name: r.depth for r in caller_identities(case["members"], "stranger").collect()}
    assert ids == {"stranger": 0}


def test_grants_changed_in_the_files_show_in_the_same_session(spark, work_dir):
    """Another application adds and revokes a grant between two reads."""
    root = data_dir("sf0.001")
    for name in ("workspaces", "assignment_export", "group_members"):
        os.symlink(f"{root}/{name}.parquet", f"{work_dir}/{name}.parquet")
    tenant = str(spark.read.parquet(f"{root}/workspaces.parquet").first()["workspace_id"])

    def visible_with(grants):
        pd.DataFrame(grants, columns=["workspace_id", "identity_name"], dtype="string").to_parquet(f"{work_dir}/manual_grants.parquet")
        return [str(r.workspace_id) for r in jobs.caller_visible_tenants(spark, work_dir, caller="new@example.com").collect()]
    assert visible_with([("1", "someone")]) == []
    assert visible_with([(tenant, "new@example.com")]) == [tenant]
    assert visible_with([("1", "someone")]) == []


def test_the_largest_quantity_has_a_cost(spark):
    rows = spark.sql("""SELECT 'a' AS workspace_name, 'sku' AS sku_name, DATE'2026-07-02' AS usage_date,
        TIMESTAMP'2026-07-02 01:00:00' AS usage_start_time, CAST(999999999999999999.999999 AS DECIMAL(24,6)) AS usage_quantity""")
    prices = spark.sql("""SELECT 'sku' AS sku_name, 'USD' AS currency_code, TIMESTAMP'2026-07-01 00:00:00' AS price_start_time,
        CAST(NULL AS TIMESTAMP) AS price_end_time, CAST(999999999999.999999 AS DECIMAL(18,6)) AS unit_price""")
    cost = reports.usage_cost_by_tenant_month(rows, prices).first()
    assert abs(cost["total_cost"] / 1e30 - 1) < 1e-9 and cost["n_records"] == 1
