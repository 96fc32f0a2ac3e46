"""Readers see only their own tenants' parts of nested tables. All names and ids are made up."""

import pytest

from tenantscope.plans import nested_views, publish
from tenantscope.sinks.store import TableStore
from tenantscope.sources.schemas import CLOSURE, LISTING, MANUAL_GRANTS, SYNCED_GRANTS

TABLE = ("id int, parts array<struct<workspace_id: bigint, n: int>>, main struct<Workspace_ID: string, n: int>, "
         "deep struct<note: string, more: array<struct<workspace_id: bigint, tags: array<string>>>>")


def test_nothing_of_another_tenant_shows(spark, work_dir):
    store = TableStore(spark, work_dir)
    tables = {"synced": ("synced_grants", SYNCED_GRANTS, [(1, "a", "staff", "group", None, None)]),
              "manual": ("manual_grants", MANUAL_GRANTS, [("3", "ann"), ("04", "ann"), (None, "ann"), ("5", "bo")]),
              "closure": ("membership_closure", CLOSURE, [("ann", "ann", 0), ("ann", "staff", 1)]), "tenants": ("tenants", LISTING, [])}
    for name, schema, rows in tables.values():
        store.replace(name, spark.createDataFrame(rows, schema), schema)
    config = publish.publish_config(store, "nested_test", {role: t[0] for role, t in tables.items()})
    rows = [
        (1, [(1, 10), (2, 20), (3, 30), (None, 40), None], ("1", 7), ("x", [(2, ["secret"]), (3, ["own"])])),
        (2, [(2, 20)], ("2", 7), ("x", [(5, ["secret"])])),
        (3, [(4, 20)], ("03", 7), None),
        (4, None, ("3", 8), ("y", None)),
        (5, [], None, ("z", [(1, None)])),
        (6, None, None, None),
    ]
    store.replace("t", spark.createDataFrame(rows, TABLE))
    nested_views.publish_nested_view(spark, store.table("t"), "nested_test.v_t", config)

    def read(user):
        with publish.session_user(spark, user):
            return {r.id: r.asDict(recursive=True) for r in spark.table("nested_test.v_t").collect()}
    ann = read("ann")
    assert ann == {
        1: {"id": 1, "parts": [{"workspace_id": 1, "n": 10}, {"workspace_id": 3, "n": 30}], "main": {"Workspace_ID": "1", "n": 7},
            "deep": {"note": "x", "more": [{"workspace_id": 3, "tags": ["own"]}]}},
        4: {"id": 4, "parts": None, "main": {"Workspace_ID": "3", "n": 8}, "deep": {"note": "y", "more": None}},
        5: {"id": 5, "parts": [], "main": None, "deep": {"note": "z", "more": [{"workspace_id": 1, "tags": None}]}}}
    assert read("nobody") == {} and set(read("bo")) == {2}

    store.append("manual_grants", spark.createDataFrame([("2", "ann")], MANUAL_GRANTS))  # shows without publishing again
    more = read("ann")
    assert set(more) == {1, 2, 4, 5} and [p["n"] for p in more[1]["parts"]] == [10, 20, 30]


def test_other_places_of_the_key_are_refused(spark, work_dir):
    store = TableStore(spark, work_dir)
    for i, ddl in enumerate(["workspace_id long, s struct<workspace_id: long>", "n int", "m map<string, struct<workspace_id: long>>"]):
        store.replace(f"t{i}", spark.createDataFrame([], ddl))
        with pytest.raises(nested_views.UnsupportedKeyError):
            nested_views.publish_nested_view(spark, store.table(f"t{i}"), "default.v_refused", {})
