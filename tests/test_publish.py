"""Mirroring a catalog as restricted and pass-through views."""

from decimal import Decimal

from tenantscope import jobs
from tenantscope.operators.access import entitled_tenants, restrict, tenant_labels
from tenantscope.operators.grants import combine_grants
from tenantscope.operators.membership import caller_identities, membership_closure
from tenantscope.plans import publish
from tenantscope.sinks.store import TableStore
from tenantscope.sources.catalog import session_column_listing
from tenantscope.sources.schemas import CATALOG_COLUMNS, CLOSURE, LISTING, MANUAL_GRANTS, SYNCED_GRANTS
from tests.test_sync import export, listing, user


def _tenants(spark):
    rows = []
    for ws, name, t in [(1, "alpha", 200), (2, "beta", 100)]:
        d = dict.fromkeys(LISTING.fieldNames())
        d.update(workspace_id=ws, run_id=1, workspace_name=name, creation_time=t, account_id="a",
                 cloud="aws", workspace_status="RUNNING")
        rows.append(tuple(d[f] for f in LISTING.fieldNames()))
    return spark.createDataFrame(rows, LISTING)


def test_mirror_catalog(spark, work_dir):
    cat = "mirrortest"
    tables = {
        ("billing", "usage"): "workspace_id bigint, amount int",
        ("billing", "prices"): "sku string, price double",
        ("audit", "log"): "WORKSPACE_ID bigint, action string",
        ("audit", "names"): "workspace_id bigint, workspace_name string, n int",
        ("audit", "nested"): "meta struct<workspace_id: bigint>, n int",
        ("default", "t"): "workspace_id bigint",
        ("__internal_logging", "spans"): "workspace_id bigint",
    }
    listing_rows = []
    for (schema, table), ddl in tables.items():
        db = f"{cat}_{schema}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}`")
        data = {"usage": [(1, 5), (2, 7), (3, 9), (None, 1)], "log": [(1, "read"), (2, "write")],
                "names": [(1, "src-name", 3)], "prices": [("s", 1.0)]}.get(table, [])
        df = spark.createDataFrame(data, ddl)
        df.write.mode("overwrite").saveAsTable(f"`{db}`.`{table}`")
        for pos, f in enumerate(df.schema.fields, start=1):
            listing_rows.append((cat, schema, table, "MANAGED", f.name, pos, f.dataType.simpleString()))
    listing_rows.append(listing_rows[0])   # a repeated listing row changes nothing
    columns = spark.createDataFrame(listing_rows, CATALOG_COLUMNS)

    members = spark.createDataFrame([("ann", "analysts")], "member string, group_name string")
    synced = spark.createDataFrame([(1, "alpha", "analysts", "group", ["USER"], "A")], SYNCED_GRANTS)
    manual = spark.createDataFrame([("3", "ann")], MANUAL_GRANTS)
    store = TableStore(spark, work_dir)
    store.replace("synced_grants", synced, SYNCED_GRANTS)
    store.replace("manual_grants", manual, MANUAL_GRANTS)
    store.replace("membership_closure", membership_closure(members).select(*CLOSURE.fieldNames()), CLOSURE)
    store.replace("tenants", _tenants(spark), LISTING)
    config = publish.publish_config(store, "mirrortest_config", {
        "synced": "synced_grants", "manual": "manual_grants", "closure": "membership_closure",
        "tenants": "tenants"})

    manifest = {(r.table_schema, r.table_name): r for r in
                publish.mirror_catalog(spark, columns, config, source_catalog=cat, dest="mt").collect()}
    assert set(manifest) == {("billing", "usage"), ("billing", "prices"), ("audit", "log"),
                             ("audit", "names"), ("audit", "nested")}
    assert manifest[("billing", "usage")].action == "restricted"
    assert manifest[("billing", "prices")].action == "passthrough"
    assert manifest[("audit", "log")].action == "restricted"
    assert manifest[("audit", "nested")].action == "refused"
    assert manifest[("audit", "nested")].status == "not_published"
    assert all(r.status == "created" for k, r in manifest.items() if k != ("audit", "nested"))
    assert not spark.catalog.tableExists("mt_audit.v_nested")

    assert spark.table("mt_audit.v_names").columns == [
        "workspace_name", "workspace_id", "source_workspace_name", "n"]
    with publish.session_user(spark, "ann"):
        usage = sorted(((r.workspace_id, r.workspace_name) for r in spark.table("mt_billing.v_usage").collect()))
        logs = sorted(r.action for r in spark.table("mt_audit.v_log").collect())
    assert usage == [(1, "alpha"), (3, None)]   # tenant 3 was never listed, so it has no name
    assert logs == ["read"]
    with publish.session_user(spark, "nobody"):
        assert spark.table("mt_billing.v_usage").count() == 0
        assert spark.table("mt_billing.v_prices").count() == 1

    # The DataFrame form gives the same rows as the view.
    labels = tenant_labels(_tenants(spark))
    grants = combine_grants(synced, manual)
    frame = restrict(spark.table(f"`{cat}_billing`.`usage`"),
                     entitled_tenants(grants, caller_identities(members, "ann"), labels))
    assert sorted((r.workspace_id, r.workspace_name) for r in frame.collect()) == usage

    # A grant committed by any store object shows without a further call.
    TableStore(spark, work_dir).append("manual_grants", spark.createDataFrame([("2", "ann")], MANUAL_GRANTS))
    with publish.session_user(spark, "ann"):
        ids = sorted(r.workspace_id for r in spark.table("mt_billing.v_usage").collect())
    assert ids == [1, 2, 3]

    # Prices gain a tenant column and logs lose theirs into a struct: neither stays open.
    spark.sql("DROP TABLE mirrortest_billing.prices")
    spark.createDataFrame([("2", 1.0), ("02", 2.0), ("x", 3.0)], "Workspace_ID string, price double").write.saveAsTable("mirrortest_billing.prices")
    spark.sql("DROP TABLE mirrortest_audit.log")
    spark.createDataFrame([], "meta struct<workspace_id: bigint>").write.saveAsTable("mirrortest_audit.log")
    again = publish.mirror_catalog(spark, columns, config, source_catalog=cat, dest="mt")
    actions = {r.table_name: r.action for r in again.collect()}
    assert actions["prices"] == "restricted" and actions["log"] == "refused"
    assert not spark.catalog.tableExists("mt_audit.v_log")
    with publish.session_user(spark, "ann"):
        assert [r.price for r in spark.table("mt_billing.v_prices").collect()] == [1.0]

    # The same from the live catalog, whose config tables are not for publishing.
    live = publish.mirror_catalog(spark, session_column_listing(spark, cat), config, cat, "mt", {"__internal_logging", "config"})
    assert {r.table_name: r[2:] for r in publish.rows_read(spark, live, "ann").collect()} == {
        "usage": ("restricted", 3, 3), "prices": ("restricted", 3, 1), "names": ("restricted", 4, 1),
        "nested": ("refused", None, None), "log": ("refused", None, None)}

    now = columns.where("table_name <> 'prices'")
    stale = publish.stale_views(spark, again, now, cat, "mt", {"__internal_logging", "audit"}, drop=True)
    assert sorted((r.view_name, r.reason) for r in stale.collect()) == [
        ("v_names", "excluded"), ("v_prices", "dropped")]
    assert not spark.catalog.tableExists("mt_billing.v_prices") and spark.catalog.tableExists("mt_billing.v_usage")


def test_a_view_published_once_follows_every_sync_run(spark, work_dir):
    root, store_dir = f"{work_dir}/tables", f"{work_dir}/store"
    tables = {
        "workspaces": listing(spark, [(1, 1, "a", "RUNNING"), (1, 2, "a2", "RUNNING"), (2, 2, "b", "RUNNING"),
                                      (1, 3, "a2", "RUNNING"), (2, 3, "b", "RUNNING")]),
        # Run 2 cannot be committed; run 3 takes tenant 1 away and grants tenant 2.
        "assignment_export": export(spark, [(1, 1, None, [user("staff")]), (2, 1, None, []), (2, 2, "HTTP 500", None),
                                            (3, 1, None, []), (3, 2, None, [user("staff")])]),
        "manual_grants": spark.createDataFrame([("3", "ann"), ("01", "ann")], MANUAL_GRANTS),
        "group_members": spark.createDataFrame([("ann", "staff")], "member string, group_name string"),
        "usage_log": spark.createDataFrame([(w, Decimal(q)) for w, q in [(1, 5), (1, -2), (2, 7), (3, 1), (4, 9), (None, 9)]],
                                           "workspace_id bigint, usage_quantity decimal(24,6)")}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    kept = (3, None, 1, 1)
    expected = [(1, 1, "a", 2, 3), (1, *kept), (2, 1, "a2", 2, 3), (2, *kept), (3, 2, "b", 1, 7), (3, *kept)]
    for _ in range(2):  # a replay of finished runs changes nothing
        got = jobs.published_usage_by_run(spark, root, "ann", store_dir)
        assert sorted(tuple(r) for r in got.collect()) == expected

    # Restricted reads can use the grants that the sync stored.
    def tenants_read():
        return sorted(r.workspace_id for r in jobs.restricted_usage_read(spark, root, "ann", sync_dir=store_dir).collect())
    assert tenants_read() == [2, 3]
    TableStore(spark, store_dir).replace("synced_grants", spark.createDataFrame([], SYNCED_GRANTS))
    assert tenants_read() == [3]
