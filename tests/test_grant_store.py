"""The hand-kept grant store: bootstrap, rerun, summary view and quarantine."""

from tenantscope.plans import grant_store
from tenantscope.sinks.store import TableStore
from tenantscope.sources.schemas import LISTING

MANUAL = "workspace_id string, identity_name string"


def test_bootstrap_appends_only_new_pairs(spark, work_dir):
    store = TableStore(spark, work_dir)
    batch = spark.createDataFrame(
        [("1", "ann"), ("1", "ann"), ("1", "Ann"), (None, "bo"), (None, "bo"), ("01", None), ("01", None)], MANUAL)
    out = grant_store.bootstrap_manual_grants(store, batch, "grantstore_test")
    first = sorted(((r.workspace_id or "", r.identity_name or "") for r in out.collect()))
    assert first == [("", "bo"), ("01", ""), ("1", "Ann"), ("1", "ann")]
    again = grant_store.bootstrap_manual_grants(TableStore(spark, work_dir), batch, "grantstore_test")
    assert sorted(((r.workspace_id or "", r.identity_name or "") for r in again.collect())) == first
    more = spark.createDataFrame([("2", "cy"), ("1", "ann")], MANUAL)
    grant_store.bootstrap_manual_grants(TableStore(spark, work_dir), more, "grantstore_test")
    summary = {r.workspace_id: r.identity_name for r in spark.table("grantstore_test.v_manual_grants").collect()}
    assert summary == {"1": ["Ann", "ann"], None: ["bo"], "01": [], "2": ["cy"]}
    assert TableStore(spark, work_dir).comment("manual_grants") == grant_store.STORE_COMMENT


def test_quarantine_holds_rows_that_grant_nothing(spark, work_dir):
    d = dict.fromkeys(LISTING.fieldNames())
    d.update(workspace_id=7, run_id=1, workspace_name="t", account_id="a", cloud="aws", workspace_status="RUNNING")
    listing = spark.createDataFrame([tuple(d[f] for f in LISTING.fieldNames())], LISTING)
    manual = spark.createDataFrame(
        [("7", "ann"), ("7", "ann"), (None, "x"), ("007", "x"), ("7", None), ("8", "x")], MANUAL)
    store = TableStore(spark, work_dir)
    checked = grant_store.quarantine_manual_grants(store, manual, listing)
    assert sorted(r.status for r in checked.collect()) == [
        "bad_id", "null_id", "null_identity", "ok", "ok", "unknown_tenant"]
    assert sorted(r.status for r in store.read(grant_store.QUARANTINE).collect()) == [
        "bad_id", "null_id", "null_identity", "unknown_tenant"]
