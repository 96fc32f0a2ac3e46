"""One function per published job, each taking ``(spark, root, ...)``.

``root`` is a folder holding the input tables as ``<name>.parquet``:
``workspaces`` (tenant listing per sync run), ``assignment_export``,
``manual_grants``, ``group_members``, the tenant-scoped logs ``audit_log`` and
``usage_log``, the global ``sku_prices`` and the ``catalog_columns`` listing.
Jobs that write (sync, grant store, mirror, copies, streams) take a
``work_dir``; by default a fresh folder under the session's checkpoint dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope import DEFAULT_CALLER
from tenantscope.operators import access, grants as grant_ops, membership
from tenantscope.plans import changes, past_access, reports
from tenantscope.plans.entitlements import Entitlements
from tenantscope.plans.lineage import lineage_impact as tables_fed_by
from tenantscope.session import scratch_path, while_filling
from tenantscope.sources import assignments, catalog
from tenantscope.sources.files import read_table, table_path
from tenantscope.sources.tenants import read_tenants


def inputs(spark: SparkSession, root: str, sync_dir: str | None = None) -> Entitlements:
    """The entitlement inputs; with ``sync_dir``, the synced grants are those that a sync job stored there."""
    return Entitlements(
        stored_grants=_store(spark, sync_dir, "").read("synced_grants") if sync_dir else None,
        listing=read_table(spark, root, "workspaces"),
        export=read_table(spark, root, "assignment_export"),
        manual=read_table(spark, root, "manual_grants"),
        members=read_table(spark, root, "group_members"),
    )


def _work(spark: SparkSession, work_dir: str | None, label: str) -> str:
    return work_dir or scratch_path(spark, label)


# -- restricted reads -------------------------------------------------------------

def tenant_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current name per tenant: newest creation_time, ties to the greatest name."""
    return inputs(spark, root).labels


def attach_label(spark: SparkSession, root: str) -> DataFrame:
    """Every audit row prefixed with its tenant's current name (null if unknown)."""
    return access.attach_label(read_table(spark, root, "audit_log"), inputs(spark, root).labels)


def filter_entitled(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Audit rows of tenants the caller holds a grant on, each row once."""
    e = inputs(spark, root)
    ids = grant_ops.granted_tenant_ids(grant_ops.held_by(e.access_grants, e.identities(caller)))
    return access.filter_entitled(read_table(spark, root, "audit_log"), ids)


def restricted_audit_read(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                          sync_dir: str | None = None) -> DataFrame:
    """The caller's view of the audit log: entitled rows, current name first."""
    return inputs(spark, root, sync_dir).restricted(read_table(spark, root, "audit_log"), caller)


def restricted_usage_read(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                          sync_dir: str | None = None) -> DataFrame:
    """The caller's view of the usage log: entitled rows, current name first."""
    return inputs(spark, root, sync_dir).restricted(read_table(spark, root, "usage_log"), caller)


def passthrough_prices(spark: SparkSession, root: str) -> DataFrame:
    """The global price list, unfiltered: it has no tenant column."""
    return read_table(spark, root, "sku_prices")


def flagship_usage_by_tenant(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Visible usage by tenant name and SKU: record count and exact total quantity."""
    return reports.usage_by_tenant_sku(restricted_usage_read(spark, root, caller))


def usage_cost_by_tenant_month(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Visible usage priced at the list price in force, per tenant name, month and currency."""
    return reports.usage_cost_by_tenant_month(restricted_usage_read(spark, root, caller),
                                              read_table(spark, root, "sku_prices"))


def unpriced_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage with no list price in force, per SKU and day, over all tenants."""
    return reports.unpriced_usage(read_table(spark, root, "usage_log"),
                                  read_table(spark, root, "sku_prices"))


def audit_activity_by_tenant_day(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Visible audit events, failures and distinct actors per tenant name, day and service."""
    return reports.audit_activity_by_tenant_day(restricted_audit_read(spark, root, caller))


def top_actors_per_tenant(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                          k: int = 5) -> DataFrame:
    """The k most active actors per visible tenant."""
    return reports.top_actors_per_tenant(restricted_audit_read(spark, root, caller), k)


def late_events_by_tenant(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Per visible tenant: events, events over an hour late, and the worst delay."""
    return reports.late_events_by_tenant(restricted_audit_read(spark, root, caller))


SCOPED_TABLES = ("audit_log", "usage_log", "table_lineage", "clusters", "job_tasks")


def restricted_read_cost(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Per scoped table: rows and bytes that the caller's read takes from storage, and those of an unfiltered one."""
    from tenantscope.plans import read_cost
    return read_cost.restricted_read_cost(spark, {t: table_path(root, t) for t in SCOPED_TABLES}, inputs(spark, root).entitled(caller))


def cost_spikes(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Days on which a visible tenant cost at least twice its dearest day of the four weeks before."""
    return reports.cost_spikes(restricted_usage_read(spark, root, caller), read_table(spark, root, "sku_prices"))


def cost_by_cluster_owner(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Visible compute cost per month, charged to whoever owned each cluster at the time."""
    return reports.cost_by_cluster_owner(restricted_usage_read(spark, root, caller), read_table(spark, root, "clusters"),
                                         read_table(spark, root, "sku_prices"))


def lineage_impact(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                   start: str = "main.shared_raw.events") -> DataFrame:
    """Every table that ``start`` feeds in the lineage the caller may see."""
    visible = inputs(spark, root).entitled(caller)
    return tables_fed_by(access.filter_entitled(read_table(spark, root, "table_lineage").withColumnRenamed("WORKSPACE_ID", "workspace_id"), visible), start)


def events_without_access(spark: SparkSession, root: str) -> DataFrame:
    """Audit events on tenants their actor could not read when they happened."""
    e = inputs(spark, root)
    return past_access.events_without_access(read_table(spark, root, "audit_log"), e.listing, e.export, e.manual,
                                             read_table(spark, root, "membership_periods"))


def access_change_causes(spark: SparkSession, root: str) -> DataFrame:
    """Access gained or lost between committed runs, and whether grants or memberships caused it."""
    e = inputs(spark, root)
    return past_access.access_change_causes(e.listing, e.export, e.manual, read_table(spark, root, "membership_periods"))


# -- grants and membership -------------------------------------------------------------

def combine_grants(spark: SparkSession, root: str) -> DataFrame:
    """Synced grants of the last complete run plus hand-kept grants, ids as text."""
    return inputs(spark, root).grants


def caller_identities(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """The caller and every group it reaches, with the least depth."""
    return membership.caller_identities(read_table(spark, root, "group_members"), caller)


def caller_grants(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Grants held by the caller directly or through its groups."""
    return inputs(spark, root).caller_grants(caller)


def caller_visible_tenants(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """Tenants the caller may see, their names and the identities granting them."""
    e = inputs(spark, root)
    return reports.caller_visible_tenants(e.caller_grants(caller), e.labels)


def caller_access_paths(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """For each tenant the caller may read: the identities granting it, their depth and source."""
    e = inputs(spark, root)
    ids = e.identities(caller)
    return reports.caller_access_paths(grant_ops.held_by(e.grants, ids), ids, e.labels)


def effective_access_paths(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER) -> DataFrame:
    """For each tenant the caller may read: each identity granting it, with the
    shortest chain of group memberships from the caller to that identity."""
    e = inputs(spark, root)
    ids = e.identities(caller)
    rows = reports.caller_access_paths(grant_ops.held_by(e.grants, ids), ids, e.labels)
    paths = membership.membership_paths(e.members, ids)
    return rows.join(paths, "identity_name").select(
        "workspace_id", "workspace_name", "identity_name", "depth", "source", "path")


def resolve_membership_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every principal in the memberships with all identities it acts as."""
    return membership.membership_closure(read_table(spark, root, "group_members"))


def membership_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Groups that reach themselves, with the shortest cycle length."""
    return membership.membership_cycles(read_table(spark, root, "group_members"))


def group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per group: direct members and leaf principals contained through nesting."""
    return membership.group_sizes(read_table(spark, root, "group_members"))


def entitlement_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every (principal, tenant) read pair, with the tenant's current name."""
    return inputs(spark, root).matrix


def principal_access_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per principal: number of readable tenants and their sorted names."""
    e = inputs(spark, root)
    return reports.principal_access_summary(e.principals, e.shared, e.labels)


def _log_counts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (reports.rows_per_tenant(read_table(spark, root, "audit_log"), "audit_log"),
            reports.rows_per_tenant(read_table(spark, root, "usage_log"), "usage_log"))


def visible_rows_per_principal(spark: SparkSession, root: str) -> DataFrame:
    """Per principal and scoped log: how many rows it may read."""
    e = inputs(spark, root)
    a, u = _log_counts(spark, root)
    return reports.visible_rows_per_principal(e.principals, e.shared, a.unionByName(u))


def invisible_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Log rows nobody can read, per table and tenant id."""
    e = inputs(spark, root)
    a, u = _log_counts(spark, root)
    return reports.invisible_rows_report(a.unionByName(u), e.access_grants, e.listing)


def tenant_access_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: name, synced users / service principals / groups, hand-kept and total readers."""
    e = inputs(spark, root)
    access_of_all = while_filling([e.synced], lambda: e.shared)
    return reports.tenant_access_summary(e.tenants, e.labels, e.synced, e.manual, access_of_all)


def tenants_without_grants(spark: SparkSession, root: str) -> DataFrame:
    """Known tenants no grant reaches, with their log row counts."""
    e = inputs(spark, root)
    a, u = _log_counts(spark, root)
    return reports.tenants_without_grants(e.tenants, e.access_grants, a, u)


def unused_user_grants(spark: SparkSession, root: str) -> DataFrame:
    """Synced user grants with no audit event by that user on that tenant."""
    e = inputs(spark, root)
    return reports.unused_user_grants(e.synced, read_table(spark, root, "audit_log"))


def redundant_manual_grants(spark: SparkSession, root: str) -> DataFrame:
    """Hand-kept grants the last sync already provides."""
    e = inputs(spark, root)
    return reports.redundant_manual_grants(e.manual, e.synced)


def stale_manual_grants(spark: SparkSession, root: str) -> DataFrame:
    """Hand-kept grants on tenants gone from the last listing or never listed."""
    e = inputs(spark, root)
    return reports.stale_manual_grants(e.manual, e.listing)


def case_mismatched_identities(spark: SparkSession, root: str) -> DataFrame:
    """Granted names matching a known principal only after trimming and lower-casing."""
    e = inputs(spark, root)
    return reports.case_mismatched_identities(e.grants, e.members, e.synced)


# -- sync inputs and history -------------------------------------------------------------

def load_tenants_aws(spark: SparkSession, root: str) -> DataFrame:
    """The listing read with the 15-column aws tenant schema declared."""
    return read_tenants(spark, table_path(root, "workspaces"), "aws")


def load_tenants_azure(spark: SparkSession, root: str) -> DataFrame:
    """The listing read with the 10-column azure tenant schema declared."""
    return read_tenants(spark, table_path(root, "workspaces"), "azure")


def triage_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each listed tenant's response per run: ok, empty, skipped, failed or missing."""
    e = inputs(spark, root)
    return assignments.triage_responses(e.listing, e.export)


def expand_assignments(spark: SparkSession, root: str) -> DataFrame:
    """One row per assignment of each usable response, tagged with run and tenant."""
    e = inputs(spark, root)
    return assignments.expand_assignments(e.listing, e.export)


def resolve_principals(spark: SparkSession, root: str) -> DataFrame:
    """Tagged assignments flattened to identity name and kind, exact repeats dropped."""
    e = inputs(spark, root)
    return assignments.resolve_principals(assignments.expand_assignments(e.listing, e.export))


def tenant_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Tenants created, deleted, renamed or changing status between listing runs."""
    return changes.tenant_changes_between_runs(read_table(spark, root, "workspaces"))


def tenant_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name each tenant carried, with the runs listing it under that name."""
    return changes.tenant_name_history(read_table(spark, root, "workspaces"))


def grant_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Synced grants added and revoked between consecutive committed runs."""
    e = inputs(spark, root)
    return changes.grant_changes_between_runs(e.listing, e.export)


def grant_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Per synced grant: first and last committed run granting it, runs held and gaps."""
    e = inputs(spark, root)
    return changes.grant_audit_trail(e.listing, e.export)


def principal_access_changes(spark: SparkSession, root: str) -> DataFrame:
    """Principals gaining or losing tenants between consecutive committed runs."""
    e = inputs(spark, root)
    synced_names = changes.committed_grant_pairs(e.listing, e.export).select(
        F.col("identity_name").alias("principal"))
    principals = e.principals.unionByName(synced_names).distinct()
    closure = membership.membership_closure(e.members, principals)
    return changes.principal_access_changes(e.listing, e.export, e.manual, closure)


# -- catalog listing ------------------------------------------------------------------

def list_tables(spark: SparkSession, root: str, source_catalog: str = "ops") -> DataFrame:
    """Tables and views of the source catalog, from its column listing."""
    return catalog.list_tables(read_table(spark, root, "catalog_columns"), source_catalog)


def exclude_schemas(spark: SparkSession, root: str, source_catalog: str = "ops",
                    excluded=catalog.DEFAULT_EXCLUDED, dest: str = "bu") -> DataFrame:
    """Listed tables outside metadata, default, configured and mirror-owned schemas."""
    t = catalog.list_tables(read_table(spark, root, "catalog_columns"), source_catalog)
    return catalog.exclude_schemas(t, excluded, dest).select("table_schema", "table_name")


def classify_tables(spark: SparkSession, root: str, source_catalog: str = "ops",
                    excluded=catalog.DEFAULT_EXCLUDED, dest: str = "bu") -> DataFrame:
    """Each mirrored table marked scoped, global or refused."""
    return catalog.classify_tables(read_table(spark, root, "catalog_columns"),
                                   source_catalog, excluded, dest)


# -- jobs that write ---------------------------------------------------------------------

CONFIG_DB = "entitlement_config"
# The hand-kept grant store has views of its own, apart from the tables that published views read.
MANUAL_DB = "entitlement_manual"
REPLAY_DB = "entitlement_replay"


def _store(spark: SparkSession, work_dir: str | None, label: str):
    from tenantscope.sinks.store import TableStore
    return TableStore(spark, _work(spark, work_dir, label))


def sync_tenants(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay every listing run into the tenant table, one upsert commit per run."""
    from tenantscope.plans import sync
    return sync.sync_tenants(_store(spark, work_dir, "sync-tenants"), read_table(spark, root, "workspaces"))


def sync_grants(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replace the synced grants with the last run's, aborting on failed or missing tenants."""
    from tenantscope.plans import sync
    e = inputs(spark, root)
    return sync.sync_grants(_store(spark, work_dir, "sync-grants"), e.listing, e.export)


def sync_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay all runs, tenants then grants, with one history row per run."""
    from tenantscope.plans import sync
    e = inputs(spark, root)
    return sync.sync_history(_store(spark, work_dir, "sync-history"), e.listing, e.export)


def bootstrap_manual_grants(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Create the hand-kept grant store and append the listed pairs not yet present."""
    from tenantscope.plans import grant_store
    store = _store(spark, work_dir, "manual-grants")
    return grant_store.bootstrap_manual_grants(store, read_table(spark, root, "manual_grants"), MANUAL_DB)


def grant_summary(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The per-tenant identity summary, read through the view published over the store."""
    from tenantscope.plans import grant_store
    store = _store(spark, work_dir, "manual-grants")
    grant_store.bootstrap_manual_grants(store, read_table(spark, root, "manual_grants"), MANUAL_DB)
    return spark.table(f"{MANUAL_DB}.v_{grant_store.MANUAL}")


def validate_manual_grants(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Every hand-kept row with its status; rows that grant nothing are quarantined."""
    from tenantscope.plans import grant_store
    e = inputs(spark, root)
    return grant_store.quarantine_manual_grants(_store(spark, work_dir, "quarantine"), e.manual, e.listing)


def resolve_membership(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The membership closure of every principal, written as a table for published views."""
    from tenantscope.sources.schemas import CLOSURE
    store = _store(spark, work_dir, "membership")
    closure = membership.membership_closure(read_table(spark, root, "group_members"))
    store.replace("membership_closure", closure.select(*CLOSURE.fieldNames()), CLOSURE,
                  comment="Principal -> identities it acts as, with least depth")
    return store.read("membership_closure")


def membership_closure_upkeep(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Keep the stored membership closure current from one sync run to the next; every change made to it."""
    from tenantscope.plans import closure_upkeep
    return closure_upkeep.follow_runs(_store(spark, work_dir, "closure-upkeep"), read_table(spark, root, "workspaces"),
                                      read_table(spark, root, "membership_periods"))


def load_audit_store(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load the audit log into an event store laid out for restricted reads; one row per day of delivery."""
    from tenantscope.plans import event_store
    return event_store.load_events(_store(spark, work_dir, "audit-store"), read_table(spark, root, "audit_log"))


def active_actors_by_group(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """How many people are active per month and service in the tenants each group may read, from a stored summary."""
    from tenantscope.operators.shared_access import shared_access
    from tenantscope.plans import actor_summary
    e = inputs(spark, root)
    groups = membership.membership_edges(e.members).select(F.col("group_name").alias("principal")).distinct()
    access_of_groups = shared_access(e.access_grants, membership.membership_closure(e.members, groups))
    summary = actor_summary.store_summary(_store(spark, work_dir, "actor-summary"), read_table(spark, root, "audit_log"))
    return actor_summary.active_actors(summary, access_of_groups).withColumnRenamed("principal", "group_name")


def membership_removal_impact(spark: SparkSession, root: str) -> DataFrame:
    """For every group membership: how many principals would lose how many tenants if it alone were removed."""
    from tenantscope.operators.decisive import removal_impact
    e = inputs(spark, root)
    return removal_impact(e.members, e.access_grants)


def unusual_access(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of users whose readable tenants almost agree, with the tenants that only one of them reads."""
    from tenantscope.plans.peers import unusual_access as unlike_peers
    e = inputs(spark, root)
    return unlike_peers(e.classes, e.members)


def propose_access_groups(spark: SparkSession, root: str) -> DataFrame:
    """New groups that replace many single grants by fewer grants and memberships, without changing anyone's access."""
    from tenantscope.plans.group_proposals import propose_groups
    return propose_groups(inputs(spark, root).access_grants)


def materialize_group_copies(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """One written copy per account-wide group of the usage rows it may see."""
    from tenantscope.plans import copies
    e = inputs(spark, root)
    cols = ["record_id", "workspace_name", "workspace_id", "sku_name", "usage_date", "usage_quantity"]
    return copies.materialize_group_copies(_store(spark, work_dir, "group-copies"),
                                           read_table(spark, root, "usage_log"), e.grants, e.members,
                                           e.labels, cols)


# -- catalog mirror ----------------------------------------------------------------------

# Tables of the ``ops`` source catalog that are backed by input files here.
SOURCE_FILES = {("access", "audit"): "audit_log", ("billing", "usage"): "usage_log",
                ("billing", "list_prices"): "sku_prices"}
MORE_SOURCE_FILES = {("access", "table_lineage"): "table_lineage", ("compute", "clusters"): "clusters",
                     ("compute", "warehouse_events"): "warehouse_events", ("jobs", "job_tasks"): "job_tasks"}


def register_sources(spark: SparkSession, root: str, source_catalog: str = "ops",
                     files: dict[tuple[str, str], str] = SOURCE_FILES) -> None:
    """Expose the input files as external catalog tables ``<catalog>_<schema>.<table>``.

    An external table registered earlier for other files is repointed; dropping
    an external table's entry leaves its files alone. A managed table of the
    same name is never touched.
    """
    from tenantscope.sinks.store import quote
    for (schema, table), name in files.items():
        db = f"{source_catalog}_{schema}"
        full = f"{quote(db)}.{quote(table)}"
        path = table_path(root, name)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(db)}")
        if spark.catalog.tableExists(f"{db}.{table}"):
            if spark.catalog.getTable(f"{db}.{table}").tableType != "EXTERNAL":
                raise RuntimeError(f"{db}.{table} exists and is not an external table")
            spark.sql(f"DROP TABLE {full}")
        spark.catalog.createTable(f"{db}.{table}", path=path, source="parquet")


def publish_entitlement_config(spark: SparkSession, root: str, work_dir: str | None = None) -> dict:
    """Write the grant, membership and tenant tables the restricted views read."""
    from tenantscope.plans import publish
    from tenantscope.sources.schemas import CLOSURE, LISTING, MANUAL_GRANTS, SYNCED_GRANTS
    e = inputs(spark, root)
    store = _store(spark, work_dir, "entitlement-config")
    store.replace("synced_grants", e.synced, SYNCED_GRANTS)
    store.replace("manual_grants", e.manual.select(*MANUAL_GRANTS.fieldNames()), MANUAL_GRANTS)
    store.replace("membership_closure",
                  membership.membership_closure(e.members).select(*CLOSURE.fieldNames()), CLOSURE)
    store.replace("tenants", e.tenants, LISTING)
    return publish.publish_config(store, CONFIG_DB, {
        "synced": "synced_grants", "manual": "manual_grants", "closure": "membership_closure",
        "tenants": "tenants"})


def mirror_catalog(spark: SparkSession, root: str, work_dir: str | None = None,
                   source_catalog: str = "ops", dest: str = "bu") -> DataFrame:
    """Publish every mirrored table as a restricted or pass-through view; the manifest."""
    from tenantscope.plans import publish
    register_sources(spark, root, source_catalog)
    config = publish_entitlement_config(spark, root, work_dir)
    excluded = set(catalog.DEFAULT_EXCLUDED) | {CONFIG_DB, MANUAL_DB}
    return publish.mirror_catalog(spark, read_table(spark, root, "catalog_columns"), config,
                                  source_catalog, dest, excluded)


def mirror_view_columns(spark: SparkSession, root: str, source_catalog: str = "ops",
                        dest: str = "bu") -> DataFrame:
    """Column list of each view the mirror publishes, from the catalog listing."""
    from tenantscope.plans import publish
    columns = read_table(spark, root, "catalog_columns")
    classes = catalog.classify_tables(columns, source_catalog, catalog.DEFAULT_EXCLUDED, dest)
    action = (F.when(F.col("kind") == "scoped", "restricted")
              .when(F.col("kind") == "global", "passthrough").otherwise("refused"))
    manifest = classes.select(
        "table_schema", "table_name", F.concat(F.lit(dest + "_"), "table_schema").alias("view_schema"),
        F.concat(F.lit("v_"), "table_name").alias("view_name"), action.alias("action"))
    return publish.mirror_view_columns(columns, manifest, source_catalog)


def read_published_usage_view(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                              work_dir: str | None = None) -> DataFrame:
    """Mirror the catalog, then read the restricted usage view as the session user ``caller``."""
    from tenantscope.plans import publish
    work = _work(spark, work_dir, "published-read")
    mirror_catalog(spark, root, f"{work}/config")
    return publish.read_view_as(spark, "bu_billing.v_usage", caller, f"{work}/rows")


def read_nested_table(spark: SparkSession, root: str, table: DataFrame, caller: str = DEFAULT_CALLER,
                      work_dir: str | None = None) -> DataFrame:
    """Store ``table``, whose tenant ids lie inside its columns, publish it, and read the view as ``caller``."""
    from tenantscope.plans import nested_views, publish
    work = _work(spark, work_dir, "nested-read")
    store = _store(spark, f"{work}/tables", "")
    store.replace("nested", table)
    view = f"{store.database}.v_nested"
    nested_views.publish_nested_view(spark, store.table("nested"), view, publish_entitlement_config(spark, root, f"{work}/config"))
    return publish.read_view_as(spark, view, caller, f"{work}/rows")


def mirror_live_catalog(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER, work_dir: str | None = None,
                        source_catalog: str = "live_ops", dest: str = "live_bu") -> DataFrame:
    """Mirror the session's own catalog, as its tables are now; what the caller reads in each view."""
    from tenantscope.plans import publish
    register_sources(spark, root, source_catalog, SOURCE_FILES | MORE_SOURCE_FILES)
    config = publish_entitlement_config(spark, root, work_dir)
    manifest = publish.mirror_catalog(spark, catalog.session_column_listing(spark, source_catalog), config, source_catalog, dest,
                                      set(catalog.DEFAULT_EXCLUDED) | {CONFIG_DB, MANUAL_DB})
    return publish.rows_read(spark, manifest, caller)


def published_usage_by_run(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                           work_dir: str | None = None) -> DataFrame:
    """Replay the sync runs under a view published once; what the caller reads after each run."""
    from tenantscope.plans import publish, sync
    from tenantscope.sources.schemas import CLOSURE, LISTING, MANUAL_GRANTS, SYNCED_GRANTS
    e = inputs(spark, root)
    store = _store(spark, work_dir, "usage-by-run")
    store.ensure(sync.TENANTS, LISTING, in_parts=True)
    store.ensure(sync.SYNCED, SYNCED_GRANTS)
    store.replace("manual_grants", e.manual.select(*MANUAL_GRANTS.fieldNames()), MANUAL_GRANTS)
    store.replace("membership_closure", membership.membership_closure(e.members).select(*CLOSURE.fieldNames()), CLOSURE)
    config = publish.publish_config(store, REPLAY_DB, {
        "synced": sync.SYNCED, "manual": "manual_grants", "closure": "membership_closure", "tenants": sync.TENANTS})
    register_sources(spark, root, "replay", {("billing", "usage"): "usage_log"})
    return publish.usage_read_by_run(store, "replay_billing.usage", e.listing, e.export, config, f"{REPLAY_DB}.v_usage", caller)


# -- streams ------------------------------------------------------------------------------

def _stream_source(spark: SparkSession, root: str, name: str) -> str:
    """A table as a stream source: its folder, or the one file of its name in ``root``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(root, name)
    return f"{root.rstrip('/')}::{name}.parquet"


def stream_restricted_audit(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                            work_dir: str | None = None) -> DataFrame:
    """Stream the audit log into a restricted append-only sink; the sink's content."""
    from tenantscope.streaming import jobs as streams
    work = _work(spark, work_dir, "stream-restricted-audit")
    e = inputs(spark, root)
    schema = read_table(spark, root, "audit_log").schema
    q = streams.stream_restricted_copy(spark, _stream_source(spark, root, "audit_log"), schema, e.entitled(caller),
                                       f"{work}/sink", f"{work}/checkpoint")
    streams.run_to_end(q)
    return spark.read.parquet(f"{work}/sink")


def stream_audit_current_grants(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                                work_dir: str | None = None) -> DataFrame:
    """Stream the audit log into a restricted sink under the access in force when each row arrived; the sink's content."""
    from tenantscope.streaming import jobs as streams
    work = _work(spark, work_dir, "stream-current-grants")
    schema = read_table(spark, root, "audit_log").schema

    def access() -> tuple[DataFrame, DataFrame]:
        e = inputs(spark, root)  # read anew for each batch
        return (past_access.caller_access_over_time(e.listing, e.export, e.manual, read_table(spark, root, "membership_periods"), caller),
                past_access.names_over_time(e.listing))
    streams.run_to_end(streams.stream_current_copy(
        spark, _stream_source(spark, root, "audit_log"), schema, access, "ingested_at", f"{work}/sink", f"{work}/checkpoint"))
    return streams.read_copy(spark, f"{work}/sink", schema)


def stream_usage_rollup(spark: SparkSession, root: str, caller: str = DEFAULT_CALLER,
                        work_dir: str | None = None) -> DataFrame:
    """Hourly visible usage per tenant name, maintained from the usage stream."""
    from tenantscope.streaming import jobs as streams
    store = _store(spark, work_dir, "stream-usage-rollup")
    e = inputs(spark, root)
    schema = read_table(spark, root, "usage_log").schema
    q = streams.stream_usage_rollup(spark, _stream_source(spark, root, "usage_log"), schema, e.entitled(caller),
                                    store, "usage_rollup", f"{store.root}/_checkpoint")
    streams.run_to_end(q)
    return store.read("usage_rollup")


def stream_audit_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Deduplicated hourly audit counts per tenant id, maintained from the audit stream."""
    from tenantscope.streaming import jobs as streams
    store = _store(spark, work_dir, "stream-audit-counts")
    schema = read_table(spark, root, "audit_log").schema
    q = streams.stream_audit_counts(spark, _stream_source(spark, root, "audit_log"), schema, store,
                                    "audit_counts", f"{store.root}/_checkpoint")
    streams.run_to_end(q)
    return store.read("audit_counts")


def stream_tenant_upserts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The tenant table kept current from the listing stream."""
    from tenantscope.streaming import jobs as streams
    store = _store(spark, work_dir, "stream-tenants")
    q = streams.stream_tenant_upserts(spark, _stream_source(spark, root, "workspaces"), store, "tenants",
                                      f"{store.root}/_checkpoint")
    streams.run_to_end(q)
    return store.read("tenants")
