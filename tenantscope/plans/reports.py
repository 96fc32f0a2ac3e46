"""Reports over restricted reads, the entitlement matrix and sync history.

Every function takes DataFrames and returns a DataFrame. Fact tables are
aggregated per tenant before they meet per-principal relations, so a join
with the entitlement matrix moves per-tenant counts, not log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.ids import canonical_text, is_canonical_id, parse_canonical_id
from tenantscope.functions.timeparts import seconds_between, utc_date
from tenantscope.operators.grants import granted_tenant_ids
from tenantscope.operators.shared_access import SharedAccess
from tenantscope.session import broadcast_if_small

LOG_TABLES = ("audit_log", "usage_log")


# -- usage and prices ---------------------------------------------------------

def usage_by_tenant_sku(rows: DataFrame) -> DataFrame:
    return rows.groupBy("workspace_name", "sku_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("usage_quantity").alias("total_quantity"))


def price_segments(prices: DataFrame) -> DataFrame:
    """Disjoint ``[seg_start, seg_end)`` per SKU with the price in force.

    Where periods overlap, the one with the greatest start wins. Built from
    the small price list only, so usage rows later match at most one segment
    and need no regrouping.
    """
    p = prices.dropDuplicates(["sku_name", "price_start_time"]).select(
        "sku_name", "price_start_time", "price_end_time", "currency_code", "unit_price")
    bounds = (p.select("sku_name", F.col("price_start_time").alias("b"))
              .unionByName(p.where(F.col("price_end_time").isNotNull())
                           .select("sku_name", F.col("price_end_time").alias("b")))
              .distinct())
    w = Window.partitionBy("sku_name").orderBy("b")
    segs = bounds.select("sku_name", F.col("b").alias("seg_start"),
                         F.lead("b").over(w).alias("seg_end"))
    cover = segs.join(p, "sku_name").where(
        (F.col("price_start_time") <= F.col("seg_start"))
        & (F.col("price_end_time").isNull()
           | (F.col("seg_end").isNotNull() & (F.col("seg_end") <= F.col("price_end_time")))))
    best = F.max_by(F.struct("currency_code", "unit_price"), F.col("price_start_time"))
    return (cover.groupBy("sku_name", "seg_start", "seg_end").agg(best.alias("_p"))
            .select("sku_name", "seg_start", "seg_end",
                    F.col("_p.currency_code").alias("currency_code"),
                    F.col("_p.unit_price").alias("unit_price")))


def _in_segment(usage_start, seg_start, seg_end):
    return (seg_start <= usage_start) & (seg_end.isNull() | (usage_start < seg_end))


def priced_usage(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """``rows`` with ``currency_code`` and ``unit_price`` of the price in force at
    usage start; both null when none is."""
    segs = broadcast_if_small(price_segments(prices).withColumnRenamed("sku_name", "_sku"))
    cond = (F.col("sku_name") == F.col("_sku")) & _in_segment(
        F.col("usage_start_time"), F.col("seg_start"), F.col("seg_end"))
    return rows.join(segs, cond, "left").drop("_sku", "seg_start", "seg_end")


def usage_cost_by_tenant_month(rows: DataFrame, prices: DataFrame) -> DataFrame:
    priced = priced_usage(rows, prices)
    keys = ["workspace_name", "usage_month", "currency_code"]
    # Quantities are summed exactly per price first; their products need not fit a decimal.
    per_price = (priced.withColumn("usage_month", F.trunc("usage_date", "month"))
                 .groupBy(*keys, "unit_price")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("usage_quantity").alias("quantity")))
    cost = F.col("quantity").cast("double") * F.col("unit_price").cast("double")
    return per_price.groupBy(*keys).agg(
        F.sum("n").alias("n_records"), F.sum("quantity").cast("decimal(34,6)").alias("total_quantity"),
        F.sum(cost).alias("total_cost"))


def cost_spikes(rows: DataFrame, prices: DataFrame, days: int = 28, factor: int = 2) -> DataFrame:
    """Days on which a tenant cost at least ``factor`` times its dearest of the ``days`` calendar days before.

    Costs are exact: quantities are summed per price first, and their products (below
    10^16 units at a price below 10^9) fit a decimal. ``top_sku`` cost most on the day.
    """
    day = ["workspace_id", "currency_code", "usage_date"]
    per_price = (priced_usage(rows, prices).where(F.col("unit_price").isNotNull())
                 .groupBy(*day, "sku_name", "unit_price").agg(F.sum("usage_quantity").cast("decimal(22,6)").alias("quantity")))
    per_sku = per_price.groupBy(*day, "sku_name").agg(
        F.sum(F.col("quantity") * F.col("unit_price").cast("decimal(15,6)")).cast("decimal(36,12)").alias("cost"))
    daily = per_sku.groupBy(*day).agg(
        F.sum("cost").cast("decimal(36,12)").alias("cost"), F.min(F.struct(-F.col("cost"), "sku_name"))["sku_name"].alias("top_sku"))
    before = Window.partitionBy(*day[:2]).orderBy(F.unix_date("usage_date")).rangeBetween(-days, -1)
    known = daily.withColumn("previous_max", F.max("cost").over(before)).where("previous_max > 0")
    return known.where(F.col("cost") >= sum([F.col("previous_max")] * factor, F.lit(0).cast("decimal(1,0)"))).select(
        *day, F.col("cost").cast("double"), F.col("previous_max").cast("double"), "top_sku")


def cost_by_cluster_owner(rows: DataFrame, clusters: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage on clusters, priced, per month and owner of the cluster at usage start.

    A cluster's changes become disjoint periods, so each usage row meets at most one.
    An owner that is unset or not known yet at that time is null, a group of its own.
    """
    cluster = ["workspace_id", "cluster_id"]
    following = Window.partitionBy(*cluster).orderBy("change_time")
    owners = clusters.dropDuplicates([*cluster, "change_time"]).select(
        F.col("workspace_id").alias("_tenant"), F.col("cluster_id").alias("_cluster"), "owner",
        F.col("change_time").alias("_from"), F.lead("change_time").over(following).alias("_to"))
    used = (rows.withColumn("cluster_id", F.col("usage_metadata.cluster_id")).where(F.col("cluster_id").isNotNull())
            .select(*cluster, F.trunc("usage_date", "month").alias("usage_month"), "sku_name",
                    "usage_start_time", "usage_quantity"))
    owned = used.join(owners, (F.col("workspace_id") == F.col("_tenant")) & (F.col("cluster_id") == F.col("_cluster"))
                      & _in_segment(F.col("usage_start_time"), F.col("_from"), F.col("_to")), "left")
    keys = ["usage_month", "owner", "currency_code"]
    # One row per cluster and price first: clusters are then counted without a distinct count.
    per_price = priced_usage(owned, prices).groupBy(*keys, *cluster, "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("usage_quantity").alias("quantity"))
    cost = F.col("quantity").cast("double") * F.col("unit_price").cast("double")
    per_cluster = per_price.groupBy(*keys, *cluster).agg(
        F.sum("n").alias("n"), F.sum("quantity").alias("quantity"), F.sum(cost).alias("cost"))
    return per_cluster.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_clusters"), F.sum("n").alias("n_records"),
        F.sum("quantity").cast("decimal(34,6)").alias("total_quantity"), F.sum("cost").alias("total_cost"))


def unpriced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    p = broadcast_if_small(prices.select(F.col("sku_name").alias("_sku"), "price_start_time",
                                         "price_end_time"))
    cond = (F.col("sku_name") == F.col("_sku")) & (F.col("price_start_time") <= F.col("usage_start_time")) & (
        F.col("price_end_time").isNull() | (F.col("usage_start_time") < F.col("price_end_time")))
    return (usage.join(p, cond, "left_anti")
            .groupBy("sku_name", "usage_date")
            .agg(F.count(F.lit(1)).alias("n_records"), F.sum("usage_quantity").alias("total_quantity")))


# -- audit activity -------------------------------------------------------------

def _one_row_per_event(rows: DataFrame, keys: list[str], **values) -> DataFrame:
    """Collapse repeated deliveries to one row per (keys, event_id).

    Rows sharing an event_id are copies, so any value of the group is the
    event's value. Duplicates collapse map-side before the shuffle, which is
    spread by event_id, so a tenant holding a third of the rows does not
    land in one task; the per-group counts that follow are plain sums.
    """
    return rows.groupBy(*keys, "event_id").agg(*[F.max(v).alias(k) for k, v in values.items()])


def audit_activity_by_tenant_day(rows: DataFrame) -> DataFrame:
    keyed = rows.select("workspace_name", utc_date("event_time").alias("event_date"), "service_name",
                        "event_id", "status_code", F.col("actor.email").alias("_email"))
    keys = ["workspace_name", "event_date", "service_name"]
    events = _one_row_per_event(keyed, keys, _failed=(F.col("status_code") >= 400).cast("int"),
                                _email=F.col("_email"))
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("_failed").cast("bigint").alias("n_failed"),
        F.count_distinct("_email").alias("n_actors"))


def top_actors_per_tenant(rows: DataFrame, k: int = 5) -> DataFrame:
    per_actor = (rows.where(F.col("actor.email").isNotNull())
                 .groupBy("workspace_id", F.col("actor.email").alias("actor_email"))
                 .agg(F.count_distinct("event_id").alias("n_events")))
    w = Window.partitionBy("workspace_id").orderBy(F.desc("n_events"), F.asc("actor_email"))
    return (per_actor.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("workspace_id", F.col("rank").cast("int"), "actor_email", "n_events"))


def late_events_by_tenant(rows: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    delay = seconds_between("ingested_at", "event_time")
    events = _one_row_per_event(rows.select("workspace_id", "event_id", delay.alias("_delay")),
                                ["workspace_id"], _delay=F.col("_delay"))
    return events.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum((F.col("_delay") > threshold_seconds).cast("long")).alias("n_late"),
        F.max("_delay").alias("max_delay_seconds"))


# -- who sees what ----------------------------------------------------------------

def rows_per_tenant(facts: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, workspace_id, n_rows)``, the null tenant its own group."""
    return (facts.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), "workspace_id", "n_rows"))


def visible_rows_per_principal(principals: DataFrame, access: SharedAccess, counts: DataFrame) -> DataFrame:
    known = broadcast_if_small(counts.where(F.col("workspace_id").isNotNull()))
    rows = F.sum("n_rows").alias("n_rows")
    shared = access.shared.join(known, "workspace_id").groupBy("granted_to", "table_name").agg(rows)
    through = access.of_members(shared).groupBy("acts_as", "table_name").agg(rows)
    columns = ["principal", "table_name", "n_rows"]
    none = principals.select("principal", F.explode(F.array(*[F.lit(t) for t in LOG_TABLES])).alias("table_name"),
                             F.lit(0).cast("bigint").alias("n_rows"))
    return (none.unionByName(access.members.join(F.broadcast(through), "acts_as").select(*columns))
            .unionByName(access.rest.join(known, "workspace_id").select(*columns))
            .groupBy("principal", "table_name").agg(F.sum("n_rows").alias("visible_rows")))


def readable_tenant_ids(grants: DataFrame) -> DataFrame:
    """Tenant ids some grant with a non-null identity names."""
    return granted_tenant_ids(grants.where(F.col("identity_name").isNotNull()))


def invisible_rows_report(counts: DataFrame, grants: DataFrame, listing: DataFrame) -> DataFrame:
    readable = readable_tenant_ids(grants)
    listed = listing.select("workspace_id").distinct().withColumn("_listed", F.lit(True))
    hidden = counts.join(readable, "workspace_id", "left_anti")
    return (hidden.join(listed, "workspace_id", "left")
            .select("table_name", "workspace_id",
                    F.coalesce("_listed", F.lit(False)).alias("listed"), "n_rows"))


def tenant_access_summary(tenants: DataFrame, labels: DataFrame, synced: DataFrame,
                          manual: DataFrame, access: SharedAccess) -> DataFrame:
    def n_of(kind):
        return F.count_distinct(F.when(F.col("identity_type") == kind, F.col("identity_name")))

    by_kind = synced.groupBy("workspace_id").agg(
        n_of("user").alias("n_users"), n_of("service_principal").alias("n_service_principals"),
        n_of("group").alias("n_groups"))
    by_manual = (manual.where(F.col("identity_name").isNotNull())
                 .select(parse_canonical_id("workspace_id").alias("workspace_id"), "identity_name")
                 .where(F.col("workspace_id").isNotNull())
                 .groupBy("workspace_id").agg(F.count_distinct("identity_name").alias("n_manual")))
    out = (tenants.select("workspace_id").join(labels, "workspace_id", "left")
           .join(by_kind, "workspace_id", "left").join(by_manual, "workspace_id", "left")
           .join(access.readers(), "workspace_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("workspace_id", "workspace_name",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("n_users", "n_service_principals", "n_groups", "n_manual", "n_principals")])


def principal_access_summary(principals: DataFrame, access: SharedAccess, labels: DataFrame) -> DataFrame:
    labels = broadcast_if_small(labels)

    def summed(tenants: DataFrame, key: str) -> DataFrame:
        return tenants.join(labels, "workspace_id", "left").groupBy(key).agg(
            F.count("*").alias("n"), F.collect_set("workspace_name").alias("names"))
    through = broadcast_if_small(access.of_members(summed(access.shared, "granted_to")).groupBy("acts_as").agg(
        F.sum("n").alias("n_shared"), F.array_distinct(F.flatten(F.collect_list("names"))).alias("shared_names")))
    out = (principals.join(access.members, "principal", "left").join(through, "acts_as", "left")
           .join(summed(access.rest, "principal"), "principal", "left"))
    zero, empty = F.lit(0).cast("bigint"), F.array().cast("array<string>")
    return out.select("principal", (F.coalesce("n_shared", zero) + F.coalesce("n", zero)).alias("n_tenants"),
                      F.sort_array(F.array_union(F.coalesce("shared_names", empty), F.coalesce("names", empty))).alias("tenant_names"))


def tenants_without_grants(tenants: DataFrame, grants: DataFrame, audit_counts: DataFrame,
                           usage_counts: DataFrame) -> DataFrame:
    t = tenants.select("workspace_id", "workspace_name", "workspace_status").join(
        readable_tenant_ids(grants), "workspace_id", "left_anti")
    a = audit_counts.select("workspace_id", F.col("n_rows").alias("audit_rows"))
    u = usage_counts.select("workspace_id", F.col("n_rows").alias("usage_rows"))
    zero = F.lit(0).cast("bigint")
    return (t.join(a, "workspace_id", "left").join(u, "workspace_id", "left")
            .select("workspace_id", "workspace_name", "workspace_status",
                    F.coalesce("audit_rows", zero).alias("audit_rows"),
                    F.coalesce("usage_rows", zero).alias("usage_rows")))


def caller_visible_tenants(caller_grants: DataFrame, labels: DataFrame) -> DataFrame:
    ids = (caller_grants.select(parse_canonical_id("workspace_id").alias("workspace_id"),
                                "identity_name")
           .where(F.col("workspace_id").isNotNull()))
    via = ids.groupBy("workspace_id").agg(F.sort_array(F.collect_set("identity_name")).alias("via"))
    return via.join(labels, "workspace_id", "left").select("workspace_id", "workspace_name", "via")


def caller_access_paths(caller_grants: DataFrame, identities: DataFrame, labels: DataFrame) -> DataFrame:
    """Per tenant the caller may read: each identity granting it, how deep in the
    caller's groups that identity sits (0 is the caller itself) and the grant source."""
    rows = (caller_grants.select(parse_canonical_id("workspace_id").alias("workspace_id"),
                                 "identity_name", "source")
            .where(F.col("workspace_id").isNotNull()).distinct()
            .join(identities.select("identity_name", "depth"), "identity_name"))
    return rows.join(labels, "workspace_id", "left").select(
        "workspace_id", "workspace_name", "identity_name", "depth", "source")


def unused_user_grants(synced: DataFrame, audit: DataFrame) -> DataFrame:
    """User grants with no audit event by that user on that tenant.

    The audit log is only semi-joined against the (small) user grants, so it
    is never shuffled or deduplicated as a whole.
    """
    users = (synced.where(F.col("identity_type") == "user")
             .select("workspace_id", "workspace_name", "identity_name").distinct())
    keys = users.select("workspace_id", F.col("identity_name").alias("_email")).distinct()
    used = (audit.select("workspace_id", F.col("actor.email").alias("_email"))
            .join(broadcast_if_small(keys), ["workspace_id", "_email"], "left_semi").distinct())
    return (users.join(used.withColumnRenamed("_email", "identity_name"),
                       ["workspace_id", "identity_name"], "left_anti")
            .select("workspace_id", "workspace_name", "identity_name"))


# -- hand-kept grant hygiene --------------------------------------------------------

def validate_manual_grants(manual: DataFrame, listing: DataFrame) -> DataFrame:
    listed = listing.select("workspace_id").distinct().withColumn("_listed", F.lit(True))
    parsed = manual.withColumn("_id", parse_canonical_id("workspace_id"))
    joined = parsed.join(listed.withColumnRenamed("workspace_id", "_id"), "_id", "left")
    status = (F.when(F.col("workspace_id").isNull(), "null_id")
              .when(~is_canonical_id("workspace_id"), "bad_id")
              .when(F.col("identity_name").isNull(), "null_identity")
              .when(F.col("_listed").isNull(), "unknown_tenant").otherwise("ok"))
    return joined.select("workspace_id", "identity_name", status.alias("status"))


def redundant_manual_grants(manual: DataFrame, synced: DataFrame) -> DataFrame:
    pairs = (manual.where(F.col("workspace_id").isNotNull() & F.col("identity_name").isNotNull())
             .groupBy("workspace_id", "identity_name").agg(F.count(F.lit(1)).alias("n_rows")))
    provided = synced.select(canonical_text("workspace_id").alias("workspace_id"),
                             "identity_name").distinct()
    return pairs.join(provided, ["workspace_id", "identity_name"], "left_semi")


def stale_manual_grants(manual: DataFrame, listing: DataFrame) -> DataFrame:
    last = listing.agg(F.max("run_id").alias("run_id"))
    in_last = (listing.join(F.broadcast(last), "run_id", "left_semi")
               .select(F.col("workspace_id").alias("_id")).distinct()
               .withColumn("_in_last", F.lit(True)))
    ever = listing.select(F.col("workspace_id").alias("_id")).distinct().withColumn("_ever", F.lit(True))
    cand = (manual.select("workspace_id", "identity_name").distinct()
            .withColumn("_id", parse_canonical_id("workspace_id")).where(F.col("_id").isNotNull()))
    joined = cand.join(in_last, "_id", "left").join(ever, "_id", "left").where(F.col("_in_last").isNull())
    reason = F.when(F.col("_ever").isNull(), "never_listed").otherwise("not_in_last_listing")
    return joined.select("workspace_id", "identity_name", reason.alias("reason"))


def _outer_trim_lower(col):
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def case_mismatched_identities(grants: DataFrame, members: DataFrame, synced: DataFrame) -> DataFrame:
    known = (members.select(F.col("member").alias("k"))
             .unionByName(members.select(F.col("group_name").alias("k")))
             .unionByName(synced.select(F.col("identity_name").alias("k")))
             .where(F.col("k").isNotNull()).distinct()
             .withColumn("_norm", _outer_trim_lower(F.col("k"))))
    names = grants.where(F.col("identity_name").isNotNull()).select("identity_name", "source").distinct()
    unmatched = names.join(known.select(F.col("k").alias("identity_name")), "identity_name", "left_anti")
    return (unmatched.withColumn("_norm", _outer_trim_lower(F.col("identity_name")))
            .join(known, "_norm")
            .groupBy("identity_name", "source")
            .agg(F.sort_array(F.collect_set("k")).alias("matches")))
