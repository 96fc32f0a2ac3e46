"""How many people are active, for any reader, from stored summaries of the event log.

People act in several tenants and on several days, so their numbers cannot be added up.
The summary keeps a sketch of the actors per tenant, day and service. Sketches merge, so
the number for any set of tenants comes from the summary, without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.functions.timeparts import utc_date
from tenantscope.operators.shared_access import SharedAccess
from tenantscope.session import broadcast_if_small, reusable
from tenantscope.sinks.store import TableStore

SUMMARY = "actors_by_day"
SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6%


def actor_summary(events: DataFrame) -> DataFrame:
    """``workspace_id``, ``day``, ``service_name``, ``n_events`` (exact) and ``actors``, a sketch of the actors' addresses.

    Repeated events count once. Addresses are hashed first, as sketches pass over empty text.
    """
    person = F.when(F.col("actor.email").isNotNull(), F.xxhash64("actor.email")).alias("person")
    keys = ["workspace_id", "day", "service_name"]
    once = events.where(F.col("workspace_id").isNotNull()).select(
        "workspace_id", utc_date("event_time").alias("day"), "service_name", "event_id", person).distinct()
    return once.groupBy(*keys).agg(F.count("*").alias("n_events"), F.hll_sketch_agg("person", SKETCH_BITS).alias("actors"))


def store_summary(store: TableStore, events: DataFrame) -> DataFrame:
    """Summarise ``events`` into the store and return the stored summary.

    The months that ``events`` touch are replaced, so it must hold all events of these months.
    """
    summary = actor_summary(events)
    store.ensure(SUMMARY, summary.schema, "events and actors per tenant, day and service", in_parts=True)
    store.replace_parts(SUMMARY, summary, F.date_format("day", "yyyy-MM"))
    return store.read(SUMMARY)


def active_actors(summary: DataFrame, access: SharedAccess) -> DataFrame:
    """Per principal, month and service: the events, and about how many people caused them.

    Sketches of tenants that wide groups read are merged once for all who read them.
    """
    keys = ["month", "service_name"]
    merged = F.sum("n_events").alias("n_events"), F.hll_union_agg("actors").alias("actors")
    by_month = summary.groupBy("workspace_id", F.trunc("day", "month").alias("month"), "service_name").agg(*merged)
    of_shared = by_month.join(broadcast_if_small(access.shared), "workspace_id").groupBy("granted_to", *keys).agg(*merged)
    through = broadcast_if_small(access.of_members(of_shared).groupBy("acts_as", *keys).agg(*merged))
    single = by_month.join(broadcast_if_small(access.rest), "workspace_id").groupBy("principal", *keys).agg(*merged)

    also = through.withColumnsRenamed({"n_events": "more_events", "actors": "more_actors"})
    actors = F.coalesce(F.hll_union("actors", "more_actors"), "actors")
    both = reusable(single.join(access.members, "principal").join(also, ["acts_as", *keys], "left").select(
        "principal", *keys, (F.col("n_events") + F.coalesce("more_events", F.lit(0))).alias("n_events"),
        F.hll_sketch_estimate(actors).alias("n_actors")))
    counted = through.select("acts_as", *keys, "n_events", F.hll_sketch_estimate("actors").alias("n_actors"))
    others = access.members.join(F.broadcast(counted), "acts_as").join(both, ["principal", *keys], "left_anti")
    return both.unionByName(others.select(*both.columns))
