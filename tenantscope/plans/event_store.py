"""A stored event log that restricted reads take little from.

Events are kept once each, in one partition per day of their time. Within a day the
files hold ranges of tenants, sorted, with a Bloom filter on the tenant id, so a reader
of a few tenants skips most row groups. A load looks for events that are already stored
only in the days its own events fall on; loading the same delivery again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.timeparts import utc_date
from tenantscope.session import materialize
from tenantscope.sinks.store import TableStore

EVENTS = "events"
ROWS_PER_FILE = 2_000_000
LEAST_FILES = 32
TENANT_FILTER = {"parquet.bloom.filter.enabled#workspace_id": "true",
                 "parquet.bloom.filter.expected.ndv#workspace_id": "10000"}


def _part() -> Column:
    return utc_date("event_time").cast("string")


def new_events(store: TableStore, delivered: DataFrame) -> DataFrame:
    """The delivered events that are not stored yet, each once: its first delivery."""
    first = F.row_number().over(Window.partitionBy("event_id").orderBy("ingested_at"))
    once = delivered.withColumn("_delivery", first).where("_delivery = 1").drop("_delivery")
    stored = store.read_parts(EVENTS, delivered, _part()).select("event_id")
    return once.join(stored, "event_id", "left_anti").select(delivered.columns)


def load_events(store: TableStore, delivered: DataFrame) -> DataFrame:
    """Add ``delivered`` to the store and report the load per day of delivery.

    Events without a tenant, or with one never listed, are stored too. Returns
    ``load_date``, ``n_rows`` delivered, ``n_added`` events, ``n_late`` of these from an
    earlier day, ``first_event_date`` of these, and ``store_rows`` after that day's load.
    """
    store.ensure(EVENTS, delivered.schema, "each event once, by day and tenant", in_parts=True)
    before = store.read(EVENTS).count()
    day = utc_date("ingested_at").alias("load_date")
    narrow = delivered.select("event_id", "event_time", "ingested_at")
    event_date = utc_date("event_time")
    added = new_events(store, narrow).groupBy(day).agg(
        F.count("*").alias("n_added"), F.count_if(event_date < utc_date("ingested_at")).alias("n_late"),
        F.min(event_date).alias("first_event_date"))
    days = materialize(narrow.groupBy(day).agg(F.count("*").alias("n_rows")).join(added, "load_date", "left")
                       .fillna(0, ["n_added", "n_late"]))

    total = days.agg(F.sum("n_added")).first()[0] or 0
    if total:
        files = max(LEAST_FILES, total // ROWS_PER_FILE)
        store.append_parts(EVENTS, new_events(store, delivered).repartitionByRange(files, _part(), "workspace_id")
                           .sortWithinPartitions(_part(), "workspace_id"), _part(), TENANT_FILTER)
    so_far = F.sum("n_added").over(Window.orderBy("load_date"))  # one row per day
    return days.select("load_date", "n_rows", "n_added", "n_late", "first_event_date", (so_far + before).alias("store_rows"))
