"""The streaming jobs. Each returns a running or finished ``StreamingQuery``;
``run_to_end`` drives one over all available input and waits for it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tenantscope.operators.access import restrict
from tenantscope.session import broadcast_if_small
from tenantscope.sinks.store import TableStore, by_day, hashed
from tenantscope.sources.schemas import LISTING


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in a folder, read as a stream with ``schema``.

    ``source`` is a folder, optionally followed by ``::<glob>`` to take only
    matching file names (for example ``/landing::audit_*.parquet``).
    """
    folder, _, pattern = source.partition("::")
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


# -- restricted copy ------------------------------------------------------------------

def stream_restricted_copy(spark: SparkSession, source: str, schema: T.StructType,
                           entitled: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append the rows of entitled tenants, labelled, to a Parquet sink.

    The entitled tenants are a static, size-checked side of a stream-static
    join. The file sink's commit log makes every micro-batch land exactly
    once across restarts.
    """
    rows = restrict(file_stream(spark, source, schema), entitled)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start(sink)


def copy_under_current_access(access: Callable[[], tuple[DataFrame, DataFrame]], time: str, sink: str):
    """A ``foreachBatch`` function that appends the rows readable at their own time, labelled, to ``sink``.

    ``access`` is called for every batch, so changed grants and memberships take effect
    without a restart. It returns the periods in which each tenant may be read and
    those in which it has each name. Every batch has a folder of its own, which a
    replay after a crash writes again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        readable, names = (broadcast_if_small(side.withColumnRenamed("workspace_id", "_tenant")) for side in access())
        at = F.unix_micros(batch[time])

        def then(side: DataFrame) -> Column:
            return (batch["workspace_id"] == side["_tenant"]) & (at >= side["since"]) & (at < side["until"])
        rows = batch.join(readable, then(readable), "left_semi").join(names, then(names), "left")
        rows.select("workspace_name", *[batch[c] for c in batch.columns]).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def stream_current_copy(spark: SparkSession, source: str, schema: T.StructType, access: Callable[[], tuple[DataFrame, DataFrame]],
                        time: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Copy the rows that may be read under the access in force at each row's ``time`` to an append-only sink."""
    writer = (file_stream(spark, source, schema).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(copy_under_current_access(access, time, sink)))
    return _trigger(writer, available_now).start()


def read_copy(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All rows that ``stream_current_copy`` has written of a source with ``schema``."""
    label = T.StructType([T.StructField("workspace_name", T.StringType())])
    return spark.read.schema(T.StructType(label.fields + schema.fields)).parquet(f"{sink}/batch=*")


# -- upsert sinks -----------------------------------------------------------------------

def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_latest_values(store: TableStore, name: str, keys: list[str]):
    """A ``foreachBatch`` function writing update-mode aggregates into ``name``.

    Each batch carries the full current value of the keys it touches, so the
    write replaces those keys (null keys compare equal). Only the days of the
    batch are read and written. A batch replayed after a crash is written again
    with the same result. The batch is kept while it is written, as its stateful
    plan must run only once.
    """
    day = by_day("window_start")

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(*store.read(name).columns).persist()
        try:
            current = store.read_parts(name, b, day)
            kept = current.join(b.select(*keys), _null_safe_keys(current, b, keys), "left_anti")
            store.replace_parts(name, kept.unionByName(b), day)
        finally:
            b.unpersist()
    return write


ROLLUP_SCHEMA = T.StructType([
    T.StructField("workspace_name", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n_records", T.LongType()), T.StructField("total_quantity", T.DecimalType(34, 6)),
])


def stream_usage_rollup(spark: SparkSession, source: str, schema: T.StructType,
                        entitled: DataFrame, store: TableStore, name: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Hourly visible usage per tenant name, kept current in ``store[name]``.

    No watermark: records arriving out of time order still update their
    hour, at the cost of keeping one state row per (name, hour).
    """
    store.ensure(name, ROLLUP_SCHEMA, comment="Hourly visible usage per tenant name", in_parts=True)
    rows = restrict(file_stream(spark, source, schema), entitled)
    agg = (rows.groupBy("workspace_name", F.window("usage_start_time", "1 hour").start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("n_records"),
                F.sum("usage_quantity").cast("decimal(34,6)").alias("total_quantity")))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_latest_values(store, name, ["workspace_name", "window_start"])))
    return _trigger(writer, available_now).start()


COUNTS_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n_events", T.LongType()), T.StructField("n_failed", T.LongType()),
])


def stream_audit_counts(spark: SparkSession, source: str, schema: T.StructType,
                        store: TableStore, name: str, checkpoint: str,
                        dedupe_horizon: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Hourly audit event counts per tenant id, redelivered events counted once.

    Without ``dedupe_horizon`` every event id ever seen stays in state, which
    is exact for redeliveries at any distance. With a horizon such as
    ``"2 days"`` the dedupe state is bounded by a watermark on ``ingested_at``;
    only choose one when redeliveries are known to arrive within it.
    """
    store.ensure(name, COUNTS_SCHEMA, comment="Hourly deduplicated audit counts per tenant id", in_parts=True)
    events = file_stream(spark, source, schema)
    if dedupe_horizon:
        events = events.withWatermark("ingested_at", dedupe_horizon).dropDuplicatesWithinWatermark(["event_id"])
    else:
        events = events.dropDuplicates(["event_id"])
    agg = (events.groupBy("workspace_id", F.window("event_time", "1 hour").start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("n_events"),
                F.sum((F.col("status_code") >= 400).cast("long")).alias("n_failed")))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_latest_values(store, name, ["workspace_id", "window_start"])))
    return _trigger(writer, available_now).start()


# -- tenant upserts ------------------------------------------------------------------------

def upsert_newer_tenants(store: TableStore, name: str):
    """A ``foreachBatch`` function upserting listing rows on workspace_id.

    Within a batch each tenant's row from its latest run wins; a stored row
    is replaced only by one from the same or a later run, so batches may be
    replayed or arrive with several runs and the table never regresses.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in LISTING.fields]).distinct()
        latest = (rows.groupBy("workspace_id")
                  .agg(F.max_by(F.struct(*rows.columns), F.col("run_id")).alias("_r")).select("_r.*"))
        latest = latest.persist()
        part = hashed("workspace_id")
        current = store.read_parts(name, latest, part)
        old = current.select("workspace_id", F.col("run_id").alias("_old_run"))
        incoming = (latest.join(old, "workspace_id", "left")
                    .where(F.col("_old_run").isNull() | (F.col("run_id") >= F.col("_old_run")))
                    .select(*current.columns))
        kept = current.join(incoming.select("workspace_id"), "workspace_id", "left_anti")
        store.replace_parts(name, kept.unionByName(incoming), part)
        latest.unpersist()
    return write


def stream_tenant_upserts(spark: SparkSession, source: str, store: TableStore, name: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    store.ensure(name, LISTING, comment="Tenants, upserted on workspace_id from the listing stream", in_parts=True)
    rows = file_stream(spark, source, LISTING, max_files_per_trigger)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_newer_tenants(store, name)))
    return _trigger(writer, available_now).start()
