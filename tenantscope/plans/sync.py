"""Syncing tenants and synced grants from the account service's exports.

Two forms are offered. The replay jobs (:func:`sync_tenants`,
:func:`sync_grants`, :func:`sync_history`) apply runs one at a time to the
tables of a :class:`~tenantscope.sinks.store.TableStore` and resume at the
first run not yet applied. The declarative functions
(:func:`current_tenants`, :func:`current_synced_grants`) compute the same
end state in one pass, for reports that only need the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantscope.functions.schema import require_schema
from tenantscope.operators.merge import DuplicateKeyError, require_unique_keys
from tenantscope.sinks.store import TableStore, hashed
from tenantscope.sources.assignments import (
    TOLERATED_ERROR, expand_assignments, resolve_principals, triage_responses)
from tenantscope.sources.schemas import LISTING, SYNCED_GRANTS

log = logging.getLogger(__name__)

TENANTS = "tenants"
SYNCED = "synced_grants"
HISTORY = "sync_history"

BLOCKING = ("failed", "missing")
NAMED_BLOCKING = 20  # tenants named in a report or error

HISTORY_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("run_id", T.LongType()), ("n_listed", T.LongType()), ("n_ok", T.LongType()),
        ("n_empty", T.LongType()), ("n_skipped", T.LongType()), ("n_failed", T.LongType()),
        ("n_missing", T.LongType()), ("tenant_rows", T.LongType()),
        ("grants_committed", T.BooleanType()), ("grant_rows", T.LongType()),
    ]
])


class SyncAbortedError(RuntimeError):
    """A run cannot be committed: a listed tenant failed or did not answer."""


# -- declarative end states -------------------------------------------------

def listing_rows(listing: DataFrame) -> DataFrame:
    """The listing in its declared column order, exact repeats counted once."""
    return listing.select(*[F.col(f.name).cast(f.dataType) for f in LISTING.fields]).distinct()


def current_tenants(listing: DataFrame) -> DataFrame:
    """The tenant table after applying every run in order: each tenant's row
    from the latest run listing it. Tenants absent from later runs are kept."""
    rows = listing_rows(listing)
    latest = F.max_by(F.struct(*rows.columns), F.col("run_id"))
    return rows.groupBy("workspace_id").agg(latest.alias("_r")).select("_r.*")


def resolved_grants_by_run(listing: DataFrame, export: DataFrame) -> DataFrame:
    """Resolved assignments of every run (``run_id`` plus the synced-grant columns)."""
    return resolve_principals(expand_assignments(listing, export))


def run_status(listing: DataFrame, export: DataFrame,
               tolerated_error: str = TOLERATED_ERROR) -> DataFrame:
    """Per run: triage counts and whether its grants can be committed."""
    t = triage_responses(listing, export, tolerated_error)
    counts = [F.sum((F.col("status") == s).cast("long")).alias(f"n_{s}")
              for s in ("ok", "empty", "skipped", "failed", "missing")]
    return (t.groupBy("run_id")
            .agg(F.count_distinct("workspace_id").alias("n_listed"), *counts)
            .withColumn("complete", (F.col("n_failed") + F.col("n_missing")) == 0))


def last_complete_run(listing: DataFrame, export: DataFrame) -> DataFrame:
    """One row ``(run_id)``: the latest run whose grants can be committed."""
    return (run_status(listing, export).where("complete")
            .agg(F.max("run_id").alias("run_id")).where(F.col("run_id").isNotNull()))


def current_synced_grants(listing: DataFrame, export: DataFrame) -> DataFrame:
    """The synced grants table after the latest complete run (synced-grant columns)."""
    run = F.broadcast(last_complete_run(listing, export))
    resolved = resolved_grants_by_run(listing.join(run, "run_id", "left_semi"),
                                      export.join(run, "run_id", "left_semi"))
    return resolved.select(*SYNCED_GRANTS.fieldNames())


def current_synced_pairs(listing: DataFrame, export: DataFrame) -> DataFrame:
    """``(workspace_id, identity_name)`` of the synced grants after the latest complete run.

    A lean form of :func:`current_synced_grants` for access checks: the same
    pairs, possibly repeated, without resolving the other grant columns.
    """
    from tenantscope.functions.principals import identity_name
    from tenantscope.sources.assignments import RUN_KEYS, listed_tenants, unique_responses

    run = F.broadcast(last_complete_run(listing, export))
    listed = listed_tenants(listing.join(run, "run_id", "left_semi"))
    usable = (unique_responses(export.join(run, "run_id", "left_semi")
                               .where(F.col("error").isNull() & F.col("assignments").isNotNull())
                               .select(*RUN_KEYS, "assignments")))
    return (listed.join(usable, RUN_KEYS)
            .select("workspace_id", F.explode("assignments").alias("_a"))
            .select("workspace_id", identity_name("_a.principal").alias("identity_name")))


# -- replay jobs ------------------------------------------------------------

def _runs(listing: DataFrame) -> list[int]:
    """Run ids in ascending order; one value per sync run crosses to the driver."""
    return [r.run_id for r in listing.select("run_id").distinct().orderBy("run_id").collect()]


def apply_tenant_run(store: TableStore, listing: DataFrame, run_id: int,
                     name: str = TENANTS) -> None:
    """Upsert one run's listing on workspace_id as one commit, after checks."""
    batch = listing_rows(listing.where(F.col("run_id") == F.lit(run_id)))
    require_schema(batch, LISTING)
    try:
        require_unique_keys(batch, ["workspace_id"])
    except DuplicateKeyError as exc:
        raise DuplicateKeyError(f"run {run_id}: {exc}") from exc
    store.upsert(name, batch, ["workspace_id"], hashed("workspace_id"))


def _last_tenant_run(store: TableStore, name: str = TENANTS) -> int | None:
    """The last run applied to the tenant table; every run leaves its id on the tenants it lists."""
    return store.read(name).agg(F.max("run_id")).first()[0]


def sync_tenants(store: TableStore, listing: DataFrame, name: str = TENANTS) -> DataFrame:
    """Apply every run not yet applied, in run order; returns the tenant table."""
    store.ensure(name, LISTING, comment="Tenants, upserted on workspace_id per sync run", in_parts=True)
    last = _last_tenant_run(store, name)
    for run_id in _runs(listing):
        if last is None or run_id > last:
            apply_tenant_run(store, listing, run_id, name)
    return store.read(name)


@dataclass
class GrantSyncReport:
    run_id: int
    committed: bool
    n_skipped: int = 0
    blocking: list[tuple[int, str]] = field(default_factory=list)


def _triage_run(listing: DataFrame, export: DataFrame, run_id: int,
                tolerated_error: str) -> tuple[int, list[tuple[int, str]]]:
    """How many tenants are skipped, and the first tenants that stop the run, with their status."""
    t = triage_responses(listing.where(F.col("run_id") == run_id),
                         export.where(F.col("run_id") == run_id), tolerated_error)
    blocking = t.where(F.col("status").isin(*BLOCKING)).select("workspace_id", "status").orderBy("workspace_id")
    return t.where("status = 'skipped'").count(), [tuple(r) for r in blocking.limit(NAMED_BLOCKING).collect()]


def apply_grant_run(store: TableStore, listing: DataFrame, export: DataFrame, run_id: int,
                    name: str = SYNCED, tolerated_error: str = TOLERATED_ERROR) -> GrantSyncReport:
    """Replace the synced grants with one run's resolved rows, or abort untouched."""
    store.ensure(name, SYNCED_GRANTS, comment="Synced grants of the last complete sync run")
    skipped, blocking = _triage_run(listing, export, run_id, tolerated_error)
    report = GrantSyncReport(run_id, False, skipped, blocking)
    if skipped:
        log.info("run %s: %d tenants skipped (assignment APIs unavailable)", run_id, skipped)
    if blocking:
        return report
    rows = (resolved_grants_by_run(listing.where(F.col("run_id") == run_id),
                                   export.where(F.col("run_id") == run_id))
            .select(*SYNCED_GRANTS.fieldNames()).distinct())
    store.replace(name, rows, SYNCED_GRANTS)
    report.committed = True
    return report


def sync_grants(store: TableStore, listing: DataFrame, export: DataFrame,
                name: str = SYNCED, tolerated_error: str = TOLERATED_ERROR) -> DataFrame:
    """Replace the synced grants with the last run's, raising before any write
    when a listed tenant failed or did not answer."""
    run_id = _runs(listing)[-1]
    report = apply_grant_run(store, listing, export, run_id, name, tolerated_error)
    if not report.committed:
        raise SyncAbortedError(f"run {run_id}: blocking responses {report.blocking}")
    return store.read(name)


def sync_history(store: TableStore, listing: DataFrame, export: DataFrame,
                 tolerated_error: str = TOLERATED_ERROR, after_run: Callable[[int], None] | None = None) -> DataFrame:
    """Replay all runs in order, tenants then grants, recording one history row per run.

    A run's tenant upsert is committed even when its grants abort. A restart
    skips runs already recorded, so it resumes at the first unfinished run.
    ``after_run`` is called with each run's id once its tables are committed and
    before the run is recorded, so a restart may call it again for that run.
    """
    spark = store.spark
    store.ensure(HISTORY, HISTORY_SCHEMA, comment="One row per applied sync run")
    store.ensure(TENANTS, LISTING, comment="Tenants, upserted on workspace_id per sync run", in_parts=True)
    store.ensure(SYNCED, SYNCED_GRANTS, comment="Synced grants of the last complete sync run")
    status = {r.run_id: r for r in run_status(listing, export, tolerated_error).collect()}
    recorded = {r.run_id: r.grants_committed for r in store.read(HISTORY).select("run_id", "grants_committed").collect()}
    last = _last_tenant_run(store)
    for run_id in _runs(listing):
        if run_id in recorded:
            continue
        if last is None or run_id > last:
            apply_tenant_run(store, listing, run_id)
        s = status[run_id]
        committed = False
        if s.complete:
            committed = apply_grant_run(store, listing, export, run_id,
                                        tolerated_error=tolerated_error).committed
        # counted from the listing, as the table may already hold later runs
        ever_listed = listing.where(F.col("run_id") <= run_id).select("workspace_id").distinct().count()
        recorded[run_id] = committed
        grant_rows = store.read(SYNCED).count() if any(recorded.values()) else None
        row = (run_id, s.n_listed, s.n_ok, s.n_empty, s.n_skipped, s.n_failed, s.n_missing,
               ever_listed, committed, grant_rows)
        if after_run:
            after_run(run_id)
        store.append(HISTORY, spark.createDataFrame([row], HISTORY_SCHEMA))
    return store.read(HISTORY)
