"""Session-level helpers: reliable scratch space and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Largest small side that a join broadcasts, in rows and in bytes, after measuring it.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 << 20

MOST_CACHED = 64
CACHED: dict[str, deque[DataFrame]] = {}  # cached results by application, oldest first


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or a directory set earlier with
    ``SparkContext.setCheckpointDir``). On a cluster this must be a shared
    file system and an unset value is an error; only a local-mode session,
    which runs on one machine, gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for written tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint dir."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes: its values as text, and eight for each."""
    names = ["`" + c.replace("`", "``") + "`" for c in df.columns]
    return sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8) for c in names), F.lit(0)).cast("long")


def measure(df: DataFrame) -> tuple[int, int]:
    """The number of rows of ``df`` and about how many bytes they take."""
    rows, size = df.agg(F.count("*"), F.sum(row_bytes(df))).first()
    return rows, size or 0


def may_broadcast(rows: int, size: int) -> bool:
    return rows <= BROADCAST_MAX_ROWS and size <= BROADCAST_MAX_BYTES


def materialize_measured(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Checkpoint ``df`` and measure it with the same computation.

    The measuring job computes the rows and the checkpoint is written right
    after it from the same shuffle outputs, so nothing is derived twice.
    """
    checkpoint_root(df.sparkSession)
    cp = df.checkpoint(eager=False)
    return cp, *measure(cp)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows, as ``materialize_measured`` does."""
    checkpoint_root(df.sparkSession)
    cp = df.checkpoint(eager=False)
    return cp, cp.count()


def reusable(df: DataFrame) -> DataFrame:
    """Cache ``df`` in memory and on disk for those who hold the result.

    Spark uses a cached plan for every later query with an equal plan, also after
    the files it read have changed. A condition of its own, always true, keeps
    this one apart, so grants that change are seen by the next read in the same
    session. Only the latest ``MOST_CACHED`` results stay cached; older ones are
    computed again if needed, as are blocks lost with an executor.
    """
    own = df.where(F.lit(uuid.uuid4().hex).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    held = CACHED.setdefault(df.sparkSession.sparkContext.applicationId, deque())
    held.append(own)
    if len(held) > MOST_CACHED:
        held.popleft().unpersist()
    return own


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` only when its measured rows and bytes prove it small.

    The side is cached and measured once; the join then reads the cache.
    Larger sides are returned as they are and joined by shuffle, where
    adaptive execution may still split skewed partitions.
    """
    small = reusable(df)
    return F.broadcast(small) if may_broadcast(*measure(small)) else small


def while_filling(caches: Sequence[DataFrame], work: Callable[[], T]) -> T:
    """Run ``work`` while concurrent jobs compute the reusable ``caches``.

    Jobs of one session run side by side, so driver-paced work made of many
    small jobs (a level-by-level search) overlaps with filling caches it does
    not depend on instead of leaving executor cores idle.
    """
    with ThreadPoolExecutor(max_workers=max(len(caches), 1)) as pool:
        pending = [pool.submit(df.count) for df in caches]
        out = work()
        for p in pending:
            p.result()
    return out
