"""What a read really takes from a table's storage, measured while it runs.

Spark counts the rows a scan returns and the bytes its tasks read; both are looked up
when the query has ended. Row groups and partitions that a filter skips do not count,
so the figures tell how well a table's layout serves restricted reads.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.operators.access import restrict

# Bytes that Parquet reads in parallel ranges escape Spark's counters, so measured reads do without them.
COUNT_BYTES = {"parquet.hadoop.vectored.io.enabled": "false"}
SCHEMA = ("table_name string, visible_rows bigint, full_scan_rows bigint, restricted_scan_rows bigint, "
          "full_scan_bytes bigint, restricted_scan_bytes bigint")


class ReadCost(NamedTuple):
    rows: int  # rows that the read returns
    scan_rows: int  # rows that came from storage
    scan_bytes: int


def _file_scans(node) -> Iterator:
    """The scans of files in an executed plan; cached relations are not searched."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from _file_scans(node.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _file_scans(node.plan())
    elif kind == "FileSourceScanExec":
        yield node
    else:
        children = node.children()
        for i in range(children.size()):
            yield from _file_scans(children.apply(i))


def _stage_inputs(spark: SparkSession, group: str) -> Iterator[tuple[int, int]]:
    """Rows and bytes that each finished stage of a job group took in."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = sc._jsc.sc().statusStore()
    for job in sc.statusTracker().getJobIdsForGroup(group):
        for stage in sc.statusTracker().getJobInfo(job).stageIds:
            data = store.lastStageAttempt(stage)
            yield data.inputRecords(), data.inputBytes()


def measure_read(df: DataFrame) -> ReadCost:
    """Read ``df`` to the end, all columns, and tell what its file scan took.

    ``df`` reads one table from files; what it is joined with must be cached or small
    local data. Only two numbers reach the driver.
    """
    spark = df.sparkSession
    names = ["`" + c.replace("`", "``") + "`" for c in df.columns]
    whole = df.agg(F.count("*"), F.bit_xor(F.xxhash64(*names)))
    group = f"read-{uuid.uuid4().hex}"
    before = {k: spark.sparkContext.getLocalProperty(k) for k in ("spark.jobGroup.id", "spark.job.description")}
    spark.sparkContext.setJobGroup(group, "measured read")
    try:
        rows = whole.collect()[0][0]
    finally:
        for k, v in before.items():
            spark.sparkContext.setLocalProperty(k, v)
    scanned = sum(scan.metrics().apply("numOutputRows").value() for scan in _file_scans(whole._jdf.queryExecution().executedPlan()))
    # The scan has a stage of its own, or shares it with work that reads nothing: the one with as many rows.
    return ReadCost(rows, scanned, max((size for n, size in _stage_inputs(spark, group) if n == scanned), default=0))


def restricted_read_cost(spark: SparkSession, paths: dict[str, str], entitled: DataFrame, key: str = "workspace_id") -> DataFrame:
    """Per table of ``paths``: what an unfiltered read takes from it, and what a read restricted to ``entitled`` takes.

    A table's tenant column may be written in any case.
    """
    out = []
    for name, path in paths.items():
        facts = spark.read.options(**COUNT_BYTES).parquet(path)
        column = next(c for c in facts.columns if c.lower() == key)
        full = measure_read(facts)
        mine = measure_read(restrict(facts.withColumnRenamed(column, key), entitled))
        out.append((name, mine.rows, full.scan_rows, mine.scan_rows, full.scan_bytes, mine.scan_bytes))
    return spark.createDataFrame(out, SCHEMA)
