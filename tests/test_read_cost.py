"""Measured reads: what storage gave, not what files hold."""

import os

from tenantscope.plans.read_cost import COUNT_BYTES, measure_read, restricted_read_cost


def test_a_restricted_read_takes_less_from_a_sorted_table(spark, work_dir):
    rows = spark.range(40_000).selectExpr("id DIV 4000 AS WORKSPACE_ID", "id", "sha2(CAST(id AS STRING), 256) AS filler")
    path = f"{work_dir}/t.parquet"
    rows.repartitionByRange(10, "WORKSPACE_ID").write.parquet(path)
    size = sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.endswith(".parquet"))
    full = measure_read(spark.read.options(**COUNT_BYTES).parquet(path))
    assert full.rows == full.scan_rows == 40_000 and 0.9 * size < full.scan_bytes < 1.2 * size

    entitled = spark.createDataFrame([(3, "a"), (99, None)], "workspace_id long, workspace_name string")
    r = restricted_read_cost(spark, {"t": path, "again": path}, entitled).collect()
    assert [x.table_name for x in r] == ["t", "again"]
    for x in r:
        assert x.visible_rows == 4_000 and x.full_scan_rows == 40_000 and 4_000 <= x.restricted_scan_rows < 12_000
        assert 0 < x.restricted_scan_bytes < x.full_scan_bytes / 2


def test_a_caller_without_tenants_reads_nothing(spark, work_dir):
    spark.range(100).selectExpr("CAST(id AS STRING) AS workspace_id").write.parquet(f"{work_dir}/t")
    none = spark.createDataFrame([], "workspace_id long, workspace_name string")
    (row,) = restricted_read_cost(spark, {"t": f"{work_dir}/t"}, none).collect()
    assert row.visible_rows == 0 and row.full_scan_rows == 100 and row.restricted_scan_bytes is not None
