"""Session helpers: caches filled alongside driver-paced work."""

from pyspark.sql import functions as F

from tenantscope.session import broadcast_if_small, reusable, while_filling


def test_while_filling_returns_the_work_and_fills_the_caches(spark):
    cache = reusable(spark.range(1000).select((F.col("id") % 7).alias("k")).distinct())
    out = while_filling([cache], lambda: spark.range(5).count())
    assert out == 5
    assert cache.count() == 7
    assert while_filling([], lambda: "no caches") == "no caches"


def test_a_side_is_broadcast_by_rows_and_bytes(spark):
    def hinted(side):
        return "strategy=broadcast" in spark.range(9).join(broadcast_if_small(side), "id")._jdf.queryExecution().optimizedPlan().toString()
    narrow = spark.range(100)
    assert hinted(narrow)
    assert not hinted(narrow.select("id", F.repeat(F.lit("x"), 1 << 20).alias("a.b")))
    assert not hinted(spark.range(500_001))
