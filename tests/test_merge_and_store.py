"""Upsert semantics and the store's writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tenantscope.functions.schema import SchemaMismatchError
from tenantscope.operators.merge import DuplicateKeyError, merge_rows
from tenantscope.sinks.store import TableStore, hashed

KV = "k bigint, v string"


def rows(df):
    return sorted(((r.k is None, r.k or 0, r.v) for r in df.collect()))


def test_upsert_replaces_matches_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n")], KV)
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], KV)
    expected = spark.createDataFrame([(1, "a"), (2, "B"), (2, "B"), (3, "C"), (None, "n"), (None, "N")], KV)
    assert rows(merge_rows(target, source, ["k"])) == rows(expected)


def test_duplicate_source_key_raises_and_store_keeps_rows(spark, work_dir):
    store = TableStore(spark, work_dir)
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    store.ensure("t", target.schema, in_parts=True)
    store.upsert("t", target, ["k"], hashed("k"))
    bad = spark.createDataFrame([(2, "B"), (2, "X")], KV)
    with pytest.raises(DuplicateKeyError):
        store.upsert("t", bad, ["k"], hashed("k"))
    assert rows(store.read("t")) == rows(target)


def test_upsert_is_idempotent(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.ensure("t", spark.createDataFrame([], KV).schema, in_parts=True)
    store.upsert("t", spark.createDataFrame([(1, "a")], KV), ["k"], hashed("k"))
    source = spark.createDataFrame([(1, "A"), (5, "e")], KV)
    store.upsert("t", source, ["k"], hashed("k"))
    once = rows(store.read("t"))
    store.upsert("t", source, ["k"], hashed("k"))
    assert rows(store.read("t")) == once == rows(spark.createDataFrame([(1, "A"), (5, "e")], KV))


def test_failed_write_leaves_the_table(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.replace("t", spark.createDataFrame([(1, "a")], KV))
    failing = spark.createDataFrame([(2, "b")], KV).withColumn(
        "v", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")).cast("string"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert rows(store.read("t")) == [(False, 1, "a")]


def test_schema_check_ignores_nullability_only(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.ensure("t", spark.createDataFrame([], KV).schema, comment="kv")
    with pytest.raises(SchemaMismatchError):
        store.append("t", spark.createDataFrame([("x", 1)], "v string, k bigint"))
    store.append("t", spark.createDataFrame([(1, "a")], KV).select(F.coalesce("k", F.lit(0)).alias("k"), "v"))
    assert rows(store.read("t")) == [(False, 1, "a")]
    assert store.comment("t") == "kv"


def test_appends_accumulate_and_replace_starts_over(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.ensure("t", spark.createDataFrame([], KV).schema)
    store.append("t", spark.createDataFrame([(1, "a")], KV))
    store.append("t", spark.createDataFrame([(2, "b")], KV))
    assert len(rows(store.read("t"))) == 2
    store.replace("t", spark.createDataFrame([(3, "c")], KV))
    assert rows(store.read("t")) == [(False, 3, "c")]



def files(folder):
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_an_upsert_writes_only_what_it_touches(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.ensure("t", spark.createDataFrame([], KV).schema, in_parts=True)
    store.upsert("t", spark.range(200).selectExpr("id AS k", "'old' AS v"), ["k"], hashed("k"))
    store.publish("t", "upsert_test")
    before = files(work_dir)
    TableStore(spark, work_dir).upsert("t", spark.createDataFrame([(7, "new")], KV), ["k"], hashed("k"))
    gone = set(before) - set(files(work_dir))
    assert len({f.rsplit("/", 2)[1] for f in gone}) == 1 and len(before) > 8
    for table in (store.read("t"), spark.table("upsert_test.t")):
        assert table.columns == ["k", "v"] and table.count() == 200 and [r.k for r in table.where("v = 'new'").collect()] == [7]


def test_a_new_session_finds_the_tables(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.replace("whole", spark.createDataFrame([(1, "a")], KV))
    store.ensure("parts", spark.createDataFrame([], KV).schema, in_parts=True)
    store.upsert("parts", spark.createDataFrame([(1, "a"), (2, "b")], KV), ["k"], hashed("k"))
    for name in ("whole", "parts"):  # only the catalog entries go, as when a session ends
        spark.sql(f"DROP TABLE {store.table(name)}")
    again = TableStore(spark, work_dir)
    assert rows(again.read("whole")) == [(False, 1, "a")] and again.read("parts").count() == 2
    again.upsert("parts", spark.createDataFrame([(2, "B")], KV), ["k"], hashed("k"))
    assert rows(again.read("parts")) == [(False, 1, "a"), (False, 2, "B")]


def test_tasks_do_not_multiply_the_files_of_a_table_in_parts(spark, work_dir):
    store = TableStore(spark, work_dir)
    rows = spark.range(0, 4000, 1, 40).selectExpr("id AS k", "'v' AS v")
    store.ensure("t", rows.schema, in_parts=True)
    store.replace_parts("t", rows, hashed("k", parts=5))
    assert store.read("t").count() == 4000
    assert len(list(Path(work_dir, "t").rglob("*.parquet"))) == 5
