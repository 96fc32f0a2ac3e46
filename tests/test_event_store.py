"""The event store and the actor summary. All events are made up."""

import datetime as dt

from tenantscope import jobs
from tenantscope.duckdb_sql import EXACT_ACTIVE_ACTORS
from tenantscope.operators.access import filter_entitled
from tenantscope.plans.event_store import EVENTS, load_events
from tenantscope.plans.read_cost import COUNT_BYTES, measure_read
from tenantscope.sinks.store import TableStore
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_dir

SCHEMA = "event_id string, workspace_id bigint, event_time timestamp, ingested_at timestamp, note string"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_loads_add_each_event_once_however_they_are_split(spark, work_dir):
    rows = [(f"e{i}", i % 7 or None, at(1 + i % 5, i % 24), at(1 + i % 5 + i % 3, 23), "x") for i in range(90)]
    rows += rows[:9] + [(rows[0][0], rows[0][1], rows[0][2], at(9), "x")]  # delivered again, once on a later day
    events = spark.createDataFrame(rows, SCHEMA)
    together, apart = TableStore(spark, f"{work_dir}/together"), TableStore(spark, f"{work_dir}/apart")
    report = sorted(map(tuple, load_events(together, events).collect()))
    daily = []
    for day in sorted({r[3].date() for r in rows}):
        daily += map(tuple, load_events(apart, events.where(events.ingested_at.cast("date") == day)).collect())
    assert report == daily
    assert sum(r[1] for r in report) == 100 and sum(r[2] for r in report) == 90 == report[-1][-1]
    assert report[-1][1:5] == (1, 0, 0, None)
    stored = spark_rows(together.read(EVENTS))[1]
    assert stored == spark_rows(apart.read(EVENTS))[1] == spark_rows(spark.createDataFrame(rows[:90], SCHEMA))[1]

    again = load_events(together, events).collect()
    assert {(r.n_added, r.store_rows) for r in again} == {(0, 90)} and together.read(EVENTS).count() == 90


def test_a_reader_of_few_tenants_skips_most_of_the_store(spark, work_dir):
    events = spark.range(60_000).selectExpr(
        "CAST(id AS STRING) AS event_id", "id % 50 AS workspace_id", "TIMESTAMP '2024-01-01' + make_interval(0, 0, 0, id % 2) AS event_time",
        "TIMESTAMP '2024-01-03' AS ingested_at", "sha2(CAST(id AS STRING), 256) AS note")
    store = TableStore(spark, work_dir)
    load_events(store, events)
    read = measure_read(filter_entitled(spark.read.options(**COUNT_BYTES).parquet(store.path(EVENTS)),
                                        spark.createDataFrame([(7,)], "workspace_id bigint")))
    assert read.rows == 1_200 and read.scan_rows < 12_000


def test_active_actors_come_close_to_the_exact_numbers(spark):
    for folder in ("odd", "sf0.01"):
        root = data_dir(folder)
        columns, exact = duck_rows(duck(root), EXACT_ACTIVE_ACTORS)
        got_columns, got = spark_rows(jobs.active_actors_by_group(spark, root))
        assert got_columns == columns and sum(got.values()) == len(got) == len(exact)
        numbers = {row[:4]: row[4] for row in exact}
        off = [abs(row[4] - numbers[row[:4]]) / max(numbers[row[:4]], 20) for row in got]  # events are exact
        assert max(off) <= 0.15 and sum(o > 0.05 for o in off) <= len(off) / 20
