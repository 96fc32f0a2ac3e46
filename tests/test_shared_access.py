"""Access in two parts holds every readable pair once, without listing what wide groups share. All names are made up."""

import random

from pyspark.sql import functions as F

from tenantscope.operators.grants import principal_tenants
from tenantscope.operators.membership import membership_closure
from tenantscope.operators.shared_access import shared_access


def test_both_parts_hold_every_pair_once(spark):
    draw = random.Random(8)
    members = [(f"u{i}", f"g{draw.randrange(30)}") for i in range(400)] + [("g0", "g1"), ("g1", "g0"), ("lonely", "empty")]
    members += [(f"u{i}", "everyone") for i in range(300)]
    grants = [(str(draw.randrange(90)), f"g{draw.randrange(30)}") for _ in range(90)] + [("7", f"u{i}") for i in range(0, 400, 9)]
    grants += [(str(t), "everyone") for t in range(80)] + [grants[0], ("007", "u3"), (None, "u4"), ("8", None)]
    closure = membership_closure(spark.createDataFrame(members, "member string, group_name string"))
    table = spark.createDataFrame(grants, "workspace_id string, identity_name string")
    access = shared_access(table, closure)
    through = access.members.join(access.of_members(access.shared), "acts_as").select("principal", "workspace_id")
    expected = principal_tenants(table, closure)
    assert sorted(map(tuple, through.unionByName(access.rest).collect())) == sorted(map(tuple, expected.collect()))
    assert access.rest.count() < expected.count() / 20
    readers = expected.groupBy("workspace_id").agg(F.count("*").alias("n_principals"))
    assert sorted(map(tuple, access.readers().collect())) == sorted(map(tuple, readers.collect()))
    labels = spark.createDataFrame([(t, f"name {t}") for t in range(50)], "workspace_id long, workspace_name string")
    named = expected.join(labels, "workspace_id", "left").select("principal", "workspace_id", "workspace_name")
    readable = access.readable(labels).select(named.columns)
    assert sorted(map(str, readable.collect())) == sorted(map(str, named.collect()))


def test_members_of_a_wide_group_are_spread_over_tasks(spark):
    """Their tenants are listed where the members are, so a single task must not hold them all."""
    closure = spark.createDataFrame([(f"u{i}", "everyone") for i in range(400)], "principal string, identity_name string")
    table = spark.createDataFrame([(str(t), "everyone") for t in range(50)], "workspace_id string, identity_name string")
    labels = spark.createDataFrame([(1, "one")], "workspace_id long, workspace_name string")
    tasks = shared_access(table, closure).readable(labels).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()
    assert sum(r.n for r in tasks) == 20000 and max(r.n for r in tasks) < 10000
