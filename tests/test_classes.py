"""Classes of principals give everyone the tenants they read, and share what is shared. All names are made up."""

import random

from tenantscope.operators.classes import access_classes
from tenantscope.operators.grants import principal_tenants
from tenantscope.operators.membership import membership_closure


def test_classes_hold_the_same_access_as_single_pairs(spark):
    draw = random.Random(8)
    members = [(f"u{i}", f"g{draw.randrange(6)}") for i in range(150)] + [("g0", "g1"), ("g1", "g0"), ("lonely", "empty")]
    grants = [(str(draw.randrange(40)), f"g{draw.randrange(6)}") for _ in range(60)] + [("7", f"u{i}") for i in range(0, 150, 50)]
    grants += [grants[0], ("007", "u3"), (None, "u4"), ("8", None)]
    closure = membership_closure(spark.createDataFrame(members, "member string, group_name string"))
    table = spark.createDataFrame(grants, "workspace_id string, identity_name string")
    classes = access_classes(table, closure)
    pairs = classes.members.join(classes.tenants, "class_id").select("principal", "workspace_id")
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, principal_tenants(table, closure).collect()))
    sizes = {r.class_id: r.n_principals for r in classes.tenants.collect()}
    assert sum(sizes.values()) == classes.members.count() > 5 * len(sizes)
