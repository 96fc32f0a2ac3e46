"""Classes of principals with the same access.

Most principals read exactly the tenants that many others read, as access comes from
shared groups. Identities granted the same tenants form one set, and principals that act
through the same sets form one class. Their access is compared once per class instead
of once per principal.

A set is named by its size and two exclusive-or sums of its elements' hashes. These are
added up in parts, so a group that holds most tenants is never gathered in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.operators.grants import granted_pairs
from tenantscope.session import reusable


@dataclass(frozen=True)
class AccessClasses:
    members: DataFrame  # (principal, class_id): every principal that reads anything
    tenants: DataFrame  # (class_id, workspace_id, n_principals): what a class reads, and its size
    held: DataFrame  # (class_id, set_id): the sets through which a class reads
    of_set: DataFrame  # (set_id, workspace_id): the tenants of a set


def set_name(element: str) -> Column:
    """A name for the set of a group's elements, which must be distinct; equal sets have equal names."""
    sums = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), F.col(element)))) for seed in (1, 2)]
    return F.concat_ws("-", F.count(element), *sums)


def access_classes(grants: DataFrame, closure: DataFrame) -> AccessClasses:
    """Group the principals of ``closure`` by the tenants that ``grants`` give their identities."""
    pairs = reusable(granted_pairs(grants))
    sets = pairs.groupBy("identity_name").agg(set_name("workspace_id").alias("set_id"))
    held = reusable(closure.select("principal", "identity_name").join(sets, "identity_name").select("principal", "set_id").distinct())
    members = held.groupBy("principal").agg(set_name("set_id").alias("class_id"))
    # One identity stands for its set, and one principal for its class.
    of_set = pairs.join(sets.groupBy("set_id").agg(F.min("identity_name").alias("identity_name")), "identity_name").select("set_id", "workspace_id")
    first = members.groupBy("class_id").agg(F.min("principal").alias("principal"), F.count("*").alias("n_principals"))
    of_class = held.join(first, "principal")
    tenants = of_class.join(of_set, "set_id").select("class_id", "workspace_id", "n_principals").distinct()
    return AccessClasses(members, tenants, of_class.select("class_id", "set_id"), of_set)
