"""Resolving an assignment's principal struct to one identity name and kind.

The name is the first non-null of user, service principal and group name, and
the kind names that same field; a principal with none set keeps null for both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Principal struct fields in precedence order, with the kind each one denotes.
PRINCIPAL_KINDS = (
    ("user_name", "user"),
    ("service_principal_name", "service_principal"),
    ("group_name", "group"),
)


def identity_name(principal: Column | str = "principal") -> Column:
    p = F.col(principal) if isinstance(principal, str) else principal
    return F.coalesce(*[p.getField(field) for field, _ in PRINCIPAL_KINDS])


def identity_type(principal: Column | str = "principal") -> Column:
    p = F.col(principal) if isinstance(principal, str) else principal
    expr = None
    for field, kind in PRINCIPAL_KINDS:
        cond = p.getField(field).isNotNull()
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr
