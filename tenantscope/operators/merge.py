"""Upsert semantics as a join: matched rows are replaced, new rows inserted, others kept.

Keys are ANDed equalities, so a null key never matches and such source rows
are inserted. Every target row matched by a key takes that source row, as a
SQL MERGE with "update all" does. Duplicate non-null source keys are
rejected, since they would make the result depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The upsert source holds one non-null key more than once."""


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    non_null = source.where(cond)
    dup = non_null.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"duplicate source key {dup[0].asDict()}")


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
               check_keys: bool = True) -> DataFrame:
    """The target after upserting ``source`` on ``keys``; nothing is ever deleted."""
    keys = list(keys)
    if check_keys:
        require_unique_keys(source, keys)
    cols = target.columns
    src = source.select(*cols)
    kept = target.join(src.select(*keys), keys, "left_anti")
    replaced = src.join(target.select(*keys), keys, "inner").select(*cols)
    inserted = src.join(target.select(*keys), keys, "left_anti").select(*cols)
    return kept.unionByName(replaced).unionByName(inserted)
