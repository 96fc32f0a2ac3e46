"""Tenant ids as text and as BIGINT.

Synced grants carry BIGINT tenant ids, hand-kept grants carry text. A text id
grants access only when it is the canonical decimal form of a BIGINT: an
optional '-', digits, no leading zeros (except '0'), no '+' and no spaces.
So '0042', ' 42' and '+42' grant nothing, and fact tables are never cast:
the grant side is parsed to BIGINT instead, which keeps partition pruning and
an integer join key on the large side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canonical_text(col: Column | str) -> Column:
    """The canonical decimal text of a BIGINT tenant id."""
    return _col(col).cast("string")


def is_canonical_id(col: Column | str) -> Column:
    """True when a text id is exactly the canonical form of some BIGINT."""
    c = _col(col)
    return F.coalesce(c.try_cast("bigint").cast("string") == c, F.lit(False))


def parse_canonical_id(col: Column | str) -> Column:
    """The BIGINT of a canonical text id, else null."""
    c = _col(col)
    as_long = c.try_cast("bigint")
    return F.when(as_long.cast("string") == c, as_long)
