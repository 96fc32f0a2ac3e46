"""Column expressions on texts shared by the operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.session import materialize


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does just that on pure ASCII texts and is much faster than
    ``translate``, which therefore serves only the other texts.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def document_key(doc_id: Column, text: Column) -> Column:
    """The document's id; one without an id is told apart by a hash of its text, above all usual ids."""
    hashed = F.shiftrightunsigned(F.xxhash64(whole_text(text)), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(doc_id.cast("long"), hashed)


def few_rows(df: DataFrame, most: int = 200_000) -> DataFrame:
    """``df``, written once and marked for broadcast if it has at most ``most`` rows.

    For narrow tables (a few numbers or words a row); larger ones are joined by shuffle.
    """
    written = materialize(df)
    return F.broadcast(written) if written.count() <= most else written
