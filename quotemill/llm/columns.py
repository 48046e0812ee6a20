"""Column expressions shared by the corpus operators."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def unused_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def utf8_or_empty(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document key that tolerates duplicate or null ids and sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col).cast("string")).alias("digest"),
    )


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)
