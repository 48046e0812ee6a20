"""Aggregates that select the first or last row of a group.

They support partial aggregation, so a group of any size shuffles one row per input partition. Each
returns a struct of the given columns, which can be aggregated again with ``max`` or ``min``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest(*columns: str, where: Column | None = None) -> Column:
    """Return the last row matching ``where``, ordered by ``columns`` with nulls first."""
    row = F.struct(*columns)
    return F.max(row if where is None else F.when(where, row))


def earliest(*columns: str, where: Column | None = None) -> Column:
    """Return the first row matching ``where``, ordered by ``columns`` with nulls last."""
    fields = []
    for column in columns:
        fields += [F.isnull(column).alias(f"lacks_{column}"), column]
    row = F.struct(*fields)
    return F.min(row if where is None else F.when(where, row))
