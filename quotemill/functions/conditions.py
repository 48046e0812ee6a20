"""Column predicates shared across jobs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def filled(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)
