"""Many-to-one joins that stay eligible for Spark's skew join optimization.

Adaptive query execution splits a skewed join partition only if both inputs come directly from a
shuffle and no downstream operator relies on the join's partitioning. A lookup table that was just
aggregated by the join key violates the first condition, and grouping by that key afterwards
violates the second. Null-safe equality uses a different partitioning, which avoids both problems.
Spark still broadcasts a side that is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to ``table``, which must be unique on ``keys``.

    Null join keys never match unless ``match_nulls`` is set. If they are common, set ``spread_by``
    to a high-cardinality column to salt those rows across all tasks and avoid skew.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [F.equal_null(left, right) for left, right in right_keys.items()]
    if not match_nulls:
        table = table.where(filled(*keys))
        if how in ("inner", "left_semi"):
            rows = rows.where(filled(*keys))
        elif spread_by:
            # The right-side salt is always 0, but Spark does not partition by a literal.
            salt = F.when(filled(*keys), 0).otherwise(F.hash(spread_by))
            conditions.append(salt == (~filled(*right_keys.values())).cast("int"))
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose keys appear in ``right_df``."""
    return lookup(
        rows, right_df.select(*keys).distinct(), keys, "left_semi", match_nulls
    )


def anti_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose keys do not appear in ``right_df``."""
    return lookup(
        rows, right_df.select(*keys).distinct(), keys, "left_anti", match_nulls
    )
