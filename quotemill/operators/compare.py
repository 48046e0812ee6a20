"""Compare two DataFrames as multisets of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per side, as ``left_copies`` and ``right_copies``.

    The comparison is null-safe. It uses one aggregation, so heavily duplicated rows cause no skew.
    """
    is_left = F.col("_is_left")
    return (
        left.withColumn("_is_left", F.lit(True))
        .unionByName(right.withColumn("_is_left", F.lit(False)))
        .groupBy(*left.columns)
        .agg(
            F.count_if(is_left).alias("left_copies"),
            F.count_if(~is_left).alias("right_copies"),
        )
    )


def count_changes(
    first: DataFrame, second: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Return one row with both row counts and the number added and removed from first to second.

    ``shared`` holds additional rows common to both tables. They cancel out, so they are only counted.
    """
    if first.isEmpty() or second.isEmpty():
        # No rows can match when one side is empty, so the column values are not needed.
        first, second = first.select(), second.select()
    row_counts = compare_row_counts(first, second).select("left_copies", "right_copies")
    if shared is not None:
        row_counts = row_counts.union(shared.agg(F.count("*"), F.count("*")))
    count_diff = F.col("right_copies") - F.col("left_copies")
    return row_counts.agg(
        F.sum("left_copies").alias("rows_first"),
        F.sum("right_copies").alias("rows_second"),
        F.sum(F.when(count_diff > 0, count_diff)).alias("rows_added"),
        F.sum(F.when(count_diff < 0, -count_diff)).alias("rows_removed"),
    ).fillna(0)
