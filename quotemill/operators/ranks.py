"""Exact ranks and percentiles, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled
from quotemill.operators.joins import lookup
from quotemill.operators.ordered import range_partition_and_sort, sum_preceding


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add ``below``, the key's count of smaller values, and ``total``, its overall count.

    ``histogram`` must have one row per key and value.
    """
    ordered = range_partition_and_sort(histogram, keys, [value_column])
    ranked_df = ordered.scan(below=sum_preceding(F.col(count_column))).rows()
    totals = ordered.rows().groupBy(*keys).agg(F.sum(count_column).alias("total"))
    if not keys:
        return ranked_df.withColumn("total", totals.scalar())
    return lookup(ranked_df, totals, keys, match_nulls=True)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, **fractions: float
) -> DataFrame:
    """Return each key's non-null count as ``total``, plus one percentile column per named fraction.

    Percentiles are linearly interpolated at the zero-based position fraction * (total - 1). Spark's
    ``percentile`` gives the same result but holds all of a key's distinct values in memory.
    """

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, F.col(value_column)))

    def interpolate_percentile(fraction: float) -> Column:
        position = float(fraction) * (F.col("total") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    histogram = df.where(filled(value_column)).groupBy(*keys, value_column).count()
    return (
        rank_histogram(histogram, keys, value_column, "count")
        .groupBy(*keys, "total")
        .agg(
            *(
                interpolate_percentile(fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )
