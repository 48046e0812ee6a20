"""Per-key deduplication and top-N selection that reduce the data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.ordering import earliest, latest
from quotemill.operators.joins import lookup
from quotemill.storage.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Other columns break ties; nulls sort first."""
    return _deduplicate_by_key(df, keys, latest(*_total_order(df, keys, order)))


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Other columns break ties; nulls sort last."""
    return _deduplicate_by_key(df, keys, earliest(*_total_order(df, keys, order)))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the first ``places`` rows per key by ``order``, with the row number in ``place``.

    For limits up to 1,000, Spark applies the rank filter within each input partition first.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= places)


def last_batch_per_key(
    df: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Return all rows with the maximum ``batch_column`` for their key, including duplicates."""
    latest_batches = df.groupBy(*keys).agg(F.max(batch_column).alias(batch_column))
    return lookup(df, latest_batches, [*keys, batch_column], "left_semi")


def find_duplicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Return each duplicated row once, with its count in ``count_column``. Nulls compare equal.

    Rows are prefiltered by hash, so only those that share a hash are compared on all columns.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*df.columns))
    count = F.count("*").alias(count_column)
    is_duplicate = F.col(count_column) > 1
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").agg(count).where(is_duplicate).select("_hash")
    )
    candidates_df = lookup(hashed_df, duplicate_hashes, ["_hash"], "left_semi")
    return candidates_df.groupBy(*df.columns).agg(count).where(is_duplicate)


def _total_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> list[str]:
    return [*order, *(column for column in df.columns if column not in (*keys, *order))]


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated_df = df.groupBy(*keys).agg(agg_expr.alias("_chosen"))
    return deduplicated_df.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )
