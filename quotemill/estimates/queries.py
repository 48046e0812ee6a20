"""Entry points for running the approximate queries on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.estimates import known_quotes, sketches
from quotemill.sources.dataset import raw_quotes, stored_quotes
from quotemill.storage.warehouse import Warehouse


def approx_distinct_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate distinct customers and applications per brand and month, per brand and overall."""
    return sketches.distinct_counts(stored_quotes(spark, dataset))


def approx_rolling_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Store daily sketches and use them to estimate active customers over 1, 7 and 30 days."""
    return sketches.active_customers(
        Warehouse.scratch(spark), stored_quotes(spark, dataset)
    )


def approx_value_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate loan value and income quantiles by brand and loan type."""
    return sketches.value_quantiles(stored_quotes(spark, dataset))


def approx_frequent_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Find heavy-hitter keys, such as shared accounts and placeholder values."""
    return sketches.frequent_values(stored_quotes(spark, dataset))


def approx_known_quotes(spark: SparkSession, dataset: str) -> DataFrame:
    """Store a Bloom filter and use it to flag raw quotes that may already be staged."""
    staged = stored_quotes(spark, dataset)
    raw = raw_quotes(spark, dataset)
    return known_quotes.screen_raw(Warehouse.scratch(spark), staged, raw)
