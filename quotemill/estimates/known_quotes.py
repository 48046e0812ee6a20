"""Classify quotes as definitely new or possibly stored with a Bloom filter, not a staging join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled
from quotemill.operators.bloom import BloomFilter
from quotemill.storage.table import Table
from quotemill.storage.warehouse import Warehouse

SUMMARY_TABLE = "summaries.staged_quotes"


def screen_raw(warehouse: Warehouse, staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Rebuild and store the staging Bloom filter for later loads, then probe it with raw quotes."""
    filter_table = warehouse.table(SUMMARY_TABLE)
    write_quote_bloom_filter(filter_table, staged)
    return flag_possibly_stored_quotes(filter_table, raw)


def write_quote_bloom_filter(filter_table: Table, staged: DataFrame) -> None:
    """Write a Bloom filter of the staged quote references, using about 3 bytes per row."""
    bloom_filter = BloomFilter.of(staged, "quote_ref", capacity=staged.count())
    filter_table.overwrite(
        bloom_filter.words, note={"word_count": bloom_filter.word_count}
    )


def flag_possibly_stored_quotes(filter_table: Table, raw: DataFrame) -> DataFrame:
    """Return each raw quote's row count and ``maybe_stored`` flag; false means definitely new."""
    version = filter_table.version()
    bloom_filter = BloomFilter(filter_table.read(version), version.note["word_count"])
    quote_counts = (
        raw.where(filled("quote_ref"))
        .groupBy("quote_ref")
        .agg(F.count("*").alias("raw_rows"))
    )
    return bloom_filter.probe(quote_counts, "quote_ref", "maybe_stored")
