"""Schemas and reader for corpus tables, stored as ``<name>.parquet`` in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.dataset import table_path
from quotemill.storage.files import escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read the declared columns that exist in a corpus table, cast to their declared types."""
    df = spark.read.parquet(escape_glob(table_path(dataset, name)))
    declared_types = dict(column.split() for column in SCHEMAS[name].split(", "))
    present_cols = (column for column in declared_types if column in df.columns)
    return df.select(
        [df[column].cast(declared_types[column]) for column in present_cols]
    )
