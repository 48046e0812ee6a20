"""Read datasets: folders of exported tables, each stored as ``<name>.parquet``.

Every function in the ``queries`` modules takes a Spark session and a dataset folder.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.feed import RAW_SCHEMA, STAGED_SCHEMA
from quotemill.storage.files import escape_glob

_ARCHIVED_FILE_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, file_text string"
)

SCHEMAS = {
    "stored_quotes": STAGED_SCHEMA,
    "raw_quotes": RAW_SCHEMA,
    "inbound_files": f"{_ARCHIVED_FILE_SCHEMA}, folder string",
    "other_files": f"{_ARCHIVED_FILE_SCHEMA}, folder string",
    "variant_files": f"{_ARCHIVED_FILE_SCHEMA}, file_format string",
    "load_sources": "source_name string, folder string, target_schema string, target_table string",
    "check_rules": "rule_id bigint, model_name string, field_name string, check_kind string",
}


def table_path(dataset: str, table_name: str) -> str:
    return f"{dataset}/{table_name}.parquet"


def read_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob(table_path(dataset, table_name))
    )


def stored_quotes(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the staging table written by previous runs."""
    return read_table(spark, dataset, "stored_quotes")


def raw_quotes(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the raw loads that have not been staged yet."""
    return read_table(spark, dataset, "raw_quotes")
