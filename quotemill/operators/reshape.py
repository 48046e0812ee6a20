"""Helpers for creating, unioning and splitting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions.times import time_literal


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def split_at_median_time(df: DataFrame, column: str) -> list[DataFrame]:
    """Split ``df`` at the approximate median timestamp in ``column``; nulls go in the first half."""
    median = df.agg(F.approx_percentile(column, 0.5, 100).cast("string")).first()[0]
    timestamp = F.col(column)
    cutoff = time_literal(median)
    return [
        df.where(timestamp.isNull() | (timestamp <= cutoff)),
        df.where(timestamp > cutoff),
    ]


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter that
    uses it. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
