"""Skew-resistant deduplication for streams in which a row may have any number of duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on ``keys`` (default: all columns), emitting each key in the first batch it is in.

    Streaming ``dropDuplicates`` has no map-side combine, so all duplicates of a row would be
    shuffled to one task. An aggregation would combine, but without a watermark no other stateful
    operator may follow it. Rows are therefore deduplicated per input partition first.
    """
    keys = list(keys or df.columns)
    pre_deduped_df = df.withColumn("_origin", F.spark_partition_id()).dropDuplicates(
        [*keys, "_origin"]
    )
    return pre_deduped_df.drop("_origin").dropDuplicates(keys)
