"""Semi and anti joins of Parquet files against key sets that are too large to broadcast.

Only the join keys are shuffled. Matches are then identified by their row positions in the files,
which take a few bytes each, so full rows can be filtered at the scan without a shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import semi_join
from quotemill.operators.reshape import create_local_dataframe
from quotemill.storage.files import plain_path
from quotemill.storage.scratch import materialize

# Group positions into blocks of 2,048 rows: few arrays to transfer, and each is fast to search.
_BLOCK_BITS = 11
_OVERHEAD_PER_BLOCK = 96


class RowMatches(NamedTuple):
    """The ``files`` that contain matching rows, and the offsets of those rows by file and block."""

    files: set[str]
    blocks: DataFrame

    def join(self, scan_df: DataFrame, how: str) -> DataFrame:
        """Filter a scan of these files to matched ('left_semi') or unmatched ('left_anti') rows."""
        block, offset = _block_and_offset(
            scan_df.metadataColumn("_metadata")["row_index"]
        )
        join_conditions = [
            scan_df.metadataColumn("_metadata")["file_path"] == F.col("_file"),
            block == F.col("_block"),
            F.array_contains("_offsets", offset),
        ]
        return scan_df.join(self.blocks, join_conditions, how)


def locate_matching_rows(
    scan_df: DataFrame,
    keys_df: DataFrame,
    max_broadcast_bytes: int,
    match_nulls: bool = False,
) -> RowMatches:
    """Find the rows of a Parquet scan that match ``keys_df``, which contains only key columns.

    The row positions are broadcast if their estimated size is at most ``max_broadcast_bytes``.
    """
    keys = keys_df.columns
    path_col = F.col("_metadata.file_path").alias("_file")
    positions_df = scan_df.select(
        *keys, path_col, F.col("_metadata.row_index").alias("_row")
    )
    # Paths are much longer than keys, so replace them with integer IDs to reduce shuffle size.
    paths = [path for (path,) in positions_df.select("_file").distinct().collect()]
    file_ids_df = create_local_dataframe(
        scan_df.sparkSession, enumerate(paths), "_file_no int, _file string"
    )
    encoded_df = positions_df.join(F.broadcast(file_ids_df), "_file").drop("_file")
    block, offset = _block_and_offset(F.col("_row"))
    blocks_df = materialize(
        semi_join(encoded_df, keys_df, keys, match_nulls)
        .groupBy("_file_no", block.alias("_block"))
        .agg(F.collect_list(offset).alias("_offsets"))
        .join(F.broadcast(file_ids_df), "_file_no")
        .drop("_file_no")
    )
    block_bytes = F.octet_length("_file") + 2 * F.size("_offsets") + _OVERHEAD_PER_BLOCK
    files, total_bytes = blocks_df.agg(
        F.collect_set("_file"), F.zeroifnull(F.sum(block_bytes))
    ).first()
    if total_bytes <= max_broadcast_bytes:
        blocks_df = F.broadcast(blocks_df)
    return RowMatches(set(map(plain_path, files)), blocks_df)


def _block_and_offset(row_index: Column) -> tuple[Column, Column]:
    return F.shiftright(row_index, _BLOCK_BITS), (row_index % 2**_BLOCK_BITS).cast(
        "smallint"
    )
