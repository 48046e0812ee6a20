"""List and read the files that senders deliver to a landing folder.

A file name like ``2025-03-30T05-10-00_17.csv`` encodes the arrival time and file id. Any other
file uses its modification time (in UTC) as the arrival time, and counts as a new delivery each
time it is overwritten. Names that start with a dot or an underscore are ignored, so senders can
upload under such a name and rename the file when the upload completes.

Senders may deliver to one folder per day, and seal it with a ``_SUCCESS`` marker when complete.
Once a job has processed all files in a sealed folder, the folder is closed and not listed again.
"""

from collections.abc import Collection
from datetime import date, datetime
from functools import cache, cached_property
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import MICROSECOND, time_literal
from quotemill.storage.files import (
    ANY_FILE_AGE,
    FileSystem,
    escape_glob,
    input_file_table,
)

# Files up to this size are read as a single value; larger files are read in parallel input splits.
MAX_WHOLE_FILE_BYTES = 16 * 2**20

# Composite key of a delivered file. Senders choose their own ids and may overwrite a path.
FILE_KEY = ("file_id", "file_path")

SUCCESS_MARKER = "_SUCCESS"

# Broadcast file lists up to this size to avoid shuffling the file contents in the join.
_BROADCAST_LIST_BYTES = 256 * 2**20
_BYTES_PER_ENTRY = 100

# By default Spark assigns at most 32 files to a task, however small, so task startup and write
# overhead outweigh the processing. Coalesce small files into partitions of at most 16 MB instead.
_MAX_SMALL_FILE_BYTES = 64 * 2**10
_SMALL_FILES_PER_TASK = 256

_TIMESTAMPED_NAME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)T(\d\d)-(\d\d)-(\d\d(?:\.\d{1,6})?)_(-?\d+)\..*"
)
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate)$"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


class FileSelection(NamedTuple):
    """A file list with its arrival time range, estimated memory use and file size statistics."""

    files: DataFrame
    since: str | None
    until: str | None
    list_bytes: int
    tiny_files: int
    any_split: bool


def timestamped_file_name(
    received_at: Column, file_id: Column, extension: Column
) -> Column:
    """Build a file name that encodes the arrival time and file id."""
    timestamp = F.translate(received_at.cast("string"), " :", "T-")
    return F.format_string("%s_%s.%s", timestamp, file_id, extension)


def delivery_days(files_df: DataFrame) -> list[date]:
    """Return the distinct dates on which files were received, oldest first."""
    return sorted(
        day for (day,) in files_df.select(F.to_date("received_at")).distinct().collect()
    )


class Landing:
    """The files at or under ``folder``, excluding ``closed`` folders, as listed on first access."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        largest_whole: int = MAX_WHOLE_FILE_BYTES,
        closed: Collection[str] = (),
    ):
        self._spark = spark
        self._system = FileSystem(spark, folder)
        self._largest_whole = largest_whole
        self._closed = set(closed)

    @cached_property
    def is_read_whole(self) -> Column:
        """Whether a file in ``files`` is small and uncompressed, and so read by ``with_text``."""
        return self._fits_whole(F.col("file_path"), F.col("file_size"))

    def files(self) -> DataFrame:
        """List each file's file_id, file_path, received_at and file_size without opening it."""
        # Scans skip zero-byte files; they only appear in the input file list.
        listed_df = input_file_table(self._contents).select(_file_path("uri"))
        scanned_df = self._contents.select(_file_path(), "length", "modificationTime")
        scanned_df = scanned_df.coalesce(self._spark.sparkContext.defaultParallelism)
        return (
            listed_df.join(scanned_df, "file_path", "left")
            .select(*_file_columns())
            .hint("rebalance")
        )

    def sealed_folders(self) -> set[str]:
        """Return the names of folders that have a ``_SUCCESS`` marker but are not closed."""
        return set(self._system.folders_with(SUCCESS_MARKER)) - self._closed

    def folder_name(self) -> Column:
        """Return the first path segment below the landing root for a row of ``files``."""
        path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
        return F.substring_index(
            F.substr(path, F.lit(len(self._system.root) + 2)), "/", 1
        )

    def select(self, files_df: DataFrame) -> FileSelection:
        """Compute the statistics needed to read a subset of ``files``."""
        stats_df = files_df.agg(
            F.min("received_at").cast("string"),
            F.max("received_at").cast("string"),
            F.zeroifnull(F.sum(F.octet_length("file_path") + _BYTES_PER_ENTRY)),
            F.count_if(F.col("file_size") <= _MAX_SMALL_FILE_BYTES),
            F.count_if(~self.is_read_whole) > 0,
        )
        return FileSelection(files_df, *stats_df.first())

    def with_text(self, selection: FileSelection) -> DataFrame:
        """Return the selected files that are read whole, with their contents in ``file_text``."""
        pruned_df = self._opened(self._contents, selection, whole=True)
        texts_df = pruned_df.select(_file_path(), _file_text())
        if selection.tiny_files > _SMALL_FILES_PER_TASK:
            is_small = F.col("_metadata.file_size") <= _MAX_SMALL_FILE_BYTES
            small_files_df, other_files_df = (
                pruned_df.where(size_filter).select(_file_path(), _file_text())
                for size_filter in (is_small, ~is_small)
            )
            texts_df = other_files_df.union(
                small_files_df.coalesce(
                    ceil(selection.tiny_files / _SMALL_FILES_PER_TASK)
                )
            )
        files_df = selection.files
        empty_files_df = files_df.where(F.col("file_size") == 0).where(
            self.is_read_whole
        )
        if selection.list_bytes <= _BROADCAST_LIST_BYTES:
            files_df = F.broadcast(files_df)
        return texts_df.join(files_df, "file_path").unionByName(
            empty_files_df.withColumn("file_text", F.lit(""))
        )

    def split_lines(self, selection: FileSelection) -> DataFrame:
        """Read (file_path, split_start, line) from large or compressed files.

        Includes every such file received within the selection's time range.
        """
        lines_df = self._spark.read.options(**_RECURSIVE_LOOKUP_OPTIONS).text(
            self._patterns, lineSep="\n"
        )
        return self._opened(lines_df, selection, whole=False).select(
            _file_path(),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line"),
        )

    def arrivals(self, bytes_per_batch: int) -> DataFrame:
        """Stream the non-empty ``files``, with ``file_text`` populated for those read whole."""
        reader = self._spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        options = (
            {"maxBytesPerTrigger": bytes_per_batch}
            | ANY_FILE_AGE
            | _RECURSIVE_LOOKUP_OPTIONS
        )
        stream_df = reader.load(escape_glob(self._system.root), **options)
        files_df = stream_df.withColumn("file_path", _file_path()).select(
            *_file_columns(), _file_text()
        )
        split_files_df = files_df.where(~self.is_read_whole).drop("file_text")
        return files_df.where(self.is_read_whole).unionByName(
            split_files_df, allowMissingColumns=True
        )

    @cached_property
    def _patterns(self) -> list[str]:
        root = self._system.root
        if not self._closed:
            return [escape_glob(root)]
        names = set(self._system.names(root)) - self._closed
        return [
            escape_glob(f"{root}/{name}")
            for name in sorted(names)
            if name[0] not in "._"
        ]

    @cached_property
    def _contents(self) -> DataFrame:
        return self._spark.read.format("binaryFile").load(
            self._patterns, **_RECURSIVE_LOOKUP_OPTIONS
        )

    def _fits_whole(self, name: Column, size: Column) -> Column:
        return (size <= self._largest_whole) & ~name.rlike(_COMPRESSED_FILE_PATTERN)

    def _opened(
        self, scan_df: DataFrame, selection: FileSelection, whole: bool
    ) -> DataFrame:
        """Filter the scan on file metadata, so Spark prunes other files without opening them."""
        name = F.col("_metadata.file_name")
        modified_at = F.col("_metadata.file_modification_time")
        time_range = map(time_literal, (selection.since, selection.until))
        is_in_range = _received_at(name, modified_at).between(*time_range)
        return scan_df.where(
            is_in_range
            & (self._fits_whole(name, F.col("_metadata.file_size")) == whole)
        )


@cache
def _file_columns() -> tuple[Column | str, ...]:
    name = F.substring_index("file_path", "/", -1)
    modified_at = F.col("modificationTime")
    parsed_id = _extract_from_file_name(name, "$5").try_cast("bigint")
    return (
        F.coalesce(parsed_id, F.xxhash64("file_path", modified_at)).alias("file_id"),
        "file_path",
        _received_at(name, F.coalesce(modified_at, F.now())).alias("received_at"),
        F.zeroifnull("length").alias("file_size"),
    )


def _received_at(name: Column, modified_at: Column) -> Column:
    parsed_timestamp = _extract_from_file_name(name, "$1 $2:$3:$4").try_cast(
        "timestamp_ntz"
    )
    modified_at_utc = time_literal(datetime(1970, 1, 1)) + F.unix_micros(
        modified_at
    ) * F.lit(MICROSECOND)
    return F.coalesce(parsed_timestamp, modified_at_utc)


def _extract_from_file_name(name: Column, replacement: str) -> Column:
    return F.when(
        name.rlike(_TIMESTAMPED_NAME_PATTERN),
        F.regexp_replace(name, _TIMESTAMPED_NAME_PATTERN, replacement),
    )


def _file_path(uri_column: str = "_metadata.file_path") -> Column:
    return F.regexp_replace(uri_column, "^file:///", "file:/").alias("file_path")


def _file_text() -> Column:
    return F.col("content").cast("string").alias("file_text")
