"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory in place loses data if the job also reads it or fails midway.
Each write therefore goes to a new directory, then commits a small version file (a manifest) that
lists the table's paths. Readers see either the old version or the new one, never a partial write.
Files are immutable and never deleted. A table supports one writer at a time.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.operators.joins import lookup
from quotemill.storage.files import (
    NO_SUCCESS_MARKER,
    FileSystem,
    escape_glob,
    input_files,
    plain_path,
)
from quotemill.storage.positions import locate_matching_rows

# Broadcast the keys, or failing that the row positions, up to this size in bytes to avoid
# shuffling the table's rows.
BROADCAST_KEY_BYTES = 128 * 2**20
_OVERHEAD_PER_KEY = 64
_SKIPPABLE_TYPES = ("string", "int", "bigint", "date")

# Custom metadata stored with a version. A callable is evaluated after the rows have been written.
CommitMetadata = dict | Callable[[], dict] | None


class WriteStep(NamedTuple):
    """Idempotency key for a job's ``number``-th write. A table commits it once, despite retries."""

    job: str
    number: int


class WriteEvent(NamedTuple):
    """Progress of a write: 'written' once its files are complete, 'published' once committed."""

    table: str
    phase: str
    step: WriteStep | None


class Version(NamedTuple):
    """A table snapshot. ``steps`` holds each job's last step; ``note`` holds commit metadata."""

    number: int
    schema: dict
    paths: list[str]
    steps: dict[str, int]
    note: dict

    def includes(self, step: WriteStep | None) -> bool:
        return step is not None and self.steps.get(step.job, -1) >= step.number

    def extends(self, earlier: "Version") -> bool:
        """Return whether all changes since ``earlier`` were append-only."""
        return set(earlier.paths) <= set(self.paths)

    def written_since(self, earlier: "Version") -> "Version":
        """Return a copy with only the paths added since ``earlier``: new and rewritten rows."""
        old_paths = set(earlier.paths)
        new_paths = [
            path
            for path in self.paths
            if old_paths.isdisjoint((path, posixpath.dirname(path)))
        ]
        return self._replace(paths=new_paths)


_EMPTY_VERSION = Version(0, StructType().jsonValue(), [], {}, {})


class MissingTableError(LookupError):
    """Raised when reading a table that has never been written."""


class Table:
    """A warehouse table. Any write creates the table if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystem,
        name: str,
        on_write: Callable[[WriteEvent], None],
    ):
        self.name = name
        self._spark = spark
        self._files = files
        self._folder = f"{files.root}/{name.replace('.', '/', 1)}"
        self._on_write = on_write

    def version(self, number: int | None = None) -> Version:
        """Return the given version (default: latest), or version 0 if the table has none yet."""
        number = number or self._last_number()
        if not number:
            return _EMPTY_VERSION
        manifest = Version(
            **json.loads(self._files.read_text(self._version_file(number)))
        )
        paths = [
            path if ":/" in path else f"{self._folder}/{path}"
            for path in manifest.paths
        ]
        return manifest._replace(paths=paths)

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._files.exists(self._version_file(1))

    def has_taken(self, step: WriteStep | None) -> bool:
        """Return whether ``step`` has already been committed to the table."""
        return step is not None and self.version().includes(step)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot at ``version`` (default: latest). Later writes do not affect it."""
        version = version or self.version()
        if not version.number:
            raise MissingTableError(f"table {self.name} does not exist")
        return self._scan(StructType.fromJson(version.schema), version.paths)

    def rows_with(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, which contains only key columns."""
        current, keys = self.version(), keys_df.columns
        existing_df = self.read(current)
        key_bytes = keys_df.agg(F.zeroifnull(_estimate_key_bytes(keys))).first()[0]
        if key_bytes <= BROADCAST_KEY_BYTES:
            return lookup(existing_df, F.broadcast(keys_df), keys, "left_semi")
        matches = locate_matching_rows(existing_df, keys_df, BROADCAST_KEY_BYTES)
        return matches.join(
            self._scan(existing_df.schema, sorted(matches.files)), "left_semi"
        )

    def clear(self, schema: StructType) -> None:
        """Truncate the table, or create it empty, with the given schema."""
        self._publish(self.version(), schema, [])

    def overwrite(
        self,
        rows: DataFrame,
        step: WriteStep | None = None,
        note: CommitMetadata = None,
    ):
        """Replace all rows and the schema."""
        current = self.version()
        if not current.includes(step):
            self._publish(current, rows.schema, [self._write(rows)], step, note)

    def append(
        self,
        rows: DataFrame,
        step: WriteStep | None = None,
        note: CommitMetadata = None,
    ):
        """Append rows, merging schemas by name. Columns missing from either side read as null."""
        current = self.version()
        if not current.includes(step):
            schema = self._widened(current, rows.schema)
            self._publish(
                current, schema, [*current.paths, self._write(rows)], step, note
            )

    def attach(
        self, path: str, schema: StructType, step: WriteStep | None = None
    ) -> None:
        """Append the ``schema`` columns of existing Parquet data without copying or modifying it."""
        current = self.version()
        if not current.includes(step):
            paths = [*current.paths, FileSystem(self._spark, path).root]
            self._publish(current, self._widened(current, schema), paths, step)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        step: WriteStep | None = None,
        note: CommitMetadata = None,
        *,
        remove: DataFrame | None = None,
        match_nulls: bool = False,
    ):
        """Delete existing rows whose keys occur in ``rows`` or ``remove``, then insert ``rows``.

        ``rows`` is not deduplicated. Only files that contain a deleted row are rewritten. From the
        other files only the key columns are read, and only where Parquet statistics overlap the
        batch's key range, so a batch of new, monotonically increasing keys reads no existing rows.
        """
        current = self.version()
        if current.includes(step):
            return
        schema = self._widened(current, rows.schema)
        observation = Observation()
        new_path = self._write(
            rows.observe(observation, *_key_statistics(rows.select(*keys)))
        )
        delete_keys_df = self._scan(schema, [new_path]).select(*keys)
        if remove is None:
            key_stats = observation.get
        else:
            delete_keys_df = delete_keys_df.union(remove.select(*keys))
            key_stats = (
                delete_keys_df.agg(*_key_statistics(delete_keys_df)).first().asDict()
            )
        retained_paths = current.paths
        if retained_paths and key_stats["bytes"]:
            retained_paths = self._paths_without(
                schema, retained_paths, delete_keys_df, key_stats, match_nulls
            )
        self._publish(current, schema, [*retained_paths, new_path], step, note)

    def repack(self) -> None:
        """Compact the table by rewriting it, merging the small files left by repeated appends."""
        current = self.version()
        df = self.read(current)
        self._publish(current, df.schema, [self._write(df)], note=current.note)

    def new_folder(self) -> str:
        """Return a unique path in the table's data directory, for files to be attached later."""
        return f"{self._folder}/data/{uuid.uuid4().hex}"

    def unused_paths(self) -> list[str]:
        """List data paths left over from old versions or failed writes, for a retention policy."""
        active_paths = set(self.version().paths)
        active_parents = {
            parent for path in active_paths for parent in PurePosixPath(path).parents
        }

        def find_unused(directory: str) -> Iterator[str]:
            for path in self._files.paths(directory):
                if PurePosixPath(path) in active_parents:
                    yield from find_unused(path)
                elif path not in active_paths:
                    yield path

        return list(find_unused(f"{self._folder}/data"))

    def _paths_without(
        self,
        schema: StructType,
        paths: list[str],
        delete_keys_df: DataFrame,
        key_stats: dict,
        match_nulls: bool,
    ) -> list[str]:
        """Delete the rows matching ``delete_keys_df`` by copy-on-write; return the updated paths."""
        keys = delete_keys_df.columns
        existing_df = self._scan(schema, paths)
        candidates_df = existing_df.where(_key_range_predicate(keys, key_stats))
        if key_stats["bytes"] <= BROADCAST_KEY_BYTES:
            join = partial(
                lookup,
                table=F.broadcast(delete_keys_df),
                keys=keys,
                match_nulls=match_nulls,
            )
            file_keys_df = candidates_df.select(*keys, "_metadata.file_path")
            touched_files = _collect_matched_files(join(file_keys_df, how="left_semi"))
        else:
            matches = locate_matching_rows(
                candidates_df, delete_keys_df, BROADCAST_KEY_BYTES, match_nulls
            )
            join, touched_files = matches.join, matches.files
        if not touched_files:
            return paths
        files = set(map(plain_path, input_files(existing_df)))
        if not files.issuperset(touched_files):
            raise RuntimeError(f"the files of {self.name} changed during an upsert")
        retained_df = join(self._scan(schema, sorted(touched_files)), how="left_anti")
        return [
            *_get_untouched_paths(paths, files, touched_files),
            self._write(retained_df),
        ]

    def _last_number(self) -> int:
        """Binary search the contiguous version numbers for the latest, avoiding a file listing."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _widened(self, current: Version, incoming_schema: StructType) -> StructType:
        fields = {field.name: field for field in StructType.fromJson(current.schema)}
        for field in incoming_schema:
            existing_type = fields.setdefault(field.name, field).dataType.simpleString()
            incoming_type = field.dataType.simpleString()
            if existing_type != incoming_type:
                raise TypeError(
                    f"{self.name}.{field.name} holds {existing_type}, not {incoming_type}"
                )
        return StructType(list(fields.values()))

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*map(escape_glob, paths))

    def _write(self, rows: DataFrame) -> str:
        path = self.new_folder()
        rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
        return path

    def _publish(
        self,
        current: Version,
        schema: StructType,
        paths: list[str],
        step: WriteStep | None = None,
        note: CommitMetadata = None,
    ) -> None:
        steps = current.steps | ({step.job: step.number} if step else {})
        # Store paths inside the table directory as relative, so that the warehouse can be moved.
        paths = [path.removeprefix(f"{self._folder}/") for path in paths]
        note = note() if callable(note) else note or {}
        version = Version(current.number + 1, schema.jsonValue(), paths, steps, note)
        self._on_write(WriteEvent(self.name, "written", step))
        self._files.publish_text(
            self._version_file(version.number),
            json.dumps(version._asdict()),
            draft=f"{self._folder}/draft-{uuid.uuid4().hex}.json",
        )
        self._on_write(WriteEvent(self.name, "published", step))

    def _version_file(self, number: int) -> str:
        return f"{self._folder}/versions/{number:010d}.json"


def _key_statistics(keys: DataFrame) -> list[Column]:
    """Build aggregates for the total key size and the range of each null-free, skippable column."""
    agg_exprs = [_estimate_key_bytes(keys.columns).alias("bytes")]
    for name in (
        name for name, sql_type in keys.dtypes if sql_type in _SKIPPABLE_TYPES
    ):
        min_value = F.when(F.count(name) == F.count("*"), F.min(name))
        agg_exprs += [
            min_value.alias(f"least {name}"),
            F.max(name).alias(f"greatest {name}"),
        ]
    return agg_exprs


def _key_range_predicate(keys: Sequence[str], key_stats: dict) -> Column:
    """Build a predicate covering the key ranges in ``key_stats``, for Parquet data skipping."""
    in_range = F.lit(True)
    for name in keys:
        min_value = key_stats.get(f"least {name}")
        max_value = key_stats.get(f"greatest {name}")
        # Invalid UTF-8 bytes are replaced when collected to Python, which would shift the bound.
        if (
            min_value is not None
            and "\N{REPLACEMENT CHARACTER}" not in f"{min_value}{max_value}"
        ):
            in_range &= F.col(name).between(min_value, max_value)
    return in_range


def _estimate_key_bytes(keys: Sequence[str]) -> Column:
    """Build an aggregate that estimates the in-memory size of the keys when broadcast."""
    key_string = F.concat_ws("", *(F.col(key).cast("string") for key in keys))
    return F.sum(F.octet_length(key_string) + _OVERHEAD_PER_KEY)


def _collect_matched_files(hits: DataFrame) -> set[str]:
    """Collect the distinct file paths in ``hits``, using an Observation to avoid a shuffle."""
    observation = Observation()
    files = F.collect_set("file_path").alias("files")
    hits.observe(observation, files).write.format("noop").mode("append").save()
    return set(map(plain_path, observation.get["files"]))


def _get_untouched_paths(
    paths: Sequence[str], files: set[str], touched_files: set[str]
) -> list[str]:
    """Return ``paths`` excluding ``touched_files``. An untouched directory stays a single entry."""
    untouched_dirs = set(paths) - set(map(posixpath.dirname, touched_files))
    entries = set()
    for file in files - touched_files:
        directory = posixpath.dirname(file)
        entries.add(directory if directory in untouched_dirs else file)
    return sorted(entries)
