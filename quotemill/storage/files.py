"""File system utilities for tables, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# By default, file streams ignore files over a week older than the newest, which would skip backlogs.
ANY_FILE_AGE = {"maxFileAge": "3650000d"}
# For directories that are only read after the write returns, so need no _SUCCESS marker.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def input_files(df: DataFrame) -> list[str]:
    """Return ``inputFiles()`` in a single JVM transfer instead of two Py4J calls per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join("\r\n", df._jdf.inputFiles()).splitlines()


def input_file_table(df: DataFrame) -> DataFrame:
    """Return ``inputFiles()`` as a DataFrame with a ``uri`` column, without collecting to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    array_seq = getattr(jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def is_within_size_limit(
    spark: SparkSession, paths: Iterable[str], max_bytes: int
) -> bool:
    """Return whether ``paths`` total at most ``max_bytes``, short-circuiting once over the limit."""
    sizes = (FileSystem(spark, path).size() for path in paths)
    return all(total <= max_bytes for total in accumulate(sizes))


def plain_path(uri: str) -> str:
    """One spelling for the URIs of ``inputFiles()`` and ``_metadata.file_path``, which differ."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(uri))


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat them literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(self._path(root)).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the root."""
        return self._system.getContentSummary(self._path(self.root)).getLength()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._entries(directory))

    def paths(self, directory: str) -> list[str]:
        return [f"{directory}/{name}" for name in self.names(directory)]

    def folders_with(self, filename: str) -> list[str]:
        """Return the names of the root's immediate subdirectories that contain ``filename``."""
        statuses = (
            self._system.globStatus(
                self._path(f"{escape_glob(self.root)}/*/{filename}")
            )
            or []
        )
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def count(self, directory: str) -> int:
        """Count the entries in ``directory`` without fetching their names from the JVM."""
        return len(self._entries(directory))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, draft: str) -> None:
        """Create ``path`` atomically by writing ``text`` to the temp file ``draft`` and renaming it."""
        stream = self._system.create(self._path(draft), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target = self._path(path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(draft), target
        ):
            raise FileExistsError(f"another writer has published {path}")

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Yield a new directory under the root and delete it on exit. Nothing else is ever deleted."""
        temp_dir = f"{self.root}/work-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def _entries(self, directory: str):
        return (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
