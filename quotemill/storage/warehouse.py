"""A warehouse laid out as one directory per layer, with one subdirectory per table."""

import logging
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.storage.files import FileSystem
from quotemill.storage.scratch import new_folder
from quotemill.storage.table import Table, WriteEvent

NAME_PART = "[a-z0-9_]+"

_log = logging.getLogger(__name__)


def log_write(event: WriteEvent) -> None:
    _log.info(
        "%s %s%s", event.table, event.phase, f" for {event.step}" if event.step else ""
    )


class Warehouse:
    """The tables under ``root``. ``on_write`` is called for every write and can raise to abort it."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_write: Callable[[WriteEvent], None] = log_write,
    ):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self._on_write = on_write
        self.root = self._files.root

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_folder(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return the table named ``layer.table``. The table and layer are created on first write."""
        if not re.fullmatch(rf"{NAME_PART}(\.{NAME_PART})+", name):
            raise ValueError(f"{name!r} is not a table name of the form layer.table")
        return Table(self.spark, self._files, name, self._on_write)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self.table(name).overwrite(df)
        return self.read(name)

    def table_names(self) -> list[str]:
        """List the names of all tables with a committed version."""
        return [
            f"{layer}.{table}"
            for layer in self._files.names(self.root)
            for table in self._files.names(f"{self.root}/{layer}")
            if self._files.count(f"{self.root}/{layer}/{table}/versions")
        ]

    def create_views(self) -> None:
        """Register each table's current snapshot as the temp view ``layer_table`` for Spark SQL."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))
