"""Append deliveries to raw tables.

Each raw table has two associated tables: a quarantine table with rejected lines and their
rejection reasons, and a load log with one row per file.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import time_literal
from quotemill.parallel import run_in_parallel
from quotemill.sources.delivery import Delivery
from quotemill.storage.table import WriteStep
from quotemill.storage.warehouse import Warehouse

RAW_TABLE = "raw.quotes_daily"

_ADDED_COLUMN_PREFIX = "added_"


def with_load_timestamp(
    files_df: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Add a load_timestamp column set to ``load_time``, defaulting to each file's received_at."""
    load_timestamp = time_literal(load_time) if load_time else F.col("received_at")
    return files_df.withColumn("load_timestamp", load_timestamp)


class Loader:
    """Appends to the raw table ``target``, creating the table and its layer on the first load."""

    def __init__(self, warehouse: Warehouse, target: str = RAW_TABLE):
        self._spark = warehouse.spark
        self.raw = warehouse.table(target)
        self.quarantine = warehouse.table(f"quarantine.{target}")
        self.log = warehouse.table(f"load_log.{target}")

    def has_begun(self, step: WriteStep) -> bool:
        return any(
            table.has_taken(step) for table in (self.raw, self.quarantine, self.log)
        )

    def has_loaded(self, step: WriteStep) -> bool:
        return all(
            table.has_taken(step) for table in (self.raw, self.quarantine, self.log)
        )

    def prepare(self, delivery: Delivery) -> Delivery:
        """Write the delivery to Parquet unless already stored (the expensive part of ``load``).

        No table is modified, so calls can run concurrently.
        """
        return (
            delivery
            if delivery.records_folder
            else delivery.store(self.raw.new_folder())
        )

    def load(
        self,
        delivery: Delivery,
        step: WriteStep | None = None,
        add_columns: bool = False,
    ) -> Delivery:
        """Append records, quarantine rejected lines and log the files; return the stored delivery.

        With a ``step``, the load is idempotent and safe to retry. With ``add_columns``, each
        unknown header becomes a column (Channel becomes added_channel) that is null in older rows.
        """
        stored_delivery = self.prepare(delivery)

        def append_records() -> None:
            if add_columns:
                new_columns = {
                    _ADDED_COLUMN_PREFIX + name: F.col("extras")[name]
                    for name in stored_delivery.added_columns()
                }
                self.raw.append(
                    stored_delivery.records().withColumns(new_columns), step
                )
            else:
                self.raw.attach(
                    stored_delivery.records_folder,
                    stored_delivery.records().schema,
                    step,
                )

        run_in_parallel(
            self._spark,
            [append_records, partial(self.account_for, stored_delivery, step)],
        )
        return stored_delivery

    def account_for(self, delivery: Delivery, step: WriteStep | None = None) -> None:
        """Quarantine rejected lines and log the files without modifying the raw table."""
        writes = [
            (self.quarantine, delivery.rejected()),
            (self.log, delivery.account()),
        ]
        run_in_parallel(
            self._spark, [partial(table.append, df, step) for table, df in writes]
        )


def describe_extras(extras: Column | str) -> Column:
    """Format a record's extra columns as header=value;header=value, or null if it has none."""
    entries = F.sort_array(F.map_entries(extras))
    pairs = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return F.when(F.size(extras) > 0, F.array_join(pairs, ";"))
