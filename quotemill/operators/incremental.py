"""Watermarks and upserts for incremental models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import time_literal
from quotemill.operators.joins import anti_join

# Optional fallback for tables that have no watermark.
DEFAULT_WATERMARK = datetime(1900, 1, 1)


def high_water_mark(df: DataFrame, column: str) -> str | None:
    """Return the maximum timestamp in ``column``, as a string to avoid time zone conversion."""
    return df.agg(F.max(column).cast("string")).first()[0]


@dataclass(frozen=True)
class IncrementalStrategy:
    """Selects rows newer than a table's watermark, its maximum timestamp in ``column``.

    With ``inclusive``, rows equal to the watermark are selected too. If the table has no
    watermark, no rows are selected unless ``floor`` provides a fallback.
    """

    column: str
    inclusive: bool = False
    floor: datetime | None = None

    def mark(self, stored: DataFrame) -> str | None:
        return high_water_mark(stored, self.column)

    def is_past(self, watermark: str | None) -> Column:
        """Return a predicate matching the rows that are new relative to ``watermark``."""
        timestamp = F.col(self.column)
        lower_bound = time_literal(watermark or self.floor)
        return timestamp >= lower_bound if self.inclusive else timestamp > lower_bound


@dataclass(frozen=True)
class IncrementalSource:
    """The source data for an incremental load."""

    rows: DataFrame

    def reaching(self, column: str, start_time: str | None) -> DataFrame:
        """Return all rows with ``column`` at or after ``start_time``. May include other rows."""
        return self.rows


def apply_upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of upserting ``batch`` into ``stored``. Null keys never match."""
    return anti_join(stored, batch, keys).unionByName(batch)
