"""Running aggregates and lag/lead values for keys too large for a single task.

A window partitioned by a key sends all of that key's rows to one task. This module first range
partitions the rows by key and sort order into roughly equal sizes, so a skewed key, or a table
with no key, spans many partitions. Windows run within each (key, partition), and the results are
merged with a summary of the preceding partitions. Only a key that starts a partition can span
partitions, so the summary has at most two rows per partition regardless of data volume and is safe
to broadcast.

    range_partition_and_sort(loans, ["customer_ref"], ["started_at", "loan_ref"]).scan(
        borrowed_before=sum_preceding(F.col("loan_value"))
    ).rows()
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import lookup
from quotemill.storage.files import input_files
from quotemill.storage.scratch import materialize

# monotonically_increasing_id() starts each partition at its partition ID times this value.
_IDS_PER_PARTITION = 2**33


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over the ordered rows of a key.

    ``accumulate`` is the window function applied to ``value``, ``summary`` aggregates a whole
    partition, and ``merge`` combines a row's local result with the carry from other partitions.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summary: Column
    merge: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc

    def so_far(
        self, value: Column, partition_by: Sequence[Column | str], order: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(self.direction(order))
        return self.accumulate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_preceding(value: Column) -> RunningAggregate:
    """Sum ``value`` over the key's preceding rows, giving 0 for its first row."""
    return RunningAggregate(value, F.sum, F.sum(value), _null_safe_add)


def max_preceding(value: Column) -> RunningAggregate:
    """Take the maximum ``value`` over the key's preceding rows."""
    return RunningAggregate(value, F.max, F.max(value), F.greatest)


def last_preceding(value: Column) -> RunningAggregate:
    """Take the last non-null ``value`` from the key's preceding rows."""
    return RunningAggregate(
        value, _last_non_null, F.max_by(value, _position_if_not_null(value)), F.coalesce
    )


def first_following(value: Column) -> RunningAggregate:
    """Take the first non-null ``value`` from the key's following rows."""
    summary = F.min_by(value, _position_if_not_null(value))
    return RunningAggregate(value, _last_non_null, summary, F.coalesce, F.desc)


@dataclass(frozen=True)
class OrderedRows:
    """The result of ``range_partition_and_sort``. All scans share its layout and a single shuffle.

    ``_by_range`` holds the same rows as ``_rows``, repartitioned to one task per range.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _range_openers: DataFrame
    _by_range: DataFrame

    def rows(self) -> DataFrame:
        return self._rows.drop("_range", "_position")

    def where(self, condition: Column) -> "OrderedRows":
        filtered_df = self._by_range.where(condition)
        return replace(self, _rows=filtered_df, _by_range=filtered_df)

    def scan(self, **aggregates: RunningAggregate) -> "OrderedRows":
        """Add one column per running aggregate, named after its keyword argument."""
        partition_keys = (*self._keys, "_range")
        local_columns, merged_columns = {}, []
        for name, agg in aggregates.items():
            local_columns[f"_near_{name}"] = agg.so_far(
                agg.value, partition_keys, "_position"
            )
            merged_columns.append(
                agg.merge(F.col(f"_near_{name}"), F.col(f"_far_{name}")).alias(name)
            )
        carry_df = F.broadcast(self._inherited(aggregates))
        joined_df = lookup(
            self._by_range.withColumns(local_columns),
            carry_df,
            partition_keys,
            match_nulls=True,
        )
        result_df = joined_df.select(*self._rows.columns, *merged_columns)
        return replace(self, _rows=result_df, _by_range=result_df)

    def _inherited(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the carry from each key's other partitions, at most two rows per partition."""
        boundary_df = self._rows
        if self._keys:
            boundary_keys = F.broadcast(self._range_openers.select(*self._keys))
            boundary_df = lookup(
                boundary_df, boundary_keys, self._keys, "left_semi", match_nulls=True
            )
        summaries = boundary_df.groupBy(*self._keys, "_range").agg(
            *(agg.summary.alias(name) for name, agg in aggregates.items())
        )
        carry_columns = (
            agg.so_far(F.col(name), self._keys, "_range").alias(f"_far_{name}")
            for name, agg in aggregates.items()
        )
        return summaries.select(*self._keys, "_range", *carry_columns)


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> OrderedRows:
    """Range partition and sort the rows by ``keys`` and ``order``, nulls first.

    Tied rows stay in one partition, so ``order`` should be unique within a key. The result is
    materialized because Spark would sample different range boundaries on each recomputation.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_position", F.monotonically_increasing_id())
    )
    first_rows = sorted_df.where(
        F.col("_position") == F.col("_range") * _IDS_PER_PARTITION
    )
    # Hash partitioning would assign several ranges to some tasks and split the rest into tiny blocks.
    partitioned_df = sorted_df.repartitionById(len(input_files(sorted_df)), "_range")
    return OrderedRows(sorted_df, tuple(keys), first_rows, partitioned_df)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``, null for a key's first row."""
    return (
        range_partition_and_sort(df, keys, order)
        .scan(previous=last_preceding(F.struct(*columns)))
        .rows()
    )


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.zeroifnull(near) + F.zeroifnull(far)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _position_if_not_null(value: Column) -> Column:
    return F.when(value.isNotNull(), F.col("_position"))
