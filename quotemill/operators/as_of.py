"""An as-of join that avoids joining each row to every earlier row with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled
from quotemill.operators.ordered import range_partition_and_sort, last_preceding


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
) -> DataFrame:
    """Left join each row to the latest ``history`` row for its key at or before its timestamp.

    Timestamp ties resolve to the greatest history row, comparing columns in order. Both inputs are
    unioned into one timeline, and the last history row is forward-filled along it.
    """

    def pack_rows(
        input_df: DataFrame, timestamp_col: str, struct_col: str
    ) -> DataFrame:
        payload = F.struct(
            *(column for column in input_df.columns if column not in keys)
        )
        return input_df.select(
            *keys, F.col(timestamp_col).alias("_at"), payload.alias(struct_col)
        )

    packed_history = pack_rows(
        history.where(filled(*keys, history_time_col)).distinct(),
        history_time_col,
        "_past",
    )
    timeline = packed_history.unionByName(
        pack_rows(df, time_col, "_row"), allowMissingColumns=True
    )
    # Nulls sort first, so at equal timestamps history rows precede the rows that join to them.
    ordered = range_partition_and_sort(timeline, keys, ["_at", "_row", "_past"])
    joined_df = (
        ordered.scan(_match=last_preceding(F.col("_past"))).rows().where(filled("_row"))
    )
    left_columns = (
        column if column in keys else f"_row.{column}" for column in df.columns
    )
    return joined_df.select(*left_columns, "_match.*")
