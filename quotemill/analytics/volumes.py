"""Quote volumes: daily counts per brand and rolling counts per customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feed import BRANDS
from quotemill.functions.conditions import filled
from quotemill.functions.times import DAY, MICROSECOND, period_number
from quotemill.operators.joins import lookup


def count_daily_quotes(staged: DataFrame, brands: Sequence[str] = BRANDS) -> DataFrame:
    """Count distinct quotes per brand and ``event_day``, omitting days with no events."""
    return (
        staged.where(F.col("brand").isin(*brands) & filled("event_timestamp"))
        .groupBy("brand", F.to_date("event_timestamp").alias("event_day"))
        .agg(F.count_distinct("quote_ref").alias("quotes"))
    )


def recent_quotes(
    staged: DataFrame, spans_in_days: Sequence[int] = (1, 30)
) -> DataFrame:
    """Return each quote with its customer's rolling quote counts and previous quote timestamp.

    Each trailing window includes the quote's own minute and excludes its lower bound. To limit
    skew, quotes are pre-aggregated per minute and bucketed into periods as long as the longest
    window, with each period's rows replicated into the next. A window partition therefore holds
    at most two periods of per-minute rows, even for the most active customer.
    """
    event_keys = ["customer_ref", "event_timestamp"]
    quote_columns = ("customer_ref", "quote_ref", "event_timestamp")
    distinct_quotes = (
        staged.where(filled(*quote_columns)).select(*quote_columns).distinct()
    )
    minute_counts = distinct_quotes.groupBy(*event_keys).agg(
        F.count("*").alias("quotes"),
        period_number("event_timestamp", MICROSECOND).alias("clock"),
        period_number("event_timestamp", max(spans_in_days) * DAY).alias("own_period"),
    )
    event_period = F.col("own_period")
    time_window = Window.partitionBy("customer_ref", "period").orderBy("clock")

    def count_quotes_until(days_ago: int) -> Column:
        """Use a running total: Spark recomputes sliding frames per row but extends growing ones."""
        cumulative_window = time_window.rangeBetween(
            Window.unboundedPreceding, -days_ago * DAY // MICROSECOND
        )
        return F.zeroifnull(F.sum("quotes").over(cumulative_window))

    count_columns = {
        f"quotes_{days}d": count_quotes_until(0) - count_quotes_until(days)
        for days in spans_in_days
    }
    rolling_counts = (
        minute_counts.withColumn(
            "period", F.explode(F.array(event_period, event_period + 1))
        )
        .withColumns(
            {**count_columns, "nearby": F.lag("event_timestamp").over(time_window)}
        )
        .where(F.col("period") == event_period)
    )
    period_window = Window.partitionBy("customer_ref").orderBy("period")
    previous_period_timestamps = (
        minute_counts.groupBy("customer_ref", event_period.alias("period"))
        .agg(F.max("event_timestamp").alias("last_at"))
        .select(
            "customer_ref",
            "period",
            F.lag("last_at").over(period_window).alias("long_ago"),
        )
    )
    metrics = rolling_counts.join(
        previous_period_timestamps, ["customer_ref", "period"]
    ).select(
        *event_keys,
        *count_columns,
        F.coalesce("nearby", "long_ago").alias("previous_at"),
    )
    return lookup(distinct_quotes, metrics, event_keys)
