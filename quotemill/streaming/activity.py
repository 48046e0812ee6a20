"""Live views of a stream of staged quotes: hourly volumes, payouts and stalled applications."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.feed import DISBURSED, PASS, REFER
from quotemill.functions.conditions import filled, has_status
from quotemill.functions.times import hour_start, period_number, time_literal
from quotemill.models.structured import RECENCY_ORDER
from quotemill.operators.incremental import high_water_mark
from quotemill.operators.joins import anti_join
from quotemill.operators.keyed import latest_per_key
from quotemill.storage.scratch import materialize
from quotemill.storage.table import WriteStep
from quotemill.streaming.copies import deduplicate_stream
from quotemill.streaming.runner import Streams

HOURLY_VOLUMES_TABLE = "live.hourly_volumes"
PASS_PAYOUTS_TABLE = "live.pass_payouts"
WAITING_APPLICATIONS_TABLE = "live.waiting_applications"
STALLED_APPLICATIONS_TABLE = "live.stalled_applications"

# The staged columns that each job reads.
VOLUME_COLUMNS = (
    "quote_ref",
    "event_timestamp",
    "brand",
    "application_ref",
    "loan_ref",
    "status",
    "loan_value",
)
PAYOUT_COLUMNS = ("application_ref", "quote_ref", "event_timestamp", "status")
STATE_COLUMNS = ("application_ref", *RECENCY_ORDER, "status", "customer_ref")


def count_hourly(streams: Streams, staged: DataFrame) -> list[StreamingQuery]:
    """Aggregate deduplicated quote, application and payout events by brand and event-time hour."""
    table = streams.warehouse.table(HOURLY_VOLUMES_TABLE)
    is_payout = has_status(DISBURSED) & filled("loan_ref")
    volumes_df = (
        deduplicate_stream(
            staged.where(filled("event_timestamp")).select(*VOLUME_COLUMNS)
        )
        .groupBy(hour_start("event_timestamp").alias("hour_start"), "brand")
        .agg(
            F.count("*").alias("quote_events"),
            F.count("application_ref").alias("application_events"),
            F.count_if(is_payout).alias("disbursals"),
            F.sum(F.zeroifnull(F.when(is_payout, F.col("loan_value")))).alias(
                "disbursed_value"
            ),
        )
    )

    def upsert_batch(updates_df: DataFrame, step: WriteStep) -> None:
        table.upsert(updates_df, ["hour_start", "brand"], step, match_nulls=True)

    return [streams.start(table, volumes_df, upsert_batch, "update")]


def match_payouts(
    streams: Streams,
    staged: DataFrame,
    within: timedelta = timedelta(weeks=1),
    lanes: int = 8,
) -> list[StreamingQuery]:
    """Join each pass to its application's payouts up to ``within`` later, and append the matches.

    Event time is bucketed into periods of that length, which are part of the join key. Each pass
    is replicated to its own period and the next, so it only joins nearby payouts, whichever arrives
    first. To mitigate skew, passes are salted into ``lanes`` buckets and payouts are replicated to
    all of them, spreading a hot application over that many tasks. ``lanes`` must not change across
    restarts of a stream.
    """
    period = period_number("event_timestamp", within)

    def get_events(status: str, period_col: Column) -> DataFrame:
        events_df = staged.where(filled(*PAYOUT_COLUMNS) & has_status(status)).select(
            *PAYOUT_COLUMNS
        )
        return deduplicate_stream(events_df.drop("status")).withColumn(
            "period", period_col
        )

    passes_df = get_events(
        PASS, F.explode(F.array(period, period + 1))
    ).withColumnsRenamed(
        {"quote_ref": "pass_quote_ref", "event_timestamp": "passed_at"}
    )
    payouts_df = get_events(DISBURSED, period).withColumnsRenamed(
        {"quote_ref": "payout_quote_ref", "event_timestamp": "paid_at"}
    )
    passes_df = passes_df.withColumn(
        "lane", F.pmod(F.hash("pass_quote_ref", "passed_at"), F.lit(lanes))
    )
    payouts_df = payouts_df.withColumn("lane", F.explode(F.lit(list(range(lanes)))))
    in_window = F.col("paid_at").between(
        F.col("passed_at"), F.col("passed_at") + within
    )
    matches_df = passes_df.join(
        payouts_df, ["application_ref", "period", "lane"]
    ).where(in_window)
    return [
        streams.start(
            streams.warehouse.table(PASS_PAYOUTS_TABLE),
            matches_df.drop("period", "lane"),
        )
    ]


def list_stalled(
    streams: Streams, staged: DataFrame, patience: timedelta = timedelta(weeks=2)
) -> list[StreamingQuery]:
    """Maintain a table of passed or referred applications inactive for longer than ``patience``.

    Inactivity is measured against the event-time high-water mark, which is committed with the
    table so that the two stay consistent. Quotes without an application also advance it: they are
    reduced to a single row with a null key.
    """
    waiting_table = streams.warehouse.table(WAITING_APPLICATIONS_TABLE)
    stalled_table = streams.warehouse.table(STALLED_APPLICATIONS_TABLE)
    keys = ["application_ref"]

    def is_overdue(as_of: str | None) -> Column:
        return (
            F.col("waiting_since") < time_literal(as_of) - patience
            if as_of
            else F.lit(False)
        )

    def upsert_batch(updates_df: DataFrame, step: WriteStep) -> None:
        updates_df = materialize(
            updates_df.withColumnRenamed("event_timestamp", "waiting_since")
        )
        waiting_df = updates_df.where(filled(*keys) & has_status(PASS, REFER)).select(
            *keys, "customer_ref", "quote_ref", "status", "waiting_since"
        )
        waiting_table.upsert(waiting_df, keys, step, remove=updates_df)

        prev_as_of = stalled_table.version().note.get("clock")
        as_of = max(
            filter(None, [prev_as_of, high_water_mark(updates_df, "waiting_since")]),
            default=None,
        )
        newly_overdue_df = waiting_table.read().where(
            is_overdue(as_of) & ~is_overdue(prev_as_of)
        )
        overdue_updates_df = waiting_df.where(is_overdue(as_of))
        stalled_df = anti_join(newly_overdue_df, updates_df, keys).union(
            overdue_updates_df
        )
        stalled_table.upsert(
            stalled_df, keys, step, {"clock": as_of}, remove=updates_df
        )

    events_df = staged.where(filled("event_timestamp")).select(*STATE_COLUMNS)
    latest_df = latest_per_key(events_df, keys, RECENCY_ORDER)
    return [streams.start(stalled_table, latest_df, upsert_batch, "update")]
