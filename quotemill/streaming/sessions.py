"""Sessionize each customer's quote events by inactivity gap.

Spark's session windows either require a watermark or emit every session in each batch, and they
send all of a customer's events to one task. Events are therefore stored in a table, and each
micro-batch recomputes only the affected time range per customer. Both tables include a date column
for Parquet data skipping, which does not work on timestamps without a time zone.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.conditions import filled
from quotemill.functions.times import period_number
from quotemill.operators.joins import lookup
from quotemill.storage.scratch import materialize
from quotemill.storage.table import WriteStep
from quotemill.streaming.runner import Streams

SESSION_EVENTS_TABLE = "live.session_events"
SESSIONS_TABLE = "live.quote_sessions"

SESSION_COLUMNS = (
    "customer_ref",
    "event_timestamp",
    "quote_ref",
    "brand",
    "application_ref",
)

_CUSTOMER_KEY = ["customer_ref"]
_SESSION_KEY = ["customer_ref", "session_start"]
_STORED_KEY = [*_SESSION_KEY, "end_day"]


def track_sessions(
    streams: Streams, staged: DataFrame, pause: timedelta = timedelta(minutes=30)
) -> list[StreamingQuery]:
    """Maintain the sessions table, starting a new session after any gap longer than ``pause``."""
    events = streams.warehouse.table(SESSION_EVENTS_TABLE)
    sessions = streams.warehouse.table(SESSIONS_TABLE)
    event_time = F.col("event_timestamp")
    since = F.col("since")
    until = F.col("until")

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        events.append(batch_df.withColumn("event_day", F.to_date(event_time)), step)
        if not sessions.exists():
            sessions.overwrite(_with_end_day(sessionize(events.read(), pause)), step)
            return
        batch_ranges = materialize(
            _customer_time_ranges(
                batch_df.select(*_CUSTOMER_KEY, event_time, event_time)
            )
        )
        (first_day,) = batch_ranges.agg(F.to_date(F.min(since) - pause)).first()
        affected_sessions = materialize(
            lookup(
                sessions.read().where(F.col("end_day") >= first_day),
                batch_ranges,
                _CUSTOMER_KEY,
                "inner",
            )
            .where(F.col("session_start") <= until + pause)
            .where(F.col("session_end") >= since - pause)
            .select(*_SESSION_KEY, "session_end")
        )
        affected_events = read_events_in_ranges(
            events.read(), _customer_time_ranges(batch_ranges.union(affected_sessions))
        )
        updated_sessions = _with_end_day(sessionize(affected_events, pause))
        sessions.upsert(
            updated_sessions, _STORED_KEY, step, remove=_with_end_day(affected_sessions)
        )

    quotes = staged.where(filled("customer_ref", "event_timestamp")).select(
        *SESSION_COLUMNS
    )
    return [streams.start(sessions, quotes, write_batch)]


def sessionize(events: DataFrame, pause: timedelta) -> DataFrame:
    """Aggregate events into one row per customer session.

    Events are bucketed into time slots of length ``pause``, so a slot never spans two sessions.
    The window that detects session starts processes one row per slot, so its size is bounded by
    the time range regardless of how many events a customer has.
    """
    event_time = F.col("event_timestamp")
    slot_key = [*_CUSTOMER_KEY, "slot"]
    bucketed_events = events.withColumn("slot", period_number("event_timestamp", pause))
    customer_window = Window.partitionBy(*_CUSTOMER_KEY).orderBy("slot")
    continues_session = (
        F.col("first_at") <= F.lag("last_at").over(customer_window) + pause
    )
    session_starts = (
        bucketed_events.groupBy(*slot_key)
        .agg(F.min(event_time).alias("first_at"), F.max(event_time).alias("last_at"))
        .withColumn(
            "opening", F.when(continues_session, None).otherwise(F.col("first_at"))
        )
        .select(
            *slot_key, F.max("opening").over(customer_window).alias("session_start")
        )
    )
    return (
        lookup(bucketed_events, session_starts, slot_key)
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max(event_time).alias("session_end"),
            F.count_distinct("quote_ref").alias("quotes"),
            F.count_distinct("brand").alias("brands"),
            F.bool_or(filled("application_ref")).alias("applied"),
        )
    )


def read_events_in_ranges(events: DataFrame, time_ranges: DataFrame) -> DataFrame:
    """Read the stored events in each (customer_ref, since, until) range, skipping other days."""
    date_bounds = time_ranges.agg(
        F.to_date(F.min("since")), F.to_date(F.max("until"))
    ).first()
    candidates = lookup(
        events.where(F.col("event_day").between(*date_bounds)),
        time_ranges,
        _CUSTOMER_KEY,
        "inner",
    )
    return candidates.where(
        F.col("event_timestamp").between(F.col("since"), F.col("until"))
    )


def _with_end_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("end_day", F.to_date("session_end"))


def _customer_time_ranges(intervals: DataFrame) -> DataFrame:
    """Aggregate (customer, start, end) rows into one bounding time range per customer."""
    grouped = intervals.toDF(*_CUSTOMER_KEY, "since", "until").groupBy(*_CUSTOMER_KEY)
    return grouped.agg(F.min("since").alias("since"), F.max("until").alias("until"))
