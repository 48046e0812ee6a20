"""The structured layer: staging split into quotes, applications and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feed import CHECK_COLUMNS, CUSTOMER_DETAILS
from quotemill.functions.conditions import filled
from quotemill.functions.times import time_literal
from quotemill.operators.incremental import IncrementalSource
from quotemill.operators.joins import lookup
from quotemill.operators.keyed import latest_per_key
from quotemill.storage.scratch import materialize

_TIMESTAMP_COLUMNS = ("event_timestamp", "load_timestamp")

QUOTE_COLUMNS = (
    "quote_ref",
    "customer_ref",
    "loan_type",
    "brand",
    "loan_value",
    "loan_term",
    *_TIMESTAMP_COLUMNS,
)
APPLICATION_COLUMNS = (
    "quote_ref",
    "application_ref",
    "loan_ref",
    "previous_loan_ref",
    *CHECK_COLUMNS,
    "status",
    *_TIMESTAMP_COLUMNS,
)
CUSTOMER_COLUMNS = ("customer_ref", *CUSTOMER_DETAILS, *_TIMESTAMP_COLUMNS)

# Sort order for finding the latest row, with tiebreakers: both brands often quote in the same minute.
RECENCY_ORDER = ("event_timestamp", "quote_ref", "load_timestamp")


def quotes(staging: DataFrame) -> DataFrame:
    """Return every quote event with its customer, brand and requested loan details."""
    return staging.select(*QUOTE_COLUMNS)


def applications(staging: DataFrame) -> DataFrame:
    """Return the quote events that belong to an application, with their checks and status."""
    return staging.where(filled("application_ref")).select(*APPLICATION_COLUMNS)


def customers(staging: DataFrame) -> DataFrame:
    """Return each customer's details from their latest quote. Null keys count as one customer."""
    return latest_customer_quotes(staging).drop("quote_ref")


def latest_customer_quotes(staging: DataFrame) -> DataFrame:
    """Return the ``customers`` rows with quote_ref, the tiebreaker against rows loaded later."""
    details = staging.select(*CUSTOMER_COLUMNS, "quote_ref")
    return latest_per_key(details, ["customer_ref"], RECENCY_ORDER)


def rivals_of(staging: IncrementalSource, new: DataFrame) -> DataFrame:
    """Return the new rows and all staging rows that could supersede them.

    Only these determine whether a new row is its customer's latest, so a daily incremental run
    sorts and shuffles the last few days of staging instead of the full history. Null timestamps
    sort earliest, so a new row with one requires its customer's full history.
    """
    event_time = F.col("event_timestamp")
    min_time, null_time_count = new.agg(
        F.min(event_time).cast("string"), F.count_if(event_time.isNull())
    ).first()
    is_recent = event_time >= time_literal(min_time)
    recent_df = staging.reaching("event_timestamp", min_time).where(is_recent)
    if not null_time_count:
        return recent_df
    history_df = staging.rows.where(~is_recent.eqNullSafe(True))
    # Materialize first so Spark knows this side is small; otherwise it would shuffle the history.
    customer_keys = materialize(
        new.where(event_time.isNull()).select("customer_ref").distinct()
    )
    customer_history_df = lookup(
        history_df, customer_keys, ["customer_ref"], "left_semi", match_nulls=True
    )
    return recent_df.unionByName(customer_history_df)
