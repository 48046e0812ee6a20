"""Queries that replay a dataset's history through each streaming job.

The history is split into earlier and later loads. Each job stops after the first split and
restarts for the second using only its checkpointed progress.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.reshape import split_at_median_time, create_local_dataframe
from quotemill.sources.archive import unpack
from quotemill.sources.dataset import raw_quotes, read_table, stored_quotes
from quotemill.sources.loader import Loader
from quotemill.storage.scratch import new_folder
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import activity, ingest, sessions
from quotemill.streaming.runner import Streams, await_all, stream_table

Job = Callable[[Streams, DataFrame], list[StreamingQuery]]

_FILE_OUTCOME_SCHEMA = "file_id bigint, accepted boolean, rows_loaded bigint, keyed_rows bigint, rows_rejected bigint"


def stream_load_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Append each inbound file to the raw table exactly once and return the load log."""
    runner = Streams(Warehouse.scratch(spark))
    landing_dir = new_folder(spark, "landing")
    for files_df in split_at_median_time(
        read_table(spark, dataset, "inbound_files"), "received_at"
    ):
        unpack(files_df, landing_dir, label="folder")
        await_all(ingest.load_files(runner, landing_dir))
    load_log = Loader(runner.warehouse).log
    empty_df = create_local_dataframe(spark, [], _FILE_OUTCOME_SCHEMA)
    return load_log.read().select(*empty_df.columns) if load_log.exists() else empty_df


def stream_stage_quotes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the cleaned, typed and deduplicated records from the raw stream."""
    warehouse = _replay(raw_quotes(spark, dataset), ingest.stage_distinct)
    return warehouse.read(ingest.DISTINCT_QUOTES_TABLE).drop("load_timestamp")


def stream_dim_customer(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the customer dimension, seeded from staging and updated from the raw stream."""
    job = partial(ingest.track_customers, stored=stored_quotes(spark, dataset))
    return (
        _replay(raw_quotes(spark, dataset), job)
        .read(ingest.LIVE_CUSTOMERS_TABLE)
        .drop("quote_ref")
    )


def stream_unique_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the duplicate quote references in the raw stream."""
    return _replay(raw_quotes(spark, dataset), ingest.watch_repeats).read(
        ingest.DUPLICATE_QUOTES_TABLE
    )


def stream_hourly_volumes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return quote, application and payout counts by brand and event-time hour."""
    history_df = stored_quotes(spark, dataset)
    warehouse = _replay(history_df, activity.count_hourly, activity.VOLUME_COLUMNS)
    return warehouse.read(activity.HOURLY_VOLUMES_TABLE)


def stream_pass_to_disbursal(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each pass joined to its application's payouts that follow within a week."""
    history_df = stored_quotes(spark, dataset)
    warehouse = _replay(history_df, activity.match_payouts, activity.PAYOUT_COLUMNS)
    return warehouse.read(activity.PASS_PAYOUTS_TABLE)


def stream_stalled_applications(spark: SparkSession, dataset: str) -> DataFrame:
    """Return passed or referred applications that have been inactive for over two weeks."""
    history_df = stored_quotes(spark, dataset)
    warehouse = _replay(history_df, activity.list_stalled, activity.STATE_COLUMNS)
    return warehouse.read(activity.STALLED_APPLICATIONS_TABLE)


def stream_quote_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each customer's shopping sessions and whether they converted to an application."""
    history_df = stored_quotes(spark, dataset)
    warehouse = _replay(history_df, sessions.track_sessions, sessions.SESSION_COLUMNS)
    return warehouse.read(sessions.SESSIONS_TABLE).drop("end_day")


def _replay(
    history_df: DataFrame, job: Job, columns: Sequence[str] = ("*",)
) -> Warehouse:
    spark = history_df.sparkSession
    runner = Streams(Warehouse.scratch(spark))
    source_dir = new_folder(spark, "arrivals")
    for split_df in split_at_median_time(history_df, "load_timestamp"):
        input_df = split_df.select(*columns)
        input_df.write.mode("append").parquet(source_dir)
        await_all(job(runner, stream_table(spark, source_dir, input_df.schema)))
    return runner.warehouse
