"""Streaming ingestion from inbound files to raw, and from raw to staging and the customer table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.feed import RAW_COLUMNS, RAW_FIELDS, STAGED_FIELDS
from quotemill.functions.conditions import filled
from quotemill.functions.text import fingerprint
from quotemill.models.staging import stage, unreadable_rows
from quotemill.models.structured import latest_customer_quotes
from quotemill.operators.joins import semi_join, anti_join
from quotemill.sources.delivery import read_delivery
from quotemill.sources.inbox import Inbox
from quotemill.sources.landing import FILE_KEY, MAX_WHOLE_FILE_BYTES, Landing
from quotemill.sources.loader import RAW_TABLE, Loader, with_load_timestamp
from quotemill.storage.scratch import materialize
from quotemill.storage.table import WriteStep
from quotemill.streaming.copies import deduplicate_stream
from quotemill.streaming.runner import BYTES_PER_BATCH, Streams

DISTINCT_QUOTES_TABLE = "live.staged_quotes"
LIVE_QUARANTINE_TABLE = "quarantine.live_unreadable_rows"
LIVE_CUSTOMERS_TABLE = "live.customers"
DUPLICATE_QUOTES_TABLE = "live.repeated_quotes"


def load_files(
    streams: Streams,
    inbound: str,
    target: str = RAW_TABLE,
    largest_whole: int = MAX_WHOLE_FILE_BYTES,
) -> list[StreamingQuery]:
    """Append each CSV file that arrives under ``inbound`` to the raw table exactly once.

    Spark's file source emits no rows for empty files or previously seen paths. Each batch therefore
    also scans the open directories for empty and overwritten files, and persists the result before
    loading so that a retried batch processes the same files.
    """
    spark = streams.warehouse.spark
    loader = Loader(streams.warehouse, target)
    discovery_table = streams.warehouse.table(f"control.found_files.{target}")

    def discover_files(step: WriteStep) -> Landing:
        log_df = loader.log.read() if loader.log.exists() else None
        closed_dirs = discovery_table.version().note.get("closed", [])
        inbox = Inbox(spark, inbound, log_df, closed_dirs, largest_whole)
        is_empty = F.col("file_size") == 0
        files_df = inbox.waiting.where(is_empty)
        if log_df is not None:
            files_df = files_df.union(
                semi_join(inbox.waiting.where(~is_empty), log_df, ["file_path"])
            )
        if not loader.has_begun(step) and (
            inbox.closed != closed_dirs or not files_df.isEmpty()
        ):
            discovered_df = files_df.withColumn("batch_no", F.lit(step.number))
            discovery_table.append(discovered_df, step, {"closed": inbox.closed})
        return inbox.landing

    def load_batch(batch_df: DataFrame, step: WriteStep) -> None:
        landing = discover_files(step)
        files_df = batch_df.where(filled("file_path"))
        if discovery_table.exists():
            discovered_df = discovery_table.read().where(
                F.col("batch_no") == step.number
            )
            files_df = anti_join(files_df, discovery_table.read(), FILE_KEY)
            for df in (
                landing.with_text(landing.select(discovered_df)),
                discovered_df.where(~landing.is_read_whole),
            ):
                files_df = files_df.unionByName(df, allowMissingColumns=True)
        files_df = materialize(with_load_timestamp(files_df))
        if not files_df.isEmpty():
            loader.load(read_delivery(landing, files_df), step)

    arrivals_df = Landing(spark, inbound, largest_whole).arrivals(BYTES_PER_BATCH)
    # The heartbeat triggers a micro-batch even when no new path has appeared.
    heartbeat_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return [
        streams.start(
            loader.log,
            arrivals_df.unionByName(heartbeat_df, allowMissingColumns=True),
            load_batch,
        )
    ]


def stage_distinct(streams: Streams, raw: DataFrame) -> list[StreamingQuery]:
    """Cast and deduplicate raw rows into staging, and quarantine malformed rows.

    State holds a 32-byte fingerprint for each distinct record, regardless of record length.
    """
    staged_df = stage(raw).withColumn("fingerprint", fingerprint(*STAGED_FIELDS))
    outputs = {
        DISTINCT_QUOTES_TABLE: deduplicate_stream(staged_df, ["fingerprint"]).drop(
            "fingerprint"
        ),
        LIVE_QUARANTINE_TABLE: unreadable_rows(raw.select(*RAW_COLUMNS)),
    }
    return [
        streams.start(streams.warehouse.table(name), df) for name, df in outputs.items()
    ]


def track_customers(
    streams: Streams, raw: DataFrame, stored: DataFrame
) -> list[StreamingQuery]:
    """Maintain the latest record for each customer, seeded from the staging table ``stored``.

    Each batch is merged with its customers' existing rows, so an older event never overwrites a
    newer one. The table retains the selected quote_ref as a tiebreaker for future rows.
    """
    table = streams.warehouse.table(LIVE_CUSTOMERS_TABLE)
    if not table.exists():
        table.overwrite(latest_customer_quotes(stored.where(filled("customer_ref"))))

    def upsert_batch(batch_df: DataFrame, step: WriteStep) -> None:
        updates_df = materialize(latest_customer_quotes(batch_df))
        existing_df = semi_join(table.read(), updates_df, ["customer_ref"])
        table.upsert(
            latest_customer_quotes(existing_df.unionByName(updates_df)),
            ["customer_ref"],
            step,
        )

    return [
        streams.start(table, stage(raw).where(filled("customer_ref")), upsert_batch)
    ]


def watch_repeats(streams: Streams, raw: DataFrame) -> list[StreamingQuery]:
    """Maintain a table of duplicate quote references, flagging those whose records conflict."""
    table = streams.warehouse.table(DUPLICATE_QUOTES_TABLE)
    duplicates_df = (
        raw.where(filled("quote_ref"))
        .withColumn("record", fingerprint(*RAW_FIELDS))
        .groupBy("quote_ref")
        .agg(
            F.count("*").alias("occurrences"),
            (F.min("record") != F.max("record")).alias("conflicting"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
        )
        .where(F.col("occurrences") > 1)
    )

    def upsert_batch(updates_df: DataFrame, step: WriteStep) -> None:
        table.upsert(updates_df, ["quote_ref"], step)

    return [streams.start(table, duplicates_df, upsert_batch, "update")]
