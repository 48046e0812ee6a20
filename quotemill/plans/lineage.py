"""Row-level lineage: the daily job's outcome for each delivered line, across all runs at once.

Replaying the runs would scan the history once per day. Since every watermark is a running maximum
over the preceding days, each line's outcome can instead be derived from its own values, a table
with one row per day, and the next day on which its quote reappears.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feed import CUSTOMER_DETAILS
from quotemill.functions.conditions import filled
from quotemill.models import staging
from quotemill.models.structured import RECENCY_ORDER
from quotemill.operators.joins import lookup
from quotemill.operators.reshape import union_all
from quotemill.sources.delivery import Delivery, read_delivery
from quotemill.sources.landing import Landing
from quotemill.sources.loader import with_load_timestamp
from quotemill.storage.scratch import materialize, new_folder
from quotemill.storage.warehouse import Warehouse

LINEAGE_TABLE = "reports.delivery_lineage"

_LINE_KEY = ("file_id", "line_no")


def store_lineage(warehouse: Warehouse, inbound: str) -> DataFrame:
    """Compute and store lineage for a folder's files, treating each arrival date as one run."""
    landing = Landing(warehouse.spark, inbound)
    delivery = read_delivery(landing, materialize(with_load_timestamp(landing.files())))
    stored_delivery = delivery.store(new_folder(warehouse.spark, "delivery"))
    return warehouse.store(LINEAGE_TABLE, trace_lines(stored_delivery))


def trace_lines(delivery: Delivery) -> DataFrame:
    """Return the outcome of every non-empty line except accepted headers.

    Each load date is treated as one run. ``fate`` is 'file_rejected', 'record_rejected', 'keyless',
    'unreadable', 'filtered' (by the staging watermark), 'replaced' (by the run on ``replaced_on``)
    or 'staged'. ``in_applications`` and ``in_customers`` indicate whether the line contributes to
    the final state of those tables, which is possible even after it was replaced in staging.
    """
    records = delivery.records()
    (first_day,) = delivery.lines.agg(F.min(F.to_date("load_timestamp"))).first()
    parsed_df = materialize(
        staging.parse_and_validate(records, *_LINE_KEY).select(
            *_LINE_KEY,
            *RECENCY_ORDER,
            "customer_ref",
            F.struct(*CUSTOMER_DETAILS).alias("details"),
            filled("application_ref").alias("has_application"),
            F.to_date("load_timestamp").alias("day"),
            "is_unreadable",
        )
    )
    is_first_day = F.col("day") == F.lit(first_day).cast("date")
    valid_df = _with_staged_flag(parsed_df.where(~F.col("is_unreadable")), is_first_day)
    staged_df = materialize(_with_successors(valid_df.where("is_taken")))

    # A table left empty by its initial build has no watermark, so it never loads any rows.
    has_applications = not staged_df.where(
        is_first_day & F.col("has_application")
    ).isEmpty()
    in_applications = (
        F.col("has_application") & F.isnull("applied_again_on") & has_applications
    )
    rejected_df = delivery.lines.where(filled("problem") & (F.col("line") != ""))
    rejection_type = F.when(filled("file_problem"), "file_rejected").otherwise(
        "record_rejected"
    )
    staged_lineage = _with_customer_membership(staged_df).select(
        *_LINE_KEY,
        "quote_ref",
        F.when(filled("replaced_on"), "replaced").otherwise("staged").alias("fate"),
        "replaced_on",
        in_applications.alias("in_applications"),
        "in_customers",
    )
    return union_all(
        [
            staged_lineage,
            _trace_dropped_lines(
                rejected_df.withColumn("quote_ref", F.lit(None)), rejection_type
            ),
            _trace_dropped_lines(
                records.where(F.isnull("quote_ref")), F.lit("keyless")
            ),
            _trace_dropped_lines(parsed_df.where("is_unreadable"), F.lit("unreadable")),
            _trace_dropped_lines(valid_df.where(~F.col("is_taken")), F.lit("filtered")),
        ]
    )


def _trace_dropped_lines(lines: DataFrame, outcome: Column) -> DataFrame:
    membership_flags = {"in_applications": F.lit(False), "in_customers": F.lit(False)}
    lineage_df = lines.select(
        *_LINE_KEY, "quote_ref", outcome.alias("fate"), F.lit(None).alias("replaced_on")
    )
    return lineage_df.withColumns(membership_flags)


def _daily_watermarks(
    df: DataFrame, day_column: str, timestamp_column: str
) -> DataFrame:
    """Return each day's ``latest`` timestamp and its watermark ``mark``, the max over prior days."""
    preceding_days = Window.orderBy(day_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_df = df.groupBy(day_column).agg(F.max(timestamp_column).alias("latest"))
    return daily_df.withColumn("mark", F.max("latest").over(preceding_days))


def _with_staged_flag(valid_df: DataFrame, is_first_day: Column) -> DataFrame:
    """Add ``is_taken``, indicating whether staging loads the row.

    Staging loads every row from the first day, and afterwards only rows newer than its watermark.
    If the first day sets no watermark, nothing more is loaded.
    """
    has_watermark = F.max(is_first_day & filled("latest")).over(Window.orderBy("day"))
    watermarks = _daily_watermarks(valid_df, "day", "event_timestamp")
    watermarks = materialize(
        watermarks.select("day", F.when(has_watermark, F.col("mark")).alias("mark"))
    )
    is_after_watermark = (F.col("event_timestamp") > F.col("mark")).eqNullSafe(True)
    return lookup(valid_df, watermarks, ["day"]).withColumn(
        "is_taken", is_first_day | is_after_watermark
    )


def _with_successors(staged_df: DataFrame) -> DataFrame:
    """Add the next day the quote is staged, and the last later day it has an application."""
    quote_days = staged_df.groupBy("quote_ref", "day").agg(
        F.bool_or("has_application").alias("applied")
    )
    quote_window = Window.partitionBy("quote_ref")
    last_applied_on = F.max(F.when(F.col("applied"), F.col("day"))).over(quote_window)
    successors = quote_days.select(
        "quote_ref",
        "day",
        F.lead("day").over(quote_window.orderBy("day")).alias("replaced_on"),
        F.when(last_applied_on > F.col("day"), last_applied_on).alias(
            "applied_again_on"
        ),
    )
    return lookup(
        staged_df, successors.where(filled("replaced_on")), ["quote_ref", "day"]
    )


def _with_customer_membership(staged_df: DataFrame) -> DataFrame:
    """Flag the rows that were their customer's latest in the last run to upsert that customer.

    Only runs that stage rows change the table, and each advances the watermark into its own day. A
    row can therefore be upserted in only two runs, its own and the next, and only rows from those
    runs can outrank it. A null customer key never matches, so every such row ever upserted is kept.
    """
    days = staged_df.select("day").distinct()
    runs = materialize(
        days.withColumn("next_run", F.lead("day").over(Window.orderBy("day")))
    )
    ranked_df = staged_df.withColumn("rank", F.struct(*RECENCY_ORDER, "details"))
    latest_df = materialize(
        lookup(ranked_df, runs, ["day"])
        .withColumn("run", F.explode(F.array_compact(F.array("day", "next_run"))))
        .where(~F.col("run").eqNullSafe(F.col("replaced_on")))
        .groupBy("customer_ref", "run")
        .agg(F.max("rank").alias("rank"))
    )
    watermarked_df = lookup(
        latest_df,
        materialize(_daily_watermarks(latest_df, "run", "rank.load_timestamp")),
        ["run"],
    )
    upserted_df = watermarked_df.where(
        F.isnull("mark") | (F.col("rank.load_timestamp") >= F.col("mark"))
    )
    retained_df = upserted_df.groupBy(
        "customer_ref", F.when(F.isnull("customer_ref"), F.col("rank"))
    ).agg(F.max_by("rank", "run").alias("last_rank"))
    membership_df = retained_df.select("customer_ref", "last_rank", F.lit(True))
    membership_df = membership_df.toDF("customer_ref", "rank", "in_customers")
    joined_df = lookup(
        ranked_df, membership_df, ["customer_ref", "rank"], match_nulls=True
    )
    return joined_df.fillna({"in_customers": False})
