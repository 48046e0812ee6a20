"""Customer reports: per-brand summaries, change history and point-in-time snapshots."""

from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quotemill.feed import CUSTOMER_DETAILS, DISBURSED
from quotemill.functions.conditions import filled, has_status
from quotemill.functions.ordering import earliest, latest
from quotemill.functions.times import time_literal
from quotemill.models.structured import RECENCY_ORDER
from quotemill.operators.keyed import latest_per_key
from quotemill.operators.ordered import (
    first_following,
    range_partition_and_sort,
    last_preceding,
    sum_preceding,
)


def brand_summary(staged: DataFrame) -> DataFrame:
    """Count distinct quotes, applications and disbursed loans per customer and brand.

    The result is in long format and includes the first application and loan references.
    """
    keys = ["customer_ref", "brand"]
    kinds = ["quotes", "applications", "disbursed_loans"]
    events = staged.where(filled(*keys))
    counts = _count_by_kind(
        _unpivot_references(events, keys, kinds).distinct().groupBy(*keys), kinds
    )
    first_refs = (
        earliest("event_timestamp", "quote_ref", ref, where=filled(ref))[ref].alias(
            f"first_{ref}"
        )
        for ref in ("application_ref", "loan_ref")
    )
    application_or_loan_events = events.where(
        filled("application_ref") | filled("loan_ref")
    )
    return counts.join(
        application_or_loan_events.groupBy(*keys).agg(*first_refs), keys, "left"
    )


def detail_versions(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer details.

    Each version is valid from its first quote until the next version. For quotes in the same
    minute, only the latest is used. Reverting to earlier details creates a new version.
    """
    dedup_keys = ["customer_ref", "event_timestamp"]
    events = staged.where(filled(*dedup_keys)).select(
        "customer_ref", *RECENCY_ORDER, *CUSTOMER_DETAILS
    )
    deduped = latest_per_key(events, dedup_keys, RECENCY_ORDER[1:]).select(
        *dedup_keys, F.struct(*CUSTOMER_DETAILS).alias("details")
    )
    event_time = F.col("event_timestamp")
    return (
        range_partition_and_sort(deduped, ["customer_ref"], [event_time])
        .scan(previous=last_preceding(F.col("details")))
        .where(~F.equal_null("details", "previous"))
        .scan(
            earlier_versions=sum_preceding(F.lit(1)),
            valid_to=first_following(event_time),
        )
        .rows()
        .select(
            "customer_ref",
            (F.col("earlier_versions") + 1).alias("version_no"),
            "details.*",
            event_time.alias("valid_from"),
            "valid_to",
        )
    )


def known_at(staged: DataFrame, *report_dates: date) -> DataFrame:
    """Build point-in-time customer snapshots from rows loaded before the start of each report date.

    Rows are pre-aggregated by the first report date that includes them, and only then exploded to
    later dates.
    """
    dates = sorted(set(report_dates))
    known_from = F.coalesce(
        *(F.when(F.col("load_timestamp") < time_literal(d), d) for d in dates)
    )
    events = staged.withColumn("known_from", known_from).where(
        filled("customer_ref", "known_from")
    )
    keys = ["report_date", "customer_ref"]
    kinds = ["applications", "disbursed_loans"]

    def explode_and_group(aggregated: DataFrame) -> GroupedData:
        exploded = aggregated.withColumn("report_date", F.explode(F.lit(dates)))
        return exploded.where(F.col("report_date") >= F.col("known_from")).groupBy(
            *keys
        )

    latest_events = events.groupBy("customer_ref", "known_from").agg(
        latest(*RECENCY_ORDER, *CUSTOMER_DETAILS).alias("newest")
    )
    details = explode_and_group(latest_events).agg(
        *(F.max("newest")[c].alias(c) for c in CUSTOMER_DETAILS)
    )
    refs = (
        _unpivot_references(events, ["customer_ref", "known_from"], kinds)
        .groupBy("customer_ref", "kind", "ref")
        .agg(F.min("known_from").alias("known_from"))
    )
    return details.join(
        _count_by_kind(explode_and_group(refs), kinds), keys, "left"
    ).fillna(0, kinds)


def _unpivot_references(
    events: DataFrame, id_cols: list[str], kinds: list[str]
) -> DataFrame:
    """Unpivot the given reference kinds into (kind, ref) rows, dropping null references."""
    ref_cols = {
        "quotes": F.col("quote_ref"),
        "applications": F.col("application_ref"),
        "disbursed_loans": F.when(has_status(DISBURSED), F.col("loan_ref")),
    }
    return (
        events.withColumns(ref_cols)
        .unpivot(id_cols, kinds, "kind", "ref")
        .where(filled("ref"))
    )


def _count_by_kind(grouped_refs: GroupedData, kinds: list[str]) -> DataFrame:
    return grouped_refs.agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds)
    )
