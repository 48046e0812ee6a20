"""The presentation layer: the application report and the customer report."""

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feed import (
    BRANDS,
    CHECK_COLUMNS,
    CUSTOMER_DETAILS,
    DISBURSED,
    LOAN_TYPES,
)
from quotemill.functions.conditions import filled, has_status
from quotemill.functions.ordering import earliest
from quotemill.models.structured import APPLICATION_COLUMNS, RECENCY_ORDER
from quotemill.operators.keyed import earliest_per_key, latest_per_key

APPLICATION_REPORT_COLUMNS = (
    "quote_ref",
    "application_ref",
    "customer_ref",
    "brand",
    "loan_type",
    "status",
    "previous_loan_ref",
    "first_loan_ref_in_series",
    *CHECK_COLUMNS,
    "event_timestamp",
)

_QUOTE_COLUMNS = ("quote_ref", "customer_ref", "brand", "loan_type")
_LOAN_COUNT_COLUMNS = {
    loan_type: f"total_{loan_type.lower()}_loans" for loan_type in LOAN_TYPES
}
_FIRST_REF_COLUMNS = {
    "application_ref": "first_application_ref",
    "loan_ref": "first_loan_ref",
}


def get_latest_application_states(
    applications: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return the latest row per application and loan, joined to every matching quote row."""
    events = applications.select(*APPLICATION_COLUMNS)
    states = latest_per_key(events, ["application_ref", "loan_ref"], RECENCY_ORDER)
    return states.join(quotes.select(*_QUOTE_COLUMNS), "quote_ref")


def application_report(applications: DataFrame, quotes: DataFrame) -> DataFrame:
    """Extend ``get_latest_application_states`` with the earliest state's previous loan reference.

    This follows only one link; ``analytics.series`` traverses the chain back to the first loan.
    """
    keys = ["application_ref"]
    order_by = ["event_timestamp", "quote_ref", "previous_loan_ref"]
    states = get_latest_application_states(applications, quotes).drop(
        "loan_ref", "load_timestamp"
    )
    # An application has one state per loan, so one shuffle can find the earliest and join it back.
    states = states.where(filled(*keys)).repartition(*keys)
    # Spark reuses the upstream join across both branches only if both read all the state columns.
    candidates = states.select(*keys, *order_by, F.hash("*").alias("all_columns"))
    earliest_states = earliest_per_key(candidates, keys, order_by).select(
        *keys, F.col("previous_loan_ref").alias("first_loan_ref_in_series")
    )
    return states.join(earliest_states, keys, "left").select(
        *APPLICATION_REPORT_COLUMNS
    )


def customer_report(
    customers: DataFrame,
    applications: DataFrame,
    quotes: DataFrame,
    brands: Sequence[str] = BRANDS,
) -> DataFrame:
    """Return each customer's details with per-brand metrics: disbursed loan counts by type,
    application count, first application and first loan.

    A metric is null, never 0, when no rows qualify. The first loan may be a cancelled one.
    """
    metrics, application_counts = [], []
    for brand in brands:
        prefix = re.sub(r"\W+", "_", brand.lower(), flags=re.ASCII)
        metrics += (
            metric.alias(f"{prefix}_{name}")
            for name, metric in _build_brand_aggregates(brand).items()
        )
        application_count = F.sum(F.when(F.col("brand") == brand, 1))
        application_counts.append(
            application_count.alias(f"{prefix}_total_applications")
        )
    customer_metrics = (
        _aggregate_customer_applications(applications, quotes, brands)
        .groupBy("customer_ref")
        .agg(*metrics, *application_counts)
    )
    details = customers.select("customer_ref", *CUSTOMER_DETAILS)
    return details.join(customer_metrics, "customer_ref", "left")


def _aggregate_customer_applications(
    applications: DataFrame, quotes: DataFrame, brands: Sequence[str]
) -> DataFrame:
    """Aggregate disbursement counts and earliest references by customer, brand and application.

    Each application row counts once per matching quote row. Application rows are pre-aggregated
    using the join's own shuffle, so a quote delivered n times produces n joined rows instead of
    n squared.
    """
    is_payout = (has_status(DISBURSED) & filled("loan_ref")).alias("is_payout")
    events = applications.select(
        "quote_ref", *_FIRST_REF_COLUMNS, "event_timestamp", is_payout
    )
    grouped_events = events.repartition("quote_ref").groupBy(
        "quote_ref", "application_ref"
    )
    quote_metrics = grouped_events.agg(
        F.sum(F.when(F.col("is_payout"), 1)).alias("payouts"),
        *(
            earliest("event_timestamp", "quote_ref", ref, where=filled(ref)).alias(name)
            for ref, name in _FIRST_REF_COLUMNS.items()
        ),
    )
    payouts_by_type = (
        F.sum(F.when(F.col("loan_type") == loan_type, F.col("payouts"))).alias(name)
        for loan_type, name in _LOAN_COUNT_COLUMNS.items()
    )
    return (
        quotes.where(filled("customer_ref") & F.col("brand").isin(*brands))
        .select(*_QUOTE_COLUMNS)
        .join(quote_metrics, "quote_ref")
        .groupBy("application_ref", "customer_ref", "brand")
        .agg(
            *payouts_by_type,
            *(F.min(name).alias(name) for name in _FIRST_REF_COLUMNS.values()),
        )
    )


@cache
def _build_brand_aggregates(brand: str) -> dict[str, Column]:
    """Build a brand's loan count and first ref aggregates over ``_aggregate_customer_applications``."""
    matches_brand = F.col("brand") == brand
    return {
        **{
            name: F.sum(F.when(matches_brand, F.col(name)))
            for name in _LOAN_COUNT_COLUMNS.values()
        },
        **{
            name: F.min(F.when(matches_brand, F.col(name)))[ref]
            for ref, name in _FIRST_REF_COLUMNS.items()
        },
    }
