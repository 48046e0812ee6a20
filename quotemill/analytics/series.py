"""Reports on loan series (a loan and its top-ups), traced back to the root loan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feed import DISBURSED
from quotemill.functions.conditions import filled, has_status
from quotemill.models.presentation import (
    APPLICATION_REPORT_COLUMNS,
    get_latest_application_states,
)
from quotemill.models.structured import applications, quotes
from quotemill.operators.graph import find_roots
from quotemill.operators.joins import lookup


def first_loans(staged: DataFrame) -> DataFrame:
    """Return the parent, root loan and chain depth of each loan, regardless of status.

    ``outcome`` is 'complete', 'dangling' if the chain ends at a reference with no matching loan, or
    'cycle' if it loops. If a loan references several previous loans, the minimum is its parent.
    """
    edges = (
        staged.where(filled("loan_ref"))
        .groupBy(F.col("loan_ref").alias("node"))
        .agg(F.min("previous_loan_ref").alias("parent"))
    )
    outcome = F.when(F.isnull("root"), "cycle").when(F.col("dangling"), "dangling")
    return find_roots(edges).select(
        F.col("node").alias("loan_ref"),
        F.col("parent").alias("parent_ref"),
        F.col("root").alias("first_loan_ref"),
        F.col("depth").cast("int"),
        outcome.otherwise("complete").alias("outcome"),
    )


def true_series_report(staged: DataFrame) -> DataFrame:
    """Build the application report with the root loan of each chain, preserving duplicate rows.

    A root loan references itself; a failed top-up references the root of the series it would have
    extended.
    """
    states = get_latest_application_states(applications(staged), quotes(staged))
    keyed_states = states.withColumn(
        "start", F.coalesce("previous_loan_ref", "loan_ref")
    )
    roots = first_loans(staged).withColumnRenamed("loan_ref", "start")
    root_ref = F.when(filled("outcome"), F.col("first_loan_ref")).otherwise(
        F.col("start")
    )
    return (
        lookup(keyed_states, roots, ["start"], spread_by="quote_ref")
        .withColumn("first_loan_ref_in_series", root_ref)
        .select(*APPLICATION_REPORT_COLUMNS, "loan_ref")
    )


def series_totals(staged: DataFrame) -> DataFrame:
    """Compute size, depth, leaf count, customer count, duration and disbursed value per series."""
    members = first_loans(staged).where(filled("first_loan_ref"))
    loan_events = staged.where(filled("loan_ref"))
    loans = loan_events.groupBy("loan_ref").agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.min(F.when(has_status(DISBURSED), F.col("loan_value"))).alias("paid_value"),
    )
    customer_counts = (
        lookup(
            loan_events.select("loan_ref", "customer_ref"),
            members,
            ["loan_ref"],
            "inner",
        )
        .groupBy("first_loan_ref")
        .agg(F.count_distinct("customer_ref").alias("customers"))
    )
    # A loan's parent is a loan in the same series, unless the parent is a dangling reference.
    valid_parent = F.when(
        (F.col("outcome") == "complete") | (F.col("depth") > 1), F.col("parent_ref")
    )
    structure_aggs = {
        "loans": F.count("*"),
        "max_depth": F.max("depth"),
        "open_ends": F.count("*") - F.count_distinct(valid_parent),
    }
    activity_aggs = {
        "first_event_at": F.min("first_event_at"),
        "last_event_at": F.max("last_event_at"),
        "disbursed_value": F.sum(F.zeroifnull("paid_value")),
    }
    return (
        members.join(loans, "loan_ref")
        .groupBy("first_loan_ref")
        .agg(
            *(
                expr.alias(name)
                for name, expr in (structure_aggs | activity_aggs).items()
            )
        )
        .join(customer_counts, "first_loan_ref")
        .select("first_loan_ref", *structure_aggs, "customers", *activity_aggs)
    )
