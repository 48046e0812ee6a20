"""Reports on disbursed loans: lending totals, the monthly loan book and repeat borrowing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feed import DISBURSED
from quotemill.functions.conditions import filled, has_status
from quotemill.functions.text import postcode_area
from quotemill.functions.times import (
    DAY,
    elapsed,
    month_from_number,
    month_number,
    month_start,
)
from quotemill.models.structured import customers
from quotemill.operators.keyed import top_n_per_key
from quotemill.operators.ordered import (
    range_partition_and_sort,
    sum_preceding,
    with_previous,
)

_LOAN_DETAILS = ("customer_ref", "brand", "loan_type", "loan_value", "loan_term")


def disbursed_loans(staged: DataFrame) -> DataFrame:
    """Return one row per loan with a known disbursal time, taking the minimum of each column."""
    detail_aggs = (F.min(name).alias(name) for name in _LOAN_DETAILS)
    return (
        staged.where(has_status(DISBURSED) & filled("loan_ref", "event_timestamp"))
        .groupBy("loan_ref")
        .agg(F.min("event_timestamp").alias("started_at"), *detail_aggs)
    )


def lending_totals(staged: DataFrame) -> DataFrame:
    """Roll up loans, borrowers and value by brand, type and month, with subtotals and a total."""
    grain = (
        F.when(F.grouping("brand") == 1, "total")
        .when(F.grouping("loan_type") == 1, "brand")
        .when(F.grouping("start_month") == 1, "type")
        .otherwise("month")
    )
    totals = (
        disbursed_loans(staged)
        .withColumn("start_month", month_start("started_at"))
        .rollup("brand", "loan_type", "start_month")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("loans"),
            F.count_distinct("customer_ref").alias("borrowers"),
            F.sum("loan_value").alias("total_value"),
            F.avg("loan_term").alias("mean_term"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def monthly_book(staged: DataFrame) -> DataFrame:
    """Summarize in-term loans by brand and month, up to the month of the latest disbursal.

    Loans are pre-aggregated by start month and term before being exploded into monthly rows.
    """
    vintages = (
        disbursed_loans(staged)
        .groupBy("brand", "loan_term", month_number("started_at").alias("first_month"))
        .agg(
            F.count("*").alias("loans"),
            F.sum(F.zeroifnull("loan_value")).alias("value"),
        )
    )
    first_month = F.col("first_month")
    term = F.col("loan_term")
    last_month = first_month + term - 1

    def count_loans_in(month: Column) -> Column:
        return F.sum(F.when(F.col("month") == month, F.col("loans")).otherwise(0))

    return (
        vintages.where(term > 0)
        .withColumn("horizon", vintages.agg(F.max(first_month)).scalar())
        .withColumn(
            "month", F.explode(F.sequence(first_month, F.least(last_month, "horizon")))
        )
        .groupBy("brand", month_from_number(F.col("month")).alias("book_month"))
        .agg(
            F.sum("loans").alias("running_loans"),
            F.sum("value").alias("running_value"),
            count_loans_in(first_month).alias("starting_loans"),
            count_loans_in(last_month).alias("ending_loans"),
        )
    )


def loans_open_at_payout(staged: DataFrame) -> DataFrame:
    """For each loan, compute the count and value of the customer's earlier loans still in term.

    Uses a sweep line over per-customer running totals to avoid a self-join. Each loan emits a
    zero-delta event to read the totals, then a +1 event at disbursal and a -1 event at the start
    of the first month after its term.
    """
    started_at = F.col("started_at")
    term = F.col("loan_term")
    first_month = month_number(started_at)
    value = F.zeroifnull("loan_value").cast("bigint")

    def build_event(month: Column, timestamp: Column, delta: int) -> Column:
        return F.struct(
            month.alias("month"),
            timestamp.alias("started_at"),
            F.lit(delta).alias("loans"),
            (delta * value).alias("value"),
        )

    events = F.array(
        build_event(first_month, started_at, 0),
        F.when(term > 0, build_event(first_month, started_at, 1)),
        F.when(term > 0, build_event(first_month + term, F.lit(None), -1)),
    )
    loans = disbursed_loans(staged).where(filled("customer_ref"))
    timeline = loans.select("loan_ref", "customer_ref", F.inline(events)).where(
        filled("loans")
    )
    return (
        range_partition_and_sort(
            timeline, ["customer_ref"], ["month", "started_at", "loans", "loan_ref"]
        )
        .scan(
            open_loans=sum_preceding(F.col("loans")),
            open_value=sum_preceding(F.col("value")),
        )
        .rows()
        .where(F.col("loans") == 0)
        .drop("month", "loans", "value")
    )


def brand_moves(staged: DataFrame) -> DataFrame:
    """Compute brand transition counts and mean days between a customer's consecutive loans."""
    loans = disbursed_loans(staged).select(
        "customer_ref", "started_at", "loan_ref", "brand"
    )
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_brand"))
    return (
        with_previous(
            loans.where(filled("customer_ref", "brand")),
            keys=["customer_ref"],
            order=["started_at", "loan_ref"],
            columns=["started_at", "brand"],
        )
        .where(filled("previous"))
        .groupBy(
            F.col("previous.brand").alias("from_brand"),
            F.col("brand").alias("to_brand"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_ref").alias("customers"),
            F.avg(elapsed("previous.started_at", "started_at", DAY)).alias("mean_days"),
        )
        .select(
            "from_brand",
            "to_brand",
            "moves",
            "customers",
            share.alias("share"),
            "mean_days",
        )
    )


def return_cohorts(staged: DataFrame) -> DataFrame:
    """Count customers by first-loan cohort month and number of months until their second loan."""
    loans = disbursed_loans(staged).where(filled("customer_ref"))
    month = month_number("started_at")
    months_to_second_loan = F.when(F.count("*") == 2, F.max(month) - F.min(month))
    cohort_window = Window.partitionBy("cohort_month")
    repeat_borrowers = F.when(filled("months_after"), F.col("customers"))
    cumulative_repeat_borrowers = F.sum(repeat_borrowers).over(
        cohort_window.orderBy("months_after")
    )
    return (
        top_n_per_key(loans, ["customer_ref"], ["started_at"], places=2)
        .groupBy("customer_ref")
        .agg(
            month_start(F.min("started_at")).alias("cohort_month"),
            months_to_second_loan.cast("int").alias("months_after"),
        )
        .groupBy("cohort_month", "months_after")
        .agg(F.count("*").alias("customers"))
        .withColumn("cohort_size", F.sum("customers").over(cohort_window))
        .withColumn(
            "returned_share", cumulative_repeat_borrowers / F.col("cohort_size")
        )
    )


def largest_borrowers(staged: DataFrame, places: int = 10) -> DataFrame:
    """Return the top borrowers by amount borrowed in each postcode area, with the area total."""
    areas = customers(staged).select(
        "customer_ref", postcode_area("postcode").alias("area")
    )
    borrowers = (
        disbursed_loans(staged)
        .groupBy("customer_ref")
        .agg(
            F.count("*").alias("loans"),
            F.sum(F.zeroifnull("loan_value")).alias("borrowed"),
        )
        .join(areas, "customer_ref")
    )
    # Safe to broadcast: an area is one or two letters or 'unknown', so there are at most 703 rows.
    totals = F.broadcast(
        borrowers.groupBy("area").agg(F.sum("borrowed").alias("area_borrowed"))
    )
    return (
        top_n_per_key(borrowers, ["area"], [F.desc("borrowed"), "customer_ref"], places)
        .join(totals, "area")
        .select("area", "place", "customer_ref", "loans", "borrowed", "area_borrowed")
    )
