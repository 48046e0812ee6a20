"""Application reports: quote conversion, decision outcomes and time to disbursal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feed import CHECK_RESULTS, DECISIONS, DISBURSED, FAIL, PASS, REFER
from quotemill.functions.conditions import filled, has_status
from quotemill.functions.ordering import latest
from quotemill.functions.times import HOUR, MINUTE, elapsed, month_start
from quotemill.models.structured import RECENCY_ORDER
from quotemill.operators.as_of import as_of_join
from quotemill.operators.ordered import with_previous
from quotemill.operators.ranks import exact_percentiles, rank_histogram


def monthly_funnel(staged: DataFrame) -> DataFrame:
    """Count distinct quotes, customers, applications, passes and disbursals.

    Results are grouped by month, brand and loan type. Unpivoting avoids five ``count_distinct``
    aggregates, which would expand every row five times even though three count the same column.
    """
    group_cols = ["event_month", "brand", "loan_type"]
    events = staged.withColumns(
        {
            "event_month": month_start("event_timestamp"),
            "passed": has_status(PASS),
            "paid": has_status(DISBURSED) & filled("loan_ref"),
        }
    )
    ref_cols = ["quote_ref", "customer_ref", "application_ref"]
    is_quote, is_customer, is_application = (F.col("kind") == name for name in ref_cols)
    return (
        events.unpivot([*group_cols, "passed", "paid"], ref_cols, "kind", "ref")
        .where(filled("ref"))
        .groupBy(*group_cols, "kind", "ref")
        .agg(F.bool_or("passed").alias("passed"), F.bool_or("paid").alias("paid"))
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_quote).alias("quotes"),
            F.count_if(is_customer).alias("customers"),
            F.count_if(is_application).alias("applications"),
            F.count_if(is_application & F.col("passed")).alias("passed"),
            F.count_if(is_application & F.col("paid")).alias("disbursed"),
        )
        .withColumn("application_rate", F.try_divide("applications", "quotes"))
        .withColumn("disbursal_rate", F.try_divide("disbursed", "applications"))
    )


def outcomes(staged: DataFrame) -> DataFrame:
    """Return one row per application with its latest status, milestones, quote and loan counts."""
    events = staged.where(filled("application_ref"))
    per_quote = events.groupBy("application_ref", "quote_ref").agg(
        latest(*RECENCY_ORDER, "status", "customer_ref", "brand").alias("newest"),
        F.min("event_timestamp").alias("opened_at"),
        _first_status_timestamp(PASS).alias("first_pass_at"),
        _first_status_timestamp(DISBURSED).alias("first_disbursed_at"),
        F.bool_or(has_status(REFER)).alias("referred"),
    )
    latest_event = F.max("newest")
    milestones = per_quote.groupBy("application_ref").agg(
        latest_event["customer_ref"].alias("customer_ref"),
        latest_event["brand"].alias("brand"),
        latest_event["status"].alias("final_status"),
        F.min("opened_at").alias("opened_at"),
        latest_event["event_timestamp"].alias("last_event_at"),
        F.min("first_pass_at").alias("first_pass_at"),
        F.min("first_disbursed_at").alias("first_disbursed_at"),
        F.count("quote_ref").alias("quotes"),
        F.count_if("referred").alias("referrals"),
    )
    grouped_loan_events = events.where(filled("loan_ref")).groupBy("application_ref")
    loan_counts = grouped_loan_events.agg(F.count_distinct("loan_ref").alias("loans"))
    return milestones.join(loan_counts, "application_ref", "left").fillna({"loans": 0})


def transitions(staged: DataFrame) -> DataFrame:
    """Compute the count, share and mean duration of each application status transition."""
    minutes = elapsed("previous.event_timestamp", "event_timestamp", MINUTE)
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return (
        _entries_with_previous(staged, ["event_timestamp", "quote_ref", "status"])
        .groupBy(
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(F.count("*").alias("transitions"), F.avg(minutes).alias("mean_minutes"))
        .select(
            "from_status",
            "to_status",
            "transitions",
            share.alias("share"),
            "mean_minutes",
        )
    )


def raised_incomes(staged: DataFrame) -> DataFrame:
    """Find quotes where the stated income increased immediately after a fail or referral."""
    order = ["event_timestamp", "quote_ref", "status", "income"]
    previous = F.col("previous")
    previous_cols = (previous[name].alias(f"earlier_{name}") for name in order[1:])
    return (
        _entries_with_previous(staged, order)
        .where(previous["quote_ref"] != F.col("quote_ref"))
        .where(
            previous["status"].isin(FAIL, REFER)
            & (previous["income"] < F.col("income"))
        )
        .select("application_ref", *order, *previous_cols)
    )


def payout_waits(staged: DataFrame) -> DataFrame:
    """Compute exact percentiles of hours from opening to first payout, by brand and month paid."""
    wait_times = (
        staged.where(filled("application_ref", "event_timestamp"))
        .groupBy("application_ref")
        .agg(
            F.min("event_timestamp").alias("opened_at"),
            _first_status_timestamp(DISBURSED).alias("paid_at"),
            F.min(F.when(has_status(DISBURSED), F.col("brand"))).alias("brand"),
        )
        .withColumn("paid_month", month_start("paid_at"))
        .withColumn("hours", elapsed("opened_at", "paid_at", HOUR))
    )
    return exact_percentiles(
        wait_times,
        ["brand", "paid_month"],
        "hours",
        median_hours=0.5,
        p90_hours=0.9,
        max_hours=1,
    ).withColumnRenamed("total", "applications")


def decisions_by_checks(staged: DataFrame) -> DataFrame:
    """Count passes, referrals and fails by brand and combination of the three check results."""
    group_cols = ("brand", *CHECK_RESULTS)
    decisions = F.col("decisions")
    return (
        _distinct_decisions(staged, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("decisions"),
            F.count_if(has_status(PASS)).alias("passed"),
            F.count_if(has_status(REFER)).alias("referred"),
            F.count_if(has_status(FAIL)).alias("failed"),
        )
        .withColumn("pass_rate", F.col("passed") / decisions)
        .withColumn(
            "brand_share",
            decisions / F.sum(decisions).over(Window.partitionBy("brand")),
        )
    )


def pass_rates_by_affordability(staged: DataFrame, bands: int = 10) -> DataFrame:
    """Compute pass rates by exact loan-to-income quantile band. Equal ratios share a band."""
    loan_value = F.col("loan_value")
    income = F.col("income")
    ratio_counts = (
        _distinct_decisions(
            staged.where((loan_value > 0) & (income > 0)), "loan_value", "income"
        )
        .groupBy((loan_value / income).alias("ratio"))
        .agg(
            F.count("*").alias("decisions"),
            F.count_if(has_status(PASS)).alias("passed"),
        )
    )
    band = 1 + F.floor(bands * F.col("below") / F.col("total")).cast("int")
    return (
        rank_histogram(ratio_counts, [], "ratio", "decisions")
        .withColumn("band", band)
        .groupBy("band")
        .agg(
            F.sum("decisions").alias("decisions"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
            (F.sum("passed") / F.sum("decisions")).alias("pass_rate"),
        )
    )


def source_quotes(staged: DataFrame) -> DataFrame:
    """As-of join each application to the latest prior standalone quote, by customer and brand."""
    join_keys = ["customer_ref", "brand"]
    events = staged.where(filled(*join_keys, "event_timestamp"))
    applications = (
        events.where(filled("application_ref"))
        .groupBy("application_ref", *join_keys)
        .agg(F.min("event_timestamp").alias("opened_at"))
    )
    standalone_quotes = events.where(F.isnull("application_ref")).select(
        *join_keys,
        F.col("quote_ref").alias("source_quote_ref"),
        F.col("event_timestamp").alias("quoted_at"),
        F.col("loan_value").alias("quoted_value"),
    )
    return as_of_join(
        applications, standalone_quotes, join_keys, "opened_at", "quoted_at"
    )


def _first_status_timestamp(status: str) -> Column:
    return F.min(F.when(has_status(status), F.col("event_timestamp")))


def _distinct_decisions(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Return application decisions (pass, refer, fail), distinct on quote, status and extras."""
    decisions = staged.where(filled("application_ref") & has_status(*DECISIONS))
    return decisions.select("quote_ref", "status", *extra_cols).distinct()


def _entries_with_previous(staged: DataFrame, order: Sequence[str]) -> DataFrame:
    """Pair each distinct application event with the ``previous`` one, sorted by ``order``.

    Rows with a null key or ordering column are ignored. Each application's first event is dropped.
    """
    columns = ("application_ref", *order)
    events = staged.where(filled(*columns)).select(*columns).distinct()
    return with_previous(events, ["application_ref"], order, order).where(
        filled("previous")
    )
