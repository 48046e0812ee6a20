"""Audits of the staged quotes: codes, loan references, ownership, serial numbers and volumes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.analytics.loan_book import disbursed_loans
from quotemill.analytics.volumes import count_daily_quotes
from quotemill.feed import (
    BRANDS,
    CHECK_IDS,
    DISBURSED,
    LOAN_TYPES,
    NEW,
    REPEAT,
    STATUSES,
    TOP_UP,
)
from quotemill.functions.conditions import filled, has_status
from quotemill.functions.text import normal_code
from quotemill.functions.times import explode_date_range
from quotemill.operators.joins import lookup
from quotemill.operators.ordered import (
    range_partition_and_sort,
    sum_preceding,
    with_previous,
)
from quotemill.storage.scratch import materialize

ACCEPTED_VALUES = {"brand": BRANDS, "loan_type": LOAN_TYPES, "status": STATUSES}

# Maps each reference column to its owner column, which should have one value per reference.
REFERENCE_OWNERS = {
    "application_ref": "customer_ref",
    "loan_ref": "application_ref",
    **dict.fromkeys(CHECK_IDS, "quote_ref"),
}

# A block holds at most 65,536 consecutive serial numbers.
_BLOCK_BITS = 16


def unaccepted_values(
    staged: DataFrame, accepted: Mapping[str, Sequence[str]] = ACCEPTED_VALUES
) -> DataFrame:
    """Find codes outside the accepted lists, suggesting a match if only case and spaces differ."""

    def suggest_code(codes: Sequence[str]) -> Column:
        normalized = normal_code("found_value")
        return F.get(
            F.filter(F.lit(list(codes)), lambda code: normal_code(code) == normalized),
            0,
        )

    invalid_values, suggestions = {}, []
    for name, codes in accepted.items():
        invalid_values[name] = F.when(~F.col(name).isin(*codes), F.col(name))
        suggestions.append(F.when(F.col("field_name") == name, suggest_code(codes)))
    return (
        staged.withColumns(invalid_values)
        .unpivot("load_timestamp", list(accepted), "field_name", "found_value")
        .where(filled("found_value"))
        .groupBy("field_name", "found_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
        )
        .withColumn("suggestion", F.coalesce(*suggestions))
    )


def broken_top_ups(staged: DataFrame) -> DataFrame:
    """Find top-ups that do not reference an earlier disbursed loan of their customer, and why."""
    top_up_columns = (
        "quote_ref",
        "customer_ref",
        "previous_loan_ref",
        "event_timestamp",
    )
    is_top_up = filled("previous_loan_ref") | (F.col("loan_type") == TOP_UP)
    top_ups_df = staged.where(is_top_up).select(*top_up_columns).distinct()

    loan_events_df = staged.where(filled("loan_ref"))
    join_key = F.col("loan_ref").alias("previous_loan_ref")
    loans_df = loan_events_df.groupBy(join_key).agg(
        F.count_if(has_status(DISBURSED)).alias("payouts")
    )
    payouts_df = (
        loan_events_df.where(has_status(DISBURSED))
        .groupBy(join_key, "customer_ref")
        .agg(
            F.count("*").alias("own_payouts"), F.min("event_timestamp").alias("paid_at")
        )
    )
    problem = (
        F.when(F.isnull("previous_loan_ref"), "no_reference")
        .when(F.isnull("payouts"), "unknown_loan")
        .when(F.col("payouts") == 0, "not_disbursed")
        .when(F.isnull("own_payouts"), "other_customer")
        .when(F.col("event_timestamp") <= F.col("paid_at"), "not_earlier")
    )
    joined_df = lookup(top_ups_df, loans_df, ["previous_loan_ref"])
    return (
        lookup(joined_df, payouts_df, ["previous_loan_ref", "customer_ref"])
        .select(*top_up_columns, problem.alias("problem"))
        .where(filled("problem"))
    )


def shared_references(
    staged: DataFrame, owners: Mapping[str, str] = REFERENCE_OWNERS
) -> DataFrame:
    """Find applications, loans and check ids with more than one owner."""
    reference_owner_pairs = (
        F.struct(
            F.lit(reference).alias("field_name"),
            F.col(reference).cast("string").alias("ref_value"),
            F.col(owner).alias("owner"),
        )
        for reference, owner in owners.items()
    )
    return (
        staged.select(F.inline(F.array(*reference_owner_pairs)))
        .where(filled("ref_value", "owner"))
        .distinct()
        .groupBy("ref_value", "field_name")
        .agg(
            F.count("*").alias("owners"),
            F.min("owner").alias("least_owner"),
            F.max("owner").alias("greatest_owner"),
        )
        .where(F.col("owners") > 1)
        .select("field_name", "ref_value", "owners", "least_owner", "greatest_owner")
    )


def contradictory_loan_types(staged: DataFrame) -> DataFrame:
    """Find 'New' loans of returning borrowers, and top-ups and repeats of first-time borrowers."""
    loan_columns = ("loan_ref", "customer_ref", "loan_type", "started_at")
    loans_df = disbursed_loans(staged).where(filled("customer_ref"))
    # Each loan gets a row that reads the running count (0) and one that increments it (1). Reads
    # sort first, so loans with the same start time do not count each other as earlier.
    exploded_df = loans_df.select(
        *loan_columns, F.explode(F.lit([0, 1])).alias("counts")
    )
    loan_type = F.col("loan_type")
    has_borrowed = F.col("earlier_loans") > 0
    return (
        range_partition_and_sort(
            exploded_df, ["customer_ref"], ["started_at", "counts", "loan_ref"]
        )
        .scan(earlier_loans=sum_preceding(F.col("counts")))
        .rows()
        .where(F.col("counts") == 0)
        .where(
            F.when(has_borrowed, loan_type == NEW).otherwise(
                loan_type.isin(TOP_UP, REPEAT)
            )
        )
        .drop("counts")
    )


def serial_gaps(staged: DataFrame, series: Sequence[str] = CHECK_IDS) -> DataFrame:
    """Find the ranges of ids missing from each series, with the event times on either side.

    Most ids lie inside a consecutive run. A window partitioned by id block filters those out, so
    only run boundaries have to be sorted across a whole series.
    """
    event_time = F.col("event_timestamp")
    ids_df = (
        staged.unpivot(event_time, list(series), "field_name", "id")
        .where(filled("id"))
        .groupBy("field_name", "id")
        .agg(
            F.min(event_time).alias("first_seen"), F.max(event_time).alias("last_seen")
        )
    )
    block_window = Window.partitionBy(
        "field_name", F.shiftright("id", _BLOCK_BITS)
    ).orderBy("id")
    serial_id = F.col("id")
    next_expected = F.col("previous.id") + 1
    run_boundaries_df = materialize(
        ids_df.withColumn(
            "opens_run",
            ~(serial_id - F.lag(serial_id).over(block_window)).eqNullSafe(1),
        )
        .withColumn(
            "closes_run",
            ~(F.lead(serial_id).over(block_window) - serial_id).eqNullSafe(1),
        )
        .where(F.col("opens_run") | F.col("closes_run"))
    )
    return (
        with_previous(run_boundaries_df, ["field_name"], ["id"], ["id", "last_seen"])
        .where(F.col("opens_run") & (serial_id > next_expected))
        .select(
            "field_name",
            next_expected.alias("gap_start"),
            (serial_id - 1).alias("gap_end"),
            F.col("previous.last_seen").alias("seen_before"),
            F.col("first_seen").alias("seen_after"),
        )
    )


def volume_anomalies(
    staged: DataFrame, brands: Sequence[str] = BRANDS, weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Compare each brand's daily quote count with the same-weekday median of the previous
    ``weeks``: 'high' above ``median * factor``, 'low' below ``median / factor``.
    """
    volumes_df = count_daily_quotes(staged, brands)
    days = explode_date_range(F.min("event_day"), F.max("event_day"))
    calendar_df = volumes_df.groupBy("brand").agg(days.alias("event_day"))
    weekday_window = Window.partitionBy("brand", F.weekday("event_day")).orderBy(
        "event_day"
    )
    history = F.col("history")
    quotes = F.col("quotes")
    baseline = F.col("usual_quotes")
    median = (history[(weeks - 1) // 2] + history[weeks // 2]) / 2
    finding = (
        F.when(quotes > factor * baseline, "high")
        .when(factor * quotes < baseline, "low")
        .when(baseline.isNotNull(), "normal")
    )
    previous_counts = F.collect_list(quotes).over(
        weekday_window.rowsBetween(-weeks, -1)
    )
    return (
        calendar_df.join(volumes_df, ["brand", "event_day"], "left")
        .fillna({"quotes": 0})
        .withColumn("history", F.sort_array(previous_counts))
        .withColumn("usual_quotes", F.when(F.size(history) == weeks, median))
        .select("brand", "event_day", quotes, baseline, finding.alias("finding"))
    )
