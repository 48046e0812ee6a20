"""Outlier scoring to rank applications for manual review.

Each application has signals derived from its amounts, changed details and timing. A signal's
surprisal is -ln of the fraction of applications with a value at least as extreme, and the score is
the sum of the surprisals (as in Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical
Cumulative Distribution Functions", 2022). The method needs no labels or tuning, and reports the
top contributing signals.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feed import DISBURSED
from quotemill.functions.conditions import filled, has_status
from quotemill.functions.text import normal_code, phone_digits
from quotemill.functions.times import MINUTE, elapsed
from quotemill.operators.ordered import (
    range_partition_and_sort,
    sum_preceding,
    with_previous,
)
from quotemill.storage.scratch import materialize

_OUTPUT_COLUMNS = (
    "application_ref",
    "customer_ref",
    "opened_at",
    "loan_value",
    "income",
)
_CONTACT_COLUMNS = ("postcode", "phone")


class _Signal(NamedTuple):
    """An application feature, and whether its 'high', 'low' or 'rare' levels are anomalous."""

    name: str
    level: Column
    suspect: str = "high"


def rank_for_review(staged: DataFrame, reasons: int = 3) -> DataFrame:
    """Return every application with its 1-based ``review_rank``, ``score`` and top ``reasons``."""
    signals = _build_signals()
    levels = F.array(*(signal.level.cast("int") for signal in signals))
    features = materialize(
        _build_application_profiles(staged).select(
            *_OUTPUT_COLUMNS, levels.alias("levels")
        )
    )
    signal_levels = features.select(
        *_OUTPUT_COLUMNS, F.posexplode("levels").alias("signal_no", "level")
    )

    surprisal = F.col("surprise")
    signal_names = F.lit([signal.name for signal in signals])
    contributions = F.collect_list(
        F.when(surprisal > 0, F.struct(surprisal, "signal_no"))
    )
    top_contributions = F.slice(F.sort_array(contributions, asc=False), 1, reasons)
    reason_names = F.transform(
        top_contributions, lambda x: F.get(signal_names, x["signal_no"])
    )
    scored = (
        signal_levels.join(
            F.broadcast(_compute_surprisal(signal_levels, signals)),
            ["signal_no", "level"],
            "left",
        )
        .groupBy(*_OUTPUT_COLUMNS)
        .agg(
            F.round(F.zeroifnull(F.sum(surprisal)), 6).alias("score"),
            F.array_join(reason_names, ",").alias("reasons"),
        )
    )
    return (
        range_partition_and_sort(scored, [], [F.desc("score"), "application_ref"])
        .scan(ahead=sum_preceding(F.lit(1)))
        .rows()
        .select(
            (F.col("ahead") + 1).alias("review_rank"),
            *_OUTPUT_COLUMNS,
            "score",
            "reasons",
        )
    )


def _build_signals() -> list[_Signal]:
    def bucket_ratio(numerator: Column | str, denominator: str) -> Column:
        return _log_bucket(F.try_divide(numerator, denominator))

    def bucket_duration(start_col: str, end_col: str) -> Column:
        return _log_bucket(1 + elapsed(start_col, end_col, MINUTE))

    num_changed_contacts = _count_true(
        *(F.col(name) != F.col(f"previous.{name}") for name in _CONTACT_COLUMNS)
    )
    return [
        _Signal("large_loan", _log_bucket("loan_value")),
        _Signal("high_income", _log_bucket("income")),
        _Signal("loan_large_for_income", bucket_ratio("loan_value", "income")),
        _Signal(
            "bills_low_for_income", bucket_ratio(F.col("bills") + 1.0, "income"), "low"
        ),
        _Signal("impossible_amount", F.col("impossible_amount")),
        _Signal("income_raised_while_applying", bucket_ratio("income", "least_income")),
        _Signal("income_up_since_last_time", bucket_ratio("income", "previous.income")),
        _Signal("contact_changed_while_applying", F.col("contact_changes")),
        _Signal("contact_changed_since_last_time", num_changed_contacts),
        _Signal(
            "soon_after_last_time",
            bucket_duration("previous.opened_at", "opened_at"),
            "low",
        ),
        _Signal("paid_out_fast", bucket_duration("opened_at", "paid_at"), "low"),
        _Signal("opened_at_quiet_hour", F.hour("opened_at"), "rare"),
    ]


def _log_bucket(value: Column | str) -> Column:
    """Bucket a positive value in ~5% steps. Integer ratios and durations need under 1,000 buckets."""
    return F.floor(20 * F.ln(value))


def _count_true(*conditions: Column) -> Column:
    return sum(F.when(condition, 1).otherwise(0) for condition in conditions)


def _build_application_profiles(staged: DataFrame) -> DataFrame:
    """Aggregate to one row per application, with the same customer's ``previous`` application."""
    applications = (
        staged.where(filled("application_ref"))
        .withColumns(
            {"postcode": normal_code("postcode"), "phone": phone_digits("phone_number")}
        )
        .groupBy("application_ref")
        .agg(
            F.min("customer_ref").alias("customer_ref"),
            F.min("event_timestamp").alias("opened_at"),
            F.min(F.when(has_status(DISBURSED), F.col("event_timestamp"))).alias(
                "paid_at"
            ),
            *(
                F.max(name).alias(name)
                for name in ("loan_value", "income", "bills", *_CONTACT_COLUMNS)
            ),
            F.min("income").alias("least_income"),
            _count_true(
                *(F.min(name) < F.max(name) for name in _CONTACT_COLUMNS)
            ).alias("contact_changes"),
            F.bool_or(F.least("income", "loan_value", "loan_term") <= 0).alias(
                "impossible_amount"
            ),
        )
    )
    # Give each application with a null customer its own key so they are not grouped together.
    fallback_key = F.when(F.isnull("customer_ref"), F.col("application_ref"))
    return with_previous(
        applications.withColumn("alone", fallback_key),
        keys=["customer_ref", "alone"],
        order=["opened_at", "application_ref"],
        columns=["opened_at", "income", *_CONTACT_COLUMNS],
    )


def _compute_surprisal(signal_levels: DataFrame, signals: list[_Signal]) -> DataFrame:
    """Compute the surprisal of each signal level, returning fewer than 1,000 rows per signal."""
    level, count = F.col("level"), F.col("count")
    direction = F.get(F.lit([signal.suspect for signal in signals]), "signal_no")
    sort_key = (
        F.when(direction == "high", -level)
        .when(direction == "low", level)
        .otherwise(count)
    )
    window = Window.partitionBy("signal_no")
    tail_probability = F.sum(count).over(window.orderBy(sort_key)) / F.sum(count).over(
        window
    )
    return (
        signal_levels.where(filled("level"))
        .groupBy("signal_no", level)
        .count()
        .select("signal_no", level, F.ln(1 / tail_probability).alias("surprise"))
    )
