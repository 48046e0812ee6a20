"""Registry of reports, audits and ML models that can be run by name against a warehouse."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.analytics import (
    applications,
    customers,
    identity,
    loan_book,
    series,
    volumes,
)
from quotemill.estimates import known_quotes, sketches
from quotemill.learning import forecast, outliers, propensity, regression, segments
from quotemill.models.catalog import STAGING, get_layer_models
from quotemill.quality import checks, increments, integrity, raw_audit
from quotemill.sources.loader import RAW_TABLE
from quotemill.storage.warehouse import Warehouse


class Report(NamedTuple):
    """A report's build function and the names of the inputs that ``run_report`` passes to it."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ("staging",)


REPORTS = {
    "quote_funnel": Report(applications.monthly_funnel),
    "application_outcomes": Report(applications.outcomes),
    "status_transitions": Report(applications.transitions),
    "time_to_disbursal": Report(applications.payout_waits),
    "decisions_by_check_result": Report(applications.decisions_by_checks),
    "affordability_bands": Report(applications.pass_rates_by_affordability),
    "income_restatements": Report(applications.raised_incomes),
    "application_source_quote": Report(applications.source_quotes),
    "customer_brand_summary": Report(customers.brand_summary),
    "customer_history": Report(customers.detail_versions),
    "customers_as_of": Report(customers.known_at, ("staging", "day")),
    "quote_velocity": Report(volumes.recent_quotes),
    "lending_rollup": Report(loan_book.lending_totals),
    "running_loans_by_month": Report(loan_book.monthly_book),
    "concurrent_loans": Report(loan_book.loans_open_at_payout),
    "brand_switching": Report(loan_book.brand_moves),
    "repeat_borrowing_cohorts": Report(loan_book.return_cohorts),
    "top_borrowers_by_area": Report(loan_book.largest_borrowers),
    "duplicate_customer_pairs": Report(identity.likely_duplicates),
    "linked_customer_groups": Report(identity.phone_groups),
    "loan_series_roots": Report(series.first_loans),
    "application_agg_true_series": Report(series.true_series_report),
    "loan_series_summary": Report(series.series_totals),
    "approx_distinct_counts": Report(sketches.distinct_counts),
    "approx_rolling_customers": Report(
        sketches.active_customers, ("warehouse", "staging")
    ),
    "approx_value_quantiles": Report(sketches.value_quantiles),
    "approx_frequent_keys": Report(sketches.frequent_values),
    "approx_known_quotes": Report(
        known_quotes.screen_raw, ("warehouse", "staging", "raw")
    ),
    "disbursal_propensity": Report(
        propensity.learn_and_score, ("warehouse", "staging", "day")
    ),
    "loan_value_regression": Report(regression.loan_value_fits),
    "customer_segments": Report(segments.segment_customers, ("warehouse", "staging")),
    "quote_volume_forecast": Report(forecast.forecast_volumes, ("staging", "day")),
    "unusual_applications": Report(outliers.rank_for_review),
    "check_unique_failures": Report(checks.repeated_values, ("rules", "staging")),
    "check_not_null_failures": Report(checks.rows_with_nulls, ("rules", "staging")),
    "unexpected_values": Report(integrity.unaccepted_values),
    "previous_loan_integrity": Report(integrity.broken_top_ups),
    "shared_reference_conflicts": Report(integrity.shared_references),
    "loan_type_audit": Report(integrity.contradictory_loan_types),
    "check_id_gaps": Report(integrity.serial_gaps),
    "daily_volume_anomalies": Report(integrity.volume_anomalies),
    "load_audit": Report(raw_audit.audit_loads, ("raw",)),
    "load_freshness": Report(raw_audit.daily_freshness, ("raw",)),
    "column_profile": Report(raw_audit.profile_fields, ("raw",)),
    "watermark_losses": Report(increments.rows_behind_mark, ("staging", "raw")),
    "increment_drift": Report(increments.drift, ("structured", "staging")),
    "check_relationships": Report(increments.relationships, ("structured",)),
}


def run_report(
    warehouse: Warehouse,
    report_name: str,
    as_of_date: date | None = None,
    rules: DataFrame | None = None,
    raw_table: str = RAW_TABLE,
) -> DataFrame:
    """Run a report against the current warehouse state and overwrite ``reports.<report_name>``.

    Reports that need a reference date use ``as_of_date``, which defaults to today.
    """
    input_providers = {
        "warehouse": lambda: warehouse,
        "raw": lambda: warehouse.read(raw_table),
        "staging": lambda: warehouse.read(STAGING),
        "structured": lambda: {
            m.name: warehouse.read(m.table) for m in get_layer_models("structured")
        },
        "rules": lambda: (
            checks.standard_rules(warehouse.spark) if rules is None else rules
        ),
        "day": lambda: as_of_date or date.today(),
    }
    report = REPORTS[report_name]
    return warehouse.store(
        f"reports.{report_name}",
        report.build(*(input_providers[key]() for key in report.inputs)),
    )
