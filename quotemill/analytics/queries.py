"""Report entry points, each run against a dataset's stored quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    applications,
    customers,
    identity,
    loan_book,
    series,
    volumes,
)
from quotemill.sources.dataset import stored_quotes
from quotemill.storage.warehouse import Warehouse

CUSTOMER_HISTORY = "structured.customer_history"
TRUE_SERIES_REPORT = "presentation.application_agg_true_series"
REPORT_DATES = (date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1))


def quote_funnel(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the monthly funnel (quote, application, pass, disbursal) by brand and loan type."""
    return applications.monthly_funnel(stored_quotes(spark, dataset))


def application_outcomes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each application's milestones and latest status."""
    return applications.outcomes(stored_quotes(spark, dataset))


def status_transitions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the frequency and mean duration of each application status transition."""
    return applications.transitions(stored_quotes(spark, dataset))


def time_to_disbursal(spark: SparkSession, dataset: str) -> DataFrame:
    """Return exact percentiles of the time from opening an application to its first disbursal."""
    return applications.payout_waits(stored_quotes(spark, dataset))


def decisions_by_check_result(spark: SparkSession, dataset: str) -> DataFrame:
    """Count pass, refer and fail decisions by the results of the three checks."""
    return applications.decisions_by_checks(stored_quotes(spark, dataset))


def affordability_bands(spark: SparkSession, dataset: str) -> DataFrame:
    """Return pass rates by exact decile of the loan-to-income ratio."""
    return applications.pass_rates_by_affordability(stored_quotes(spark, dataset))


def income_restatements(spark: SparkSession, dataset: str) -> DataFrame:
    """Find applicants who stated a higher income immediately after a fail or referral."""
    return applications.raised_incomes(stored_quotes(spark, dataset))


def application_source_quote(spark: SparkSession, dataset: str) -> DataFrame:
    """Attribute each application to the latest standalone quote that preceded it."""
    return applications.source_quotes(stored_quotes(spark, dataset))


def customer_brand_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return counts and first references per customer and brand, for any number of brands."""
    return customers.brand_summary(stored_quotes(spark, dataset))


def customer_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Write and return the SCD Type 2 history of customer details."""
    versions = customers.detail_versions(stored_quotes(spark, dataset))
    return Warehouse.scratch(spark).store(CUSTOMER_HISTORY, versions)


def customers_as_of(
    spark: SparkSession, dataset: str, report_dates=REPORT_DATES
) -> DataFrame:
    """Return point-in-time customer snapshots for the given report dates."""
    return customers.known_at(stored_quotes(spark, dataset), *report_dates)


def quote_velocity(spark: SparkSession, dataset: str) -> DataFrame:
    """For each quote, count the customer's quotes over trailing 1-day and 30-day windows."""
    return volumes.recent_quotes(stored_quotes(spark, dataset))


def lending_rollup(spark: SparkSession, dataset: str) -> DataFrame:
    """Roll up disbursed loans by brand, loan type and month, with subtotals and a grand total."""
    return loan_book.lending_totals(stored_quotes(spark, dataset))


def running_loans_by_month(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the monthly loan book with counts of active, starting and ending loans."""
    return loan_book.monthly_book(stored_quotes(spark, dataset))


def concurrent_loans(spark: SparkSession, dataset: str) -> DataFrame:
    """For each loan, summarize the customer's other loans still in term at its disbursal."""
    return loan_book.loans_open_at_payout(stored_quotes(spark, dataset))


def brand_switching(spark: SparkSession, dataset: str) -> DataFrame:
    """Return brand retention and switching rates between borrowers' consecutive loans."""
    return loan_book.brand_moves(stored_quotes(spark, dataset))


def repeat_borrowing_cohorts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count repeat borrowers by first-loan cohort month and time to second loan."""
    return loan_book.return_cohorts(stored_quotes(spark, dataset))


def top_borrowers_by_area(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten borrowers by amount borrowed in each postcode area."""
    return loan_book.largest_borrowers(stored_quotes(spark, dataset))


def duplicate_customer_pairs(spark: SparkSession, dataset: str) -> DataFrame:
    """Find customer pairs with the same postcode and phones differing by at most one digit."""
    return identity.likely_duplicates(stored_quotes(spark, dataset))


def linked_customer_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Find connected components of customer references linked by shared phone numbers."""
    return identity.phone_groups(stored_quotes(spark, dataset))


def loan_series_roots(spark: SparkSession, dataset: str) -> DataFrame:
    """Resolve each loan to its root loan by traversing top-up links."""
    return series.first_loans(stored_quotes(spark, dataset))


def application_agg_true_series(spark: SparkSession, dataset: str) -> DataFrame:
    """Write and return the application report with the root loan of each series."""
    report = series.true_series_report(stored_quotes(spark, dataset))
    return Warehouse.scratch(spark).store(TRUE_SERIES_REPORT, report)


def loan_series_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the size, depth, duration and disbursed value of each loan top-up series."""
    return series.series_totals(stored_quotes(spark, dataset))
