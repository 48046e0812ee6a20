"""Entry points that run each data quality check or audit on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models.preview import next_run
from quotemill.quality import checks, increments, integrity, raw_audit
from quotemill.sources.dataset import raw_quotes, read_table, stored_quotes
from quotemill.storage.warehouse import Warehouse


def run_checks(spark: SparkSession, dataset: str) -> checks.CheckReport:
    """Build the six models from stored_quotes, evaluate check_rules and store the report."""
    tables = checks.build_initial_models(stored_quotes(spark, dataset))
    outcomes = checks.evaluate(read_table(spark, dataset, "check_rules"), tables)
    return checks.store_report(Warehouse.scratch(spark), outcomes)


def check_suite(spark: SparkSession, dataset: str) -> DataFrame:
    """Return PASS, FAIL or ERROR per declared check. See ``run_checks`` for the overall result."""
    return run_checks(spark, dataset).rows


def check_unique_failures(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the values that fail uniqueness checks on staging, and whether their rows differ."""
    rules_df = read_table(spark, dataset, "check_rules")
    return checks.repeated_values(rules_df, stored_quotes(spark, dataset))


def check_not_null_failures(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the rows that fail not-null checks on staging."""
    rules_df = read_table(spark, dataset, "check_rules")
    return checks.rows_with_nulls(rules_df, stored_quotes(spark, dataset))


def load_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Count empty rows, null-key rows, and new, resent and changed quotes per raw load."""
    return raw_audit.audit_loads(raw_quotes(spark, dataset))


def load_freshness(spark: SparkSession, dataset: str) -> DataFrame:
    """Report for each day whether a load arrived and whether it advanced the latest event time."""
    return raw_audit.daily_freshness(raw_quotes(spark, dataset))


def column_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile each field of the raw feed."""
    return raw_audit.profile_fields(raw_quotes(spark, dataset))


def watermark_losses(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the late rows and corrections that the next staging run will silently drop."""
    return increments.rows_behind_mark(
        stored_quotes(spark, dataset), raw_quotes(spark, dataset)
    )


def increment_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Find where the structured tables will differ from a full rebuild after the raw loads."""
    return increments.drift(*_preview_incremental_tables(spark, dataset))


def check_relationships(spark: SparkSession, dataset: str) -> DataFrame:
    """Check whether the structured tables will keep referential integrity after the raw loads."""
    structured_tables, _ = _preview_incremental_tables(spark, dataset)
    return increments.relationships(structured_tables)


def unexpected_values(spark: SparkSession, dataset: str) -> DataFrame:
    """Find brands, loan types and statuses outside the accepted lists, which the reports ignore."""
    return integrity.unaccepted_values(stored_quotes(spark, dataset))


def previous_loan_integrity(spark: SparkSession, dataset: str) -> DataFrame:
    """Find top-ups that do not reference an earlier disbursed loan of the same customer."""
    return integrity.broken_top_ups(stored_quotes(spark, dataset))


def shared_reference_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find applications, loans and check ids that belong to more than one owner."""
    return integrity.shared_references(stored_quotes(spark, dataset))


def loan_type_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Find loans whose stated type contradicts the customer's borrowing history."""
    return integrity.contradictory_loan_types(stored_quotes(spark, dataset))


def check_id_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Find gaps in the three check id sequences, a sign of rows that never reached staging."""
    return integrity.serial_gaps(stored_quotes(spark, dataset))


def daily_volume_anomalies(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each brand's daily quote volume, flagging outliers against the weekday median."""
    return integrity.volume_anomalies(stored_quotes(spark, dataset))


def _preview_incremental_tables(
    spark: SparkSession, dataset: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Preview the structured tables (by name) and staging after the next incremental run."""
    changes = next_run(stored_quotes(spark, dataset), raw_quotes(spark, dataset))
    staging_change = changes.pop("stg_loans")
    return {
        name: change.after for name, change in changes.items()
    }, staging_change.after
