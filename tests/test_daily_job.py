"""Test the daily job from input files to validated reports against hand-calculated results."""

from datetime import date, datetime

import pytest

from quotemill.models.catalog import (
    APPLICATION_REPORT,
    CUSTOMER_REPORT,
    CUSTOMERS,
    QUOTES,
    STAGING,
)
from quotemill.plans import drills
from quotemill.plans.daily import RUN_FILES_TABLE, DailyJob
from quotemill.quality.checks import CHECK_REPORTS_TABLE, standard_rules
from quotemill.sources.configured import Source
from quotemill.sources.loader import RAW_TABLE, Loader
from tests.made_up import SCENARIO_RECORDS, format_csv
from tests.support import assert_same_rows

DAY_ONE = SCENARIO_RECORDS[:6]
DAY_TWO = SCENARIO_RECORDS[6:]

CUSTOMER_ROWS = [
    ("C1", 31000, 0, 400, "ZZ1 1ZZ", "07700900001")
    + (1, 1, None, "A1", "L1")
    + (None, None, 1, "A3", "L3")
    + (2, 2),
    ("C2", 30000, 0, 400, "ZZ1 1ZZ", "07700900001") + (None,) * 12,
]
APPLICATION_COLUMNS = (
    "quote_ref",
    "status",
    "previous_loan_ref",
    "first_loan_ref_in_series",
)
APPLICATION_ROWS = [
    ("Q03", "Pass", None, None),
    ("Q04", "Disbursed", None, None),
    ("Q06", "Disbursed", "L1", "L1"),
    ("Q07", "Fail", "L2", "L1"),
    ("Q08", "Cancelled", None, None),
    ("Q09", "Disbursed", None, None),
]


@pytest.fixture
def job(spark, warehouse, inbound):
    return DailyJob(warehouse, str(inbound), standard_rules(spark))


def assert_scenario_results(warehouse) -> None:
    assert_same_rows(warehouse.read(CUSTOMER_REPORT), CUSTOMER_ROWS)
    applications_df = warehouse.read(APPLICATION_REPORT).select(*APPLICATION_COLUMNS)
    assert_same_rows(applications_df, APPLICATION_ROWS)


def test_reloads_overwritten_extract_and_skips_unchanged_extract(
    warehouse, inbound, job
):
    (inbound / "extract.csv").write_text(format_csv(DAY_ONE))
    assert job.run(datetime(2025, 1, 2)).passed()
    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS))
    job.run(datetime(2025, 1, 3))
    report = job.run(datetime(2025, 1, 4))

    assert report.passed() and report.rows.count() == 18
    assert warehouse.read(RAW_TABLE).count() == len(DAY_ONE) + len(SCENARIO_RECORDS)
    assert_scenario_results(warehouse)


def test_run_interrupted_at_each_step_matches_uninterrupted_run(
    spark, warehouse, inbound, job
):
    (inbound / "2025-01-02T05-00-00_1.csv").write_text(format_csv(DAY_ONE))
    (inbound / "2025-01-03T05-00-00_1.csv").write_text(
        format_csv(DAY_TWO) + "\r\ncut,short"
    )
    job.catch_up(before=date(2025, 1, 3))
    loader = Loader(warehouse)

    def interrupt_at(table: str, phase: str) -> None:
        assert drills.run_with_interruption(
            warehouse, str(inbound), standard_rules(spark), table, phase
        )

    interrupt_at(RUN_FILES_TABLE, "published")
    interrupt_at(loader.log.name, "written")
    interrupt_at(STAGING, "published")
    interrupt_at(QUOTES, "written")
    assert warehouse.read(QUOTES).count() == 5
    assert warehouse.table(CUSTOMER_REPORT).version().number == 1
    interrupt_at(CHECK_REPORTS_TABLE, "written")

    assert job.resume().passed()
    assert job.resume() is None
    assert_scenario_results(warehouse)
    assert loader.raw.read().count() == len(SCENARIO_RECORDS)
    assert_same_rows(loader.quarantine.read().select("line"), [("cut,short",)])
    for table in (
        RAW_TABLE,
        loader.log.name,
        STAGING,
        QUOTES,
        CUSTOMERS,
        CHECK_REPORTS_TABLE,
    ):
        assert warehouse.table(table).version().number == 2


def test_failed_checks_are_stored_without_rollback(warehouse, inbound, job):
    (inbound / "extract.csv").write_text(
        format_csv([*SCENARIO_RECORDS, SCENARIO_RECORDS[0]])
    )
    report = job.run(datetime(2025, 1, 2))
    expected = [("stg_loans", "unique", 1), ("fact_quote", "unique", 1)]
    assert not report.passed()
    assert_same_rows(
        report.problems().select("model_name", "check_kind", "failures"), expected
    )
    assert_scenario_results(warehouse)


def test_run_interrupted_between_sources_resumes_without_duplicates(
    spark, warehouse, inbound
):
    for name, text in zip(
        "abcd", [format_csv(DAY_ONE), format_csv(DAY_TWO), "Branch\n1", "ERROR"]
    ):
        (inbound / name).mkdir()
        (inbound / name / "2025-01-02T05-00-00_1.csv").write_text(text)
    sources = [
        Source("first", f"{inbound}/a", "raw", "quotes_daily"),
        Source("second", f"{inbound}/b", "raw", "quotes_daily"),
    ]
    drills.stop_after_one_source(
        warehouse, sources, standard_rules(spark), date(2025, 1, 2)
    )
    assert warehouse.read(RAW_TABLE).count() == len(DAY_ONE)
    assert not warehouse.table(STAGING).exists()

    sources += [
        Source("branches", f"{inbound}/c", "raw", "branches", "any_csv"),
        Source("broken", f"{inbound}/d", "raw", "broken"),
    ]
    assert (
        DailyJob(warehouse, sources, standard_rules(spark))
        .run(datetime(2025, 1, 3))
        .passed()
    )
    assert warehouse.read(RAW_TABLE).count() == len(SCENARIO_RECORDS)
    assert_scenario_results(warehouse)
    assert_same_rows(warehouse.read("raw.branches").select("branch"), [(1,)])
    assert_same_rows(
        warehouse.read("quarantine.raw.broken").select("line"), [("ERROR",)]
    )
    assert not warehouse.table("raw.broken").exists()
