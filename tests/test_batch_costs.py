"""Test that batch cost depends on batch size, not on the length of the synthetic history."""

import uuid

import pytest
from pyspark.sql import functions as F

from quotemill.feed import RAW_SCHEMA
from quotemill.functions.times import utc_now
from quotemill.models.catalog import STAGING
from quotemill.models.staging import stage
from quotemill.models.structured import rivals_of
from quotemill.operators.incremental import IncrementalSource
from quotemill.operators.reshape import create_local_dataframe
from quotemill.plans.build import ModelRunner
from quotemill.plans.daily import DailyJob
from quotemill.quality.checks import standard_rules
from quotemill.sources import landing
from quotemill.sources.loader import RAW_TABLE, Loader
from quotemill.storage.files import input_file_table, input_files
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import ingest, sessions
from quotemill.streaming.runner import Streams, await_all, stream_table
from tests.made_up import SCENARIO_RECORDS, format_csv
from tests.support import assert_same_rows, count_input_rows

QUOTES_PER_DAY = 100


def create_daily_raw_df(spark, days: range):
    """Create raw rows with increasing refs for 50 customers, loaded the morning after each day."""
    day_expr = f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id DIV {QUOTES_PER_DAY})"
    df = spark.range(
        days.start * QUOTES_PER_DAY, days.stop * QUOTES_PER_DAY, 1, 1
    ).selectExpr(
        "format_string('Q%08d', id) AS quote_ref",
        "concat('C', id % 50) AS customer_ref",
        "concat('A', id) AS application_ref",
        f"date_format({day_expr}, 'dd/MM/yyyy 12:00') AS event_time",
        f"{day_expr} + INTERVAL 30 HOURS AS load_timestamp",
    )
    return create_local_dataframe(spark, [], RAW_SCHEMA).unionByName(
        df, allowMissingColumns=True
    )


def rows_read_by_a_daily_increment(spark, history_days: int) -> int:
    warehouse = Warehouse.scratch(spark)
    job_group = uuid.uuid4().hex
    for days in (range(history_days), range(400, 401), range(401, 402)):
        warehouse.table(RAW_TABLE).append(create_daily_raw_df(spark, days))
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"{job_group} {days.start}"
        )
        ModelRunner(warehouse).run_layers(["staging", "structured"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert warehouse.read(STAGING).count() == (history_days + 2) * QUOTES_PER_DAY
    return count_input_rows(spark, f"{job_group} 401")


def rows_read_by_a_batch_of_sessions(spark, history_days: int) -> int:
    runner = Streams(Warehouse.scratch(spark))
    input_path = f"{runner.warehouse.root}-arrivals"
    for days in (range(history_days), range(400, 401)):
        df = stage(create_daily_raw_df(spark, days))
        df.write.mode("append").parquet(input_path)
        [stream] = sessions.track_sessions(
            runner, stream_table(spark, input_path, df.schema)
        )
        await_all([stream])
    assert (
        runner.warehouse.read(sessions.SESSIONS_TABLE).count()
        == (history_days + 1) * 50
    )
    return count_input_rows(spark, stream.runId)


@pytest.mark.parametrize(
    "rows_read", [rows_read_by_a_daily_increment, rows_read_by_a_batch_of_sessions]
)
def test_input_row_count_is_independent_of_history_size(spark, rows_read):
    assert QUOTES_PER_DAY <= rows_read(spark, 30) == rows_read(spark, 300)


def test_null_event_timestamp_selects_history_for_that_customer_only(spark):
    history_df = stage(create_daily_raw_df(spark, range(30)))
    null_ts_df = history_df.limit(1).withColumn(
        "event_timestamp", F.lit(None).cast("timestamp_ntz")
    )
    new_df = stage(create_daily_raw_df(spark, range(30, 31))).union(null_ts_df)
    assert (
        rivals_of(IncrementalSource(history_df.union(new_df)), new_df).count()
        == new_df.count() + 2 * 30
    )


@pytest.mark.parametrize("job", ["daily", "watch"])
def test_loaded_folder_with_success_marker_is_not_relisted(
    warehouse, inbound, monkeypatch, job
):
    listed_files = []

    def spy_input_file_table(scan_df):
        listed_files[:] = [uri.rpartition("/")[2] for uri in input_files(scan_df)]
        return input_file_table(scan_df)

    monkeypatch.setattr(landing, "input_file_table", spy_input_file_table)
    for day, text in enumerate(
        [format_csv(SCENARIO_RECORDS[:1]), format_csv(SCENARIO_RECORDS[:2]), ""]
    ):
        folder = inbound / f"day {day}+"
        folder.mkdir()
        (folder / f"{day}.csv").write_text(text)
        (folder / landing.SUCCESS_MARKER).touch()
        if job == "daily":
            DailyJob(warehouse, str(inbound), standard_rules(warehouse.spark)).run(
                utc_now()
            )
        else:
            await_all(ingest.load_files(Streams(warehouse), str(inbound)))

    assert sorted(listed_files) == ["1.csv", "2.csv"]
    load_log_df = Loader(warehouse).log.read().select("accepted", "rows_loaded")
    assert_same_rows(load_log_df, [(True, 1), (True, 2), (False, 0)])
