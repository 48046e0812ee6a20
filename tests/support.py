"""Shared test helpers."""

import io
import math
import os
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.dataset import SCHEMAS

DATASETS = ("sample", "awkward", "empty")


def get_sample_dataset_path(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(dataset: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(dataset, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*' if path.is_dir() else path}'"
        )
    return connection


def get_query_plan(table: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        table.explain("formatted")
    return output.getvalue()


def get_stage_metrics(spark: SparkSession, job_group: str) -> list:
    """Return the metrics for the stages run by a job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = []
    for stage_id in {stage for job in jobs for stage in job.stageIds}:
        try:
            stages.append(store.lastStageAttempt(stage_id))
        except Py4JJavaError:
            # Spark can evict a skipped stage at any time, so checking first would be racy.
            if tracker.getStageInfo(stage_id):
                raise
    return stages


def count_input_rows(spark: SparkSession, job_group: str) -> int:
    """Return the number of rows a job group read from files."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, job_group))


def arrow_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates.

    Also compare column names and types if ``expected`` is an Arrow table.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types, (
            actual.schema,
            expected.schema,
        )
        expected = arrow_to_rows(expected)
    actual_rows = Counter(arrow_to_rows(actual))
    expected_rows = Counter(expected)
    extra, missing = (
        sorted(c.elements(), key=_make_sort_key)
        for c in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def _make_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
