"""Test that streaming tables reach the same final state despite out-of-order data and crashes."""

import os
import shutil
import time
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.sources.dataset import SCHEMAS, stored_quotes, table_path
from quotemill.sources.loader import Loader
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import activity, ingest, sessions, sql
from quotemill.streaming.runner import Streams, await_all, stream_table
from tests.made_up import SCENARIO_RECORDS, format_csv
from tests.support import assert_same_rows, connect_duckdb

NUM_BATCHES = 3


def create_crashing_streams(warehouse: Warehouse, table: str, phase: str) -> Streams:
    def inject_failure(event) -> None:
        if (event.table, event.phase) == (table, phase):
            raise RuntimeError("crash made up for the test")

    return Streams(Warehouse(warehouse.spark, warehouse.root, inject_failure))


def backdate(path: Path, days: int) -> None:
    mtime = time.time() - timedelta(days).total_seconds()
    os.utime(path, (mtime, mtime))


class OutOfOrderRun(NamedTuple):
    """Run a streaming job on shuffled batches, each in a file a month older than the previous one.

    Failures are injected after the second write and during the third.
    """

    job: object
    source: str
    table: str

    def __call__(self, spark, dataset):
        warehouse = Warehouse.scratch(spark)
        job = self.job
        if job is ingest.track_customers:
            job = partial(job, stored=stored_quotes(spark, dataset))
        input_dir = Path(warehouse.root.removeprefix("file:") + "-arrivals")
        input_dir.mkdir(parents=True)
        source_table = pq.read_table(table_path(dataset, self.source))
        indices = Random(1).sample(range(len(source_table)), len(source_table))
        stream_df = stream_table(spark, str(input_dir), SCHEMAS[self.source])

        def write_batch(batch_id: int) -> None:
            pq.write_table(
                source_table.take(indices[batch_id::NUM_BATCHES]),
                input_dir / f"{batch_id}.parquet",
            )
            backdate(input_dir / f"{batch_id}.parquet", 30 * batch_id)

        write_batch(0)
        await_all(job(Streams(warehouse), stream_df))
        for batch_id, phase in ((1, "published"), (2, "written")):
            write_batch(batch_id)
            with pytest.raises(StreamingQueryException, match="crash made up"):
                await_all(
                    job(
                        create_crashing_streams(warehouse, self.table, phase), stream_df
                    )
                )
        await_all(job(Streams(warehouse), stream_df))
        return warehouse.read(self.table)


STREAMING_CASES = [
    (
        ingest.stage_distinct,
        "raw_quotes",
        ingest.DISTINCT_QUOTES_TABLE,
        sql.STREAM_STAGE_QUOTES,
    ),
    (
        ingest.track_customers,
        "raw_quotes",
        ingest.LIVE_CUSTOMERS_TABLE,
        sql.STREAM_DIM_CUSTOMER,
    ),
    (
        ingest.watch_repeats,
        "raw_quotes",
        ingest.DUPLICATE_QUOTES_TABLE,
        sql.STREAM_UNIQUE_CHECK,
    ),
    (
        activity.count_hourly,
        "stored_quotes",
        activity.HOURLY_VOLUMES_TABLE,
        sql.STREAM_HOURLY_VOLUMES,
    ),
    (
        activity.match_payouts,
        "stored_quotes",
        activity.PASS_PAYOUTS_TABLE,
        sql.STREAM_PASS_TO_DISBURSAL,
    ),
    (
        activity.list_stalled,
        "stored_quotes",
        activity.STALLED_APPLICATIONS_TABLE,
        sql.STREAM_STALLED_APPLICATIONS,
    ),
    (
        sessions.track_sessions,
        "stored_quotes",
        sessions.SESSIONS_TABLE,
        sql.STREAM_QUOTE_SESSIONS,
    ),
]


@pytest.mark.parametrize("dataset", ["awkward"])
@pytest.mark.parametrize(
    "query, stated",
    [
        pytest.param(OutOfOrderRun(*run_args), expected_sql, id=run_args[-1])
        for *run_args, expected_sql in STREAMING_CASES
    ],
)
def test_matches_batch_sql_despite_out_of_order_data_and_crashes(
    result_of, datasets, query, stated, dataset
):
    expected = connect_duckdb(datasets[dataset]).sql(stated).to_arrow_table()
    assert_same_rows(result_of(query, dataset).select(expected.schema.names), expected)


def test_loads_each_file_exactly_once_after_crash(warehouse, inbound):
    loader = Loader(warehouse)
    csv_text = format_csv(SCENARIO_RECORDS)
    load = partial(
        ingest.load_files, inbound=str(inbound), largest_whole=len(csv_text.encode())
    )
    (inbound / "small.csv").write_text(csv_text)
    (inbound / "large.csv").write_text(format_csv(SCENARIO_RECORDS * 2))
    with pytest.raises(StreamingQueryException, match="crash made up"):
        await_all(load(create_crashing_streams(warehouse, loader.log.name, "written")))
    await_all(load(Streams(warehouse)))
    (inbound / "empty.csv").touch()
    await_all(load(Streams(warehouse)))

    expected = [
        (True, len(SCENARIO_RECORDS)),
        (True, 2 * len(SCENARIO_RECORDS)),
        (False, 0),
    ]
    assert_same_rows(loader.log.read().select("accepted", "rows_loaded"), expected)
    assert loader.raw.read().count() == 3 * len(SCENARIO_RECORDS)


def test_loads_backdated_and_overwritten_files_exactly_once(warehouse, inbound):
    def run_ingestion() -> None:
        await_all(ingest.load_files(Streams(warehouse), str(inbound)))

    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS[:1]))
    run_ingestion()
    (inbound / "backlog.csv").write_text(format_csv(SCENARIO_RECORDS[:2]))
    backdate(inbound / "backlog.csv", 30)
    run_ingestion()
    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS[:3]))
    run_ingestion()
    run_ingestion()
    assert_same_rows(
        Loader(warehouse).log.read().select("rows_loaded"), [(1,), (2,), (3,)]
    )
    assert Loader(warehouse).raw.read().count() == 6


def test_stream_uses_configured_state_partitions(spark, warehouse, datasets, inbound):
    shutil.copy(table_path(datasets["awkward"], "raw_quotes"), inbound)
    stream_df = stream_table(spark, str(inbound), SCHEMAS["raw_quotes"])
    await_all(ingest.watch_repeats(Streams(warehouse, state_partitions=3), stream_df))
    checkpoint_dir = Path(
        warehouse.root.removeprefix("file:"),
        "stream-progress",
        ingest.DUPLICATE_QUOTES_TABLE,
    )
    assert sorted(
        partition_dir.name for partition_dir in checkpoint_dir.glob("state/0/[0-9]*")
    ) == ["0", "1", "2"]
