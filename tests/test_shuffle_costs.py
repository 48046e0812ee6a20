"""Tests that jobs minimize shuffle volume and avoid partition skew, using synthetic data."""

import uuid

import pytest
from pyspark.sql import functions as F

from quotemill.analytics.series import true_series_report
from quotemill.feed import RAW_SCHEMA, STAGED_SCHEMA
from quotemill.models.catalog import STAGING, derive_model
from quotemill.models.structured import rivals_of
from quotemill.operators.incremental import IncrementalSource
from quotemill.operators.keyed import find_duplicate_rows
from quotemill.operators.reshape import create_local_dataframe
from quotemill.plans.drills import count_version_changes
from quotemill.plans.restaging import merge_corrections
from quotemill.quality.checks import declare_rules, repeated_values
from quotemill.sources.delivery import read_delivery
from quotemill.sources.landing import Landing
from quotemill.sources.loader import Loader, with_load_timestamp
from quotemill.storage import table as tables
from quotemill.storage.scratch import materialize
from quotemill.storage.warehouse import Warehouse
from tests.made_up import SCENARIO_RECORDS, format_csv
from tests.support import assert_same_rows, get_stage_metrics

ROW_COUNT = 4000
# 256 pseudorandom bytes as hex, so that shuffling full rows shows up in the shuffle byte metrics.
PAYLOAD_EXPR = "array_join(transform(sequence(0, 3), part -> sha2(string(4 * id + part), 512)), '')"
PAYLOAD_BYTES = ROW_COUNT * 256


def quotes(
    spark,
    *column_exprs: str,
    schema: str = STAGED_SCHEMA,
    ids: range = range(ROW_COUNT),
):
    ids_df = spark.range(ids.start, ids.stop, ids.step, 2)
    values_df = ids_df.selectExpr("concat('Q', id) AS quote_ref", *column_exprs)
    return materialize(
        create_local_dataframe(spark, [], schema).unionByName(
            values_df, allowMissingColumns=True
        )
    )


@pytest.fixture
def stages(spark):
    """Yield a function that returns metrics for the stages the test has run so far."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield lambda: get_stage_metrics(spark, job_group)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_uniqueness_check_does_not_shuffle_full_rows_for_hot_key(spark, stages):
    df = quotes(spark, "'shared' AS customer_ref", f"{PAYLOAD_EXPR} AS postcode")
    redelivered_df = df.where("quote_ref = 'Q7'").withColumn(
        "load_timestamp", F.localtimestamp()
    )
    rules = declare_rules(
        spark, {"stg_loans": {"unique": ["customer_ref", "quote_ref"]}}
    )
    result_df = repeated_values(rules, materialize(df.union(redelivered_df)))
    assert_same_rows(
        result_df, [(1, "shared", ROW_COUNT + 1, ROW_COUNT), (2, "Q7", 2, 1)]
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages()) < PAYLOAD_BYTES / 4


def test_find_duplicate_rows_handles_hash_collisions(spark):
    # Spark's hash skips nulls, so all of these rows collide.
    df = create_local_dataframe(
        spark, [("x", None), (None, "x"), (None, "x")], "a string, b string"
    )
    assert_same_rows(find_duplicate_rows(df, "copies"), [(None, "x", 2)])


def test_applications_without_loans_do_not_skew_partitions(split_spark):
    df = quotes(
        split_spark, "string(id) AS application_ref", "IF(id = 0, '', NULL) AS loan_ref"
    )
    report = true_series_report(df).withColumn("task", F.spark_partition_id()).toArrow()
    assert (
        max(report["task"].value_counts().field("counts").to_pylist()) < ROW_COUNT / 4
    )
    assert len(report) == ROW_COUNT
    assert report["first_loan_ref_in_series"].drop_null().to_pylist() == [""]


def test_merge_with_many_keys_does_not_shuffle_unmatched_rows(
    split_spark, tmp_path, monkeypatch, stages
):
    monkeypatch.setattr(tables, "BROADCAST_KEY_BYTES", 2000)
    warehouse = Warehouse(split_spark, str(tmp_path / "ware house [1]"))
    warehouse.store(
        STAGING, quotes(split_spark, f"{PAYLOAD_EXPR} AS postcode").coalesce(1)
    )
    batch_ids = range(0, ROW_COUNT + 1, 40)
    raw_df = quotes(
        split_spark, "'moved' AS postcode", schema=RAW_SCHEMA, ids=batch_ids
    )

    changes_df = merge_corrections(warehouse, raw_df).select(
        "quote_ref", "change_kind", "changed_fields"
    )

    assert sum(stage.shuffleWriteBytes() for stage in stages()) < PAYLOAD_BYTES / 2
    expected_updates = [(f"Q{i}", "update", "postcode") for i in batch_ids[:-1]]
    assert_same_rows(changes_df, [*expected_updates, (f"Q{ROW_COUNT}", "insert", None)])
    stored_df = warehouse.read(STAGING).select(
        "quote_ref", F.col("postcode") == "moved"
    )
    assert_same_rows(
        stored_df, [(f"Q{i}", i in batch_ids) for i in range(ROW_COUNT + 1)]
    )


@pytest.mark.parametrize(
    ("name", "times"), [("application_agg", 4), ("customer_detail", 5)]
)
def test_report_reuses_shuffle_for_group_by_and_join_on_same_key(
    split_spark, stages, name, times
):
    ref_exprs = "string(id) AS application_ref", "string(id) AS customer_ref"
    df = quotes(split_spark, *ref_exprs, "'Amber' AS brand")
    assert len(derive_model(name, df).collect()) == ROW_COUNT
    assert sum(stage.shuffleWriteRecords() for stage in stages()) == times * ROW_COUNT


def test_new_row_with_null_timestamp_does_not_shuffle_history(spark, stages):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    timestamp_expr = "IF(id = 0, NULL, TIMESTAMP_NTZ '2024-01-01') AS event_timestamp"
    history_df = quotes(
        session,
        "string(id DIV 2) AS customer_ref",
        f"{PAYLOAD_EXPR} AS postcode",
        timestamp_expr,
    )
    new_df = history_df.where("quote_ref = 'Q0'")
    assert len(rivals_of(IncrementalSource(history_df), new_df).collect()) == 2
    assert sum(stage.shuffleWriteRecords() for stage in stages()) < 10


def test_version_diff_does_not_shuffle_shared_files(spark, warehouse, stages):
    table = warehouse.table(STAGING)
    table.append(quotes(spark))
    table.append(quotes(spark, ids=range(-3, 0)))
    table.upsert(
        quotes(spark, "IF(id = -1, 1, NULL) AS bills", ids=range(-2, 0)), ["quote_ref"]
    )
    table.append(quotes(spark))

    def diff_versions(from_version: int, to_version: int):
        return count_version_changes(
            table, table.version(from_version), table.version(to_version)
        )

    assert_same_rows(diff_versions(2, 3), [(ROW_COUNT + 3, ROW_COUNT + 3, 1, 1)])
    assert_same_rows(
        diff_versions(3, 4), [(ROW_COUNT + 3, 2 * ROW_COUNT + 3, ROW_COUNT, 0)]
    )
    assert_same_rows(
        diff_versions(4, 1), [(2 * ROW_COUNT + 3, ROW_COUNT, 0, ROW_COUNT + 3)]
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages()) < ROW_COUNT / 10


def test_small_files_are_coalesced_into_few_partitions(spark, warehouse, inbound):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    for i in range(600):
        (inbound / f"{i}.csv").write_text(format_csv(SCENARIO_RECORDS[:1]))
    (inbound / "longer.csv").write_text(format_csv(SCENARIO_RECORDS[:1] * 2000))
    landing = Landing(session, str(inbound))
    loader = Loader(Warehouse(session, warehouse.root))

    loader.load(
        read_delivery(landing, materialize(with_load_timestamp(landing.files())))
    )

    assert loader.raw.read().count() == 2600
    assert len(loader.raw.read().inputFiles()) == 4
