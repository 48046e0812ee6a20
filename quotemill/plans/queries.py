"""Warehouse jobs, each run against a dataset in a new scratch warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.times import utc_now
from quotemill.models.catalog import (
    APPLICATION_REPORT,
    CUSTOMER_REPORT,
    MODELS,
    QUOTES,
    STAGING,
    UNREADABLE_ROWS,
    Model,
    derive_model,
)
from quotemill.models.preview import next_run, next_staging
from quotemill.models.staging import rejected_values, unreadable_rows
from quotemill.operators.incremental import DEFAULT_WATERMARK
from quotemill.operators.reshape import create_local_dataframe, union_all
from quotemill.parallel import run_in_parallel
from quotemill.plans import drills, restaging, upkeep
from quotemill.plans.build import ModelRunner
from quotemill.plans.daily import DailyJob, refresh
from quotemill.plans.lineage import store_lineage
from quotemill.sources.dataset import (
    SCHEMAS,
    raw_quotes,
    read_table,
    stored_quotes,
    table_path,
)
from quotemill.sources.landing import delivery_days
from quotemill.sources.loader import RAW_TABLE
from quotemill.sources.queries import deliver_inbound_files, deliver_to_sources
from quotemill.storage.warehouse import Warehouse

REPLAY_TIMES = (datetime(2025, 4, 2, 6), datetime(2025, 4, 3, 6))


def create_scratch_warehouse(spark: SparkSession, dataset: str) -> Warehouse:
    """Create a scratch warehouse, seeding raw from raw_quotes and staging from stored_quotes."""
    warehouse = Warehouse.scratch(spark)
    for table, source_name in ((RAW_TABLE, "raw_quotes"), (STAGING, "stored_quotes")):
        warehouse.table(table).attach(
            table_path(dataset, source_name), StructType.fromDDL(SCHEMAS[source_name])
        )
    return warehouse


def daily_run(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the daily job once per delivery date and return the customer report."""
    warehouse, inbound_dir, rules = _set_up_daily_job(spark, dataset)
    job = DailyJob(warehouse, inbound_dir, rules)
    if not job.catch_up():
        job.run(utc_now())
    return warehouse.read(CUSTOMER_REPORT)


def daily_run_restart(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the application report after interrupting and resuming the last daily run twice."""
    warehouse, inbound_dir, rules = _set_up_daily_job(spark, dataset)
    run_dates = delivery_days(read_table(spark, dataset, "inbound_files"))
    if run_dates:
        DailyJob(warehouse, inbound_dir, rules).catch_up(before=run_dates[-1])
        drills.run_with_interruption(
            warehouse, inbound_dir, rules, RAW_TABLE, "published"
        )
        drills.run_with_interruption(warehouse, inbound_dir, rules, QUOTES, "written")
    job = DailyJob(warehouse, inbound_dir, rules)
    if not job.resume():
        job.run(utc_now())
    return warehouse.read(APPLICATION_REPORT)


def daily_run_replay(
    spark: SparkSession, dataset: str, load_times=REPLAY_TIMES
) -> DataFrame:
    """Return the changes to each table when the daily job is rerun on the same files."""
    return drills.run_twice(*_set_up_daily_job(spark, dataset), load_times)


def daily_run_all_sources(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the size of every table after each daily run over all sources in load_sources.

    The last run is interrupted between two sources, then resumed by a new job using only the
    state stored in the tables.
    """
    warehouse = Warehouse.scratch(spark)
    sources = deliver_to_sources(spark, dataset)
    rules = read_table(spark, dataset, "check_rules")
    targets = [source.target for source in sources if source.is_valid()]
    run_dates = delivery_days(read_table(spark, dataset, "inbound_files"))
    summaries = [
        create_local_dataframe(spark, [], f"run_date date, {upkeep.SUMMARY_SCHEMA}")
    ]
    for run_date in run_dates:
        if run_date < run_dates[-1]:
            check_report = DailyJob(warehouse, sources, rules).run_for(run_date)
        else:
            drills.stop_after_one_source(warehouse, sources, rules, run_date)
            check_report = DailyJob(warehouse, sources, rules).resume()
        summary_df = upkeep.run_summary(warehouse, targets, check_report)
        summaries.append(summary_df.withColumn("run_date", F.lit(run_date)))
    return union_all(summaries)


def delivery_lineage(spark: SparkSession, dataset: str) -> DataFrame:
    """Store and return each line's lineage: where it is dropped or replaced, and its dependents."""
    return store_lineage(
        Warehouse.scratch(spark), deliver_inbound_files(spark, dataset)
    )


def full_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild all six models from raw, run the checks and return the customer report."""
    warehouse = create_scratch_warehouse(spark, dataset)
    refresh(warehouse, read_table(spark, dataset, "check_rules"))
    return warehouse.read(CUSTOMER_REPORT)


def run_selected_model(
    spark: SparkSession,
    dataset: str,
    selected=("stg_loans", "dim_customer", "customer_detail"),
) -> DataFrame:
    """Run only the selected models, in order, and return every model's size before and after."""
    warehouse = create_scratch_warehouse(spark, dataset)
    runner = ModelRunner(warehouse)
    runner.run_layers(["structured", "presentation"])
    before_df = upkeep.model_sizes(warehouse).toDF(
        "model_name", "layer", "rows_before", "keys_before"
    )
    for model_name in selected:
        runner.run(model_name)
    after_df = upkeep.model_sizes(warehouse).toDF(
        "model_name", "layer", "rows_after", "keys_after"
    )
    return before_df.drop("keys_before").join(after_df.drop("layer"), "model_name")


def stage_quotes(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the initial staging build, casting the raw rows that have a key and no parse errors."""
    runner = ModelRunner(create_scratch_warehouse(spark, dataset), full_refresh=True)
    return runner.run("stg_loans")


def stage_quotes_increment(spark: SparkSession, dataset: str) -> DataFrame:
    """Return staging after upserting, by quote, the raw rows past its event-time watermark."""
    return ModelRunner(create_scratch_warehouse(spark, dataset)).run("stg_loans")


def fact_quote(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the initial build of the quote fact table."""
    return _run_initial_build(spark, dataset, "fact_quote")


def fact_quote_increment(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the quote fact table after upserting staging rows loaded since its initial build."""
    return _run_initial_and_incremental_builds(spark, dataset, "fact_quote")


def dim_applications(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the initial build of the application dimension from quotes that have an application."""
    return _run_initial_build(spark, dataset, "dim_applications")


def dim_applications_increment(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the application dimension after upserting rows loaded since its initial build."""
    return _run_initial_and_incremental_builds(spark, dataset, "dim_applications")


def dim_customer(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the initial build of the customer dimension from each customer's latest quote."""
    return _run_initial_build(spark, dataset, "dim_customer")


def dim_customer_increment(spark: SparkSession, dataset: str) -> DataFrame:
    """Update the customer dimension from the latest quotes at or after its load-time watermark."""
    return _run_initial_and_incremental_builds(spark, dataset, "dim_customer")


def application_agg(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the application report: the latest row per application and loan, with its customer."""
    return _run_initial_build(spark, dataset, "application_agg")


def customer_detail(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the customer report: latest details, plus loans and applications per brand."""
    return _run_initial_build(spark, dataset, "customer_detail")


def customer_detail_changes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the customer report rows inserted or updated by the raw loads."""
    warehouse = Warehouse.scratch(spark)
    stored_df = stored_quotes(spark, dataset)
    _, table_changes = run_in_parallel(
        spark,
        [
            lambda: warehouse.store(
                CUSTOMER_REPORT, derive_model("customer_detail", stored_df)
            ),
            lambda: next_run(stored_df, raw_quotes(spark, dataset)),
        ],
    )
    return upkeep.update_customer_report(warehouse, table_changes)


def reload_emptied_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """Count rows each incremental model loads when truncated, with and without a watermark floor."""
    tasks = [
        partial(_reload_emptied_table, spark, dataset, model, floor)
        for model in MODELS.values()
        if model.increment
        for floor in (None, DEFAULT_WATERMARK)
    ]
    return union_all(run_in_parallel(spark, tasks))


def stage_strict_loads(spark: SparkSession, dataset: str) -> DataFrame:
    """Stage each load all-or-nothing and return the outcome and row counts of every load."""
    warehouse = Warehouse.scratch(spark)
    validation_df = restaging.stage_whole_loads(warehouse, raw_quotes(spark, dataset))
    staged_by_load = warehouse.read(STAGING).groupBy("load_timestamp")
    staged_counts_df = staged_by_load.agg(F.count("*").alias("staged_rows"))
    outcomes_df = validation_df.select(
        "load_timestamp", "keyed_rows", "bad_rows", "outcome"
    )
    return outcomes_df.join(staged_counts_df, "load_timestamp", "left").fillna(0)


def stage_rejected_values(spark: SparkSession, dataset: str) -> DataFrame:
    """Quarantine malformed raw rows and return each value that the sender should correct."""
    malformed_df = unreadable_rows(raw_quotes(spark, dataset))
    return rejected_values(
        Warehouse.scratch(spark).store(UNREADABLE_ROWS, malformed_df)
    )


def upsert_quotes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return staging after upserting all raw loads, including late rows and corrections."""
    warehouse = create_scratch_warehouse(spark, dataset)
    restaging.replace_by_load(warehouse, warehouse.read(RAW_TABLE))
    return warehouse.read(STAGING)


def stage_backfill(spark: SparkSession, dataset: str) -> DataFrame:
    """Backfill and return staging as if its incremental model had run after each raw load."""
    warehouse = create_scratch_warehouse(spark, dataset)
    restaging.backfill(warehouse, warehouse.read(RAW_TABLE))
    return warehouse.read(STAGING)


def merge_late_corrections(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge raw into staging, keeping one row per quote; return the changed quotes and fields."""
    warehouse = create_scratch_warehouse(spark, dataset)
    return restaging.merge_corrections(warehouse, warehouse.read(RAW_TABLE))


def raw_compaction(spark: SparkSession, dataset: str) -> DataFrame:
    """Return deduplicated raw records with first and last load times and occurrence counts."""
    return upkeep.compact_raw(Warehouse.scratch(spark), raw_quotes(spark, dataset))


def _set_up_daily_job(
    spark: SparkSession, dataset: str
) -> tuple[Warehouse, str, DataFrame]:
    inbound_dir = deliver_inbound_files(spark, dataset)
    return (
        Warehouse.scratch(spark),
        inbound_dir,
        read_table(spark, dataset, "check_rules"),
    )


def _run_initial_build(spark: SparkSession, dataset: str, model_name: str) -> DataFrame:
    model_df = derive_model(model_name, stored_quotes(spark, dataset))
    return Warehouse.scratch(spark).store(MODELS[model_name].table, model_df)


def _run_initial_and_incremental_builds(
    spark: SparkSession, dataset: str, model_name: str
) -> DataFrame:
    runner = ModelRunner(Warehouse.scratch(spark))
    stored_df = stored_quotes(spark, dataset)
    required_columns = derive_model(model_name, stored_df).columns
    _, updated_staging_df = run_in_parallel(
        spark,
        [
            partial(runner.run_on, model_name, stored_df),
            partial(
                next_staging, stored_df, raw_quotes(spark, dataset), required_columns
            ),
        ],
    )
    return runner.run_on(model_name, updated_staging_df)


def _reload_emptied_table(
    spark: SparkSession, dataset: str, model: Model, floor: datetime | None
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, dataset)
    warehouse.table(model.table).clear(
        derive_model(model.name, warehouse.read(STAGING)).schema
    )
    reloaded_df = ModelRunner(warehouse, floor=floor).run(model.name)
    return reloaded_df.agg(
        F.lit(model.name).alias("model_name"),
        F.lit(floor is not None).alias("floor_on"),
        F.count("*").alias("row_count"),
    )
