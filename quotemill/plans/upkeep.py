"""Warehouse maintenance between daily runs: raw compaction and customer report refreshes."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feed import RAW_FIELDS
from quotemill.models.catalog import MODELS, Model, short_name
from quotemill.models.preview import TableChange
from quotemill.operators.joins import semi_join
from quotemill.operators.reshape import create_local_dataframe, union_all
from quotemill.parallel import run_in_parallel
from quotemill.plans.build import ModelRunner
from quotemill.quality.checks import CheckReport
from quotemill.storage.scratch import materialize
from quotemill.storage.warehouse import Warehouse

COMPACTED_RAW_TABLE = "raw.quotes_compacted"
SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, key_count bigint, check_failures bigint"
)

_CUSTOMER_KEY = ["customer_ref"]


def deduplicate_raw_records(raw: DataFrame) -> DataFrame:
    """Return distinct raw records with first and last load times and occurrence counts."""
    return raw.groupBy(*RAW_FIELDS).agg(
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.count("*").alias("copies"),
        F.count_distinct("load_timestamp").alias("loads"),
    )


def compact_raw(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Store deduplicated raw records in a separate table and reconcile row counts with raw."""
    compacted_df = warehouse.store(COMPACTED_RAW_TABLE, deduplicate_raw_records(raw))
    total_copies = compacted_df.agg(F.sum("copies")).first()[0] or 0
    raw_count = raw.count()
    if total_copies != raw_count:
        raise RuntimeError(
            f"{COMPACTED_RAW_TABLE} accounts for {total_copies} rows, but raw has {raw_count}"
        )
    return compacted_df


def refresh_customer_report_incrementally(
    warehouse: Warehouse, models: Mapping[str, Model] = MODELS
) -> DataFrame:
    """Propagate new raw loads to the stored customer report and return the changed rows."""
    runner = ModelRunner(warehouse, models)

    def run_incremental_model(model_name: str) -> tuple[str, TableChange]:
        increment = models[model_name].increment
        before_df = warehouse.read(models[model_name].table)
        after_df = runner.run(model_name)
        return model_name, TableChange(
            before_df,
            after_df.where(increment.is_past(increment.mark(before_df))),
            after_df,
        )

    runner.run("stg_loans")
    tasks = [
        partial(run_incremental_model, short_name(table))
        for table in models["customer_detail"].inputs
    ]
    return update_customer_report(
        warehouse, dict(run_in_parallel(warehouse.spark, tasks)), models
    )


def update_customer_report(
    warehouse: Warehouse,
    table_changes: Mapping[str, TableChange],
    models: Mapping[str, Model] = MODELS,
) -> DataFrame:
    """Upsert and return the customer report rows altered by changes to the structured tables.

    The report must have been up to date before the changes. Only potentially affected customers
    are recomputed: those with a new row, and the old and new customers of each replaced quote.
    """
    report_model = models["customer_detail"]
    customers, applications, quotes = (
        table_changes[short_name(table)] for table in report_model.inputs
    )
    upserted_keys_df = quotes.batch.select("quote_ref").union(
        applications.batch.select("quote_ref")
    )
    affected_dfs = (
        customers.batch,
        quotes.batch,
        semi_join(quotes.before, upserted_keys_df, ["quote_ref"]),
    )
    affected_customers_df = materialize(
        union_all(df.select(*_CUSTOMER_KEY) for df in affected_dfs).distinct()
    )
    recomputed_df = report_model.build(
        semi_join(customers.after, affected_customers_df, _CUSTOMER_KEY),
        applications.after,
        semi_join(quotes.after, affected_customers_df, _CUSTOMER_KEY),
    )
    changes_df = materialize(
        _changed_rows(warehouse.read(report_model.table), recomputed_df)
    )
    warehouse.table(report_model.table).upsert(
        changes_df.drop("change_kind"), _CUSTOMER_KEY
    )
    return changes_df


def model_sizes(
    warehouse: Warehouse, models: Mapping[str, Model] = MODELS
) -> DataFrame:
    """Return each model's row count and distinct non-null key count at call time."""
    return union_all(
        warehouse.read(model.table).agg(
            F.lit(model.name).alias("model_name"),
            F.lit(model.layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.count_distinct(model.key).alias("key_count"),
        )
        for model in models.values()
    )


def run_summary(
    warehouse: Warehouse,
    targets: Iterable[str],
    check_report: CheckReport | None,
    models: Mapping[str, Model] = MODELS,
) -> DataFrame:
    """Return row and distinct key counts for each existing raw target at call time.

    If ``check_report`` is given, also include each model with the total failures of its rules.
    """
    summaries = [create_local_dataframe(warehouse.spark, [], SUMMARY_SCHEMA)]
    for table in map(warehouse.table, sorted(set(targets))):
        if table.exists():
            count_exprs = F.count("*"), F.count_distinct("quote_ref"), F.lit(None)
            summaries.append(table.read().agg(F.lit(table.name), *count_exprs))
    if check_report:
        failures_df = check_report.rows.groupBy("model_name").agg(
            F.sum("failures").alias("failures")
        )
        sizes_df = model_sizes(warehouse, models).drop("layer")
        summaries.append(sizes_df.join(failures_df, "model_name", "left").fillna(0))
    return union_all(summary_df.toDF(*summaries[0].columns) for summary_df in summaries)


def _changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    row_struct = F.struct(*new_df.columns)
    old_row = F.col("before")
    change_kind = F.when(old_row.isNull(), "insert").otherwise("update")
    return (
        new_df.join(
            old_df.select(*_CUSTOMER_KEY, row_struct.alias("before")),
            _CUSTOMER_KEY,
            "left",
        )
        .where(~old_row.eqNullSafe(row_struct))
        .select(*new_df.columns, change_kind.alias("change_kind"))
    )
