"""Declarative uniqueness and not-null checks on the models.

Rules are rows of (rule_id, model_name, field_name, check_kind). Field names match columns
case-insensitively. Each model is scanned once, regardless of the number of rules.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.conditions import any_of, filled
from quotemill.functions.text import ascii_lower
from quotemill.models import presentation, structured
from quotemill.models.catalog import MODELS, Model
from quotemill.operators.keyed import find_duplicate_rows
from quotemill.operators.reshape import create_local_dataframe, union_all
from quotemill.storage.table import WriteStep
from quotemill.storage.warehouse import Warehouse

CHECK_REPORTS_TABLE = "quality.check_reports"
KINDS = UNIQUE, NOT_NULL = "unique", "not_null"
RULE_SCHEMA = "rule_id bigint, model_name string, field_name string, check_kind string"

# The standard rules require a unique, non-null key per model. These columns must also be non-null.
_EXTRA_NOT_NULL_COLUMNS = {
    "fact_quote": ("customer_ref", "load_timestamp"),
    "dim_applications": ("application_ref", "load_timestamp"),
    "dim_customer": ("load_timestamp",),
    "application_agg": ("customer_ref",),
}

_RULE_COLUMNS = ("rule_id", "model_name", "field_name", "check_kind")
_DUPLICATE_VALUE_SCHEMA = (
    "rule_id bigint, failing_value string, occurrences bigint, versions bigint"
)


class _Check(NamedTuple):
    """A check required by one or more rules, with the column name normalized to match the model."""

    model_name: str
    column_name: str
    check_kind: str


class DerivedModel(NamedTuple):
    """A ``model`` with one row for each ``base`` row that satisfies the ``holds`` predicate.

    Shared columns are checked on ``base``, so models with the same base share a single scan.
    """

    model: DataFrame
    base: DataFrame
    holds: Column | bool = True

    @property
    def columns(self) -> list[str]:
        return self.model.columns


@dataclass(frozen=True)
class CheckReport:
    """The stored outcome of every rule."""

    rows: DataFrame

    def problems(self) -> DataFrame:
        """Return the rules that failed or could not be run."""
        return self.rows.where(F.col("outcome") != "PASS")

    def passed(self) -> bool:
        """Return whether every rule passed."""
        return self.problems().isEmpty()


def declare_rules(
    spark: SparkSession, checks: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Build a DataFrame of rules with sequential IDs from ``{model: {kind: [column, ...]}}``."""
    rules = [
        (model, column, kind)
        for model, columns_by_kind in checks.items()
        for kind, columns in columns_by_kind.items()
        for column in columns
    ]
    return create_local_dataframe(
        spark, [(rule_id, *rule) for rule_id, rule in enumerate(rules, 1)], RULE_SCHEMA
    )


def standard_rules(
    spark: SparkSession, models: Mapping[str, Model] = MODELS
) -> DataFrame:
    """Return the rules on keys and load timestamps that every warehouse should pass."""
    checks = {
        name: {
            UNIQUE: [model.key],
            NOT_NULL: [model.key, *_EXTRA_NOT_NULL_COLUMNS.get(name, ())],
        }
        for name, model in models.items()
    }
    return declare_rules(spark, checks)


def evaluate(
    rules: DataFrame, tables: Mapping[str, DataFrame | DerivedModel]
) -> DataFrame:
    """Return each rule with its ``failures`` count and an ``outcome`` of 'PASS', 'FAIL' or 'ERROR'.

    not_null counts rows with a null; unique counts values that occur more than once. A rule with
    an unknown model, column or kind is reported as an error, and the other rules still run.
    """
    checks = _get_runnable_checks(rules, tables)
    schema = "check_no int, model_name string, column_name string, check_kind string"
    checks_df = create_local_dataframe(
        rules.sparkSession, [(i, *check) for i, check in enumerate(checks)], schema
    )
    failure_counts_df = _count_failures(rules.sparkSession, checks, tables)
    failures = F.when(filled("check_no"), F.zeroifnull("failures"))
    outcome = (
        F.when(failures == 0, "PASS").when(failures > 0, "FAIL").otherwise("ERROR")
    )
    # Both DataFrames are safe to broadcast: each has at most two rows per table column.
    return (
        _normalize_rules(rules)
        .join(F.broadcast(checks_df), list(_Check._fields), "left")
        .join(F.broadcast(failure_counts_df), "check_no", "left")
        .select(*_RULE_COLUMNS, failures.alias("failures"), outcome.alias("outcome"))
    )


def build_initial_models(staging_df: DataFrame) -> dict[str, DataFrame | DerivedModel]:
    """Build the six models from staging so that ``evaluate`` can share scans between them."""
    applications_df = structured.applications(staging_df)
    quotes_df = structured.quotes(staging_df)
    customers_df = structured.customers(staging_df)
    latest_states_df = presentation.get_latest_application_states(
        applications_df, quotes_df
    )
    customer_report_df = presentation.customer_report(
        customers_df, applications_df, quotes_df
    )
    return {
        "stg_loans": staging_df,
        "fact_quote": DerivedModel(quotes_df, staging_df),
        "dim_applications": DerivedModel(
            applications_df, staging_df, filled("application_ref")
        ),
        "dim_customer": customers_df,
        "application_agg": DerivedModel(
            presentation.application_report(applications_df, quotes_df),
            latest_states_df,
        ),
        "customer_detail": DerivedModel(customer_report_df, customers_df),
    }


def store_report(
    warehouse: Warehouse, outcomes_df: DataFrame, step: WriteStep | None = None
) -> CheckReport:
    """Append the result of ``evaluate`` to the check reports table with the next ``report_no``."""
    reports_table = warehouse.table(CHECK_REPORTS_TABLE)
    report_no = reports_table.version().number + 1
    reports_table.append(
        outcomes_df.select(F.lit(report_no).alias("report_no"), "*"), step
    )
    return CheckReport(
        reports_table.read().where(F.col("report_no") == report_no).drop("report_no")
    )


def check_warehouse(
    warehouse: Warehouse,
    rules: DataFrame,
    models: Mapping[str, Model] = MODELS,
    step: WriteStep | None = None,
) -> CheckReport:
    """Check the stored models and store the report. Rules on unbuilt models yield 'ERROR'."""
    model_tables = {
        name: warehouse.table(model.table) for name, model in models.items()
    }
    model_dfs = {
        name: table.read() for name, table in model_tables.items() if table.exists()
    }
    return store_report(warehouse, evaluate(rules, model_dfs), step)


def repeated_values(
    rules: DataFrame, rows: DataFrame, model_name: str = "stg_loans"
) -> DataFrame:
    """Return the duplicate values that violate a model's uniqueness rules on string columns.

    ``versions`` counts distinct rows per value, ignoring load time; 1 means exact duplicates.
    """
    rules = _rules_for(rules, model_name, UNIQUE)
    string_columns = [name for name, sql_type in rows.dtypes if sql_type == "string"]
    checked_columns = [
        check.column_name for check in _get_runnable_checks(rules, {model_name: rows})
    ]
    checked_columns = [name for name in checked_columns if name in string_columns]
    if not checked_columns:
        return create_local_dataframe(rows.sparkSession, [], _DUPLICATE_VALUE_SCHEMA)
    group_columns = ["column_name", "failing_value"]
    unpivot_expr = F.explode(
        F.map_from_arrays(F.lit(checked_columns), F.array(*checked_columns))
    ).alias(*group_columns)
    # Count every row as a version, then subtract the duplicates. This way only counts are
    # aggregated by value, no matter how many rows share that value.
    counts_df = rows.select(
        unpivot_expr, F.lit(1).alias("occurrences"), F.lit(1).alias("versions")
    )
    adjustments_df = find_duplicate_rows(rows.drop("load_timestamp"), "_copies").select(
        unpivot_expr,
        F.lit(0).alias("occurrences"),
        (1 - F.col("_copies")).alias("versions"),
    )
    return (
        counts_df.unionByName(adjustments_df)
        .where(filled("failing_value"))
        .groupBy(*group_columns)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("versions").alias("versions"),
        )
        .where(F.col("occurrences") > 1)
        .join(_normalize_rules(rules), "column_name")
        .select("rule_id", "failing_value", "occurrences", "versions")
    )


def rows_with_nulls(
    rules: DataFrame, rows: DataFrame, model_name: str = "stg_loans"
) -> DataFrame:
    """Return the rows that violate a model's not-null rules, once per violated rule."""
    rules = _rules_for(rules, model_name, NOT_NULL)
    checked_columns = [
        check.column_name for check in _get_runnable_checks(rules, {model_name: rows})
    ]
    null_columns = F.array(
        *(F.when(F.isnull(name), name) for name in checked_columns)
    ).cast("array<string>")
    return (
        rows.where(any_of(map(F.isnull, checked_columns)))
        .withColumn("column_name", F.explode(null_columns))
        .join(_normalize_rules(rules).select("rule_id", "column_name"), "column_name")
        .select("rule_id", *rows.columns)
    )


def _rules_for(rules: DataFrame, model_name: str, kind: str) -> DataFrame:
    return rules.where(
        (F.col("model_name") == model_name) & (F.col("check_kind") == kind)
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.select(*_RULE_COLUMNS, ascii_lower("field_name").alias("column_name"))


def _get_runnable_checks(
    rules: DataFrame, tables: Mapping[str, DataFrame | DerivedModel]
) -> list[_Check]:
    """Return the distinct runnable checks: at most one of each kind per table column."""
    column_exists = any_of(
        (F.col("model_name") == name)
        & F.col("column_name").isin(*map(str.lower, table.columns))
        for name, table in tables.items()
    )
    valid_rules_df = _normalize_rules(rules).where(
        column_exists & F.col("check_kind").isin(*KINDS)
    )
    return sorted(
        _Check(*row)
        for row in valid_rules_df.select(*_Check._fields).distinct().collect()
    )


def _count_failures(
    spark: SparkSession,
    checks: list[_Check],
    tables: Mapping[str, DataFrame | DerivedModel],
) -> DataFrame:
    """Count ``failures`` per ``check_no`` in one aggregation shared by all checks."""
    exprs_by_table = defaultdict(list)
    for check_no, check in enumerate(checks):
        table, candidate_expr = tables[check.model_name], _failure_candidate(
            check_no, check
        )
        if not isinstance(table, DerivedModel):
            exprs_by_table[table].append(candidate_expr)
        elif check.column_name in table.base.columns:
            exprs_by_table[table.base].append(
                F.when(F.lit(table.holds), candidate_expr)
            )
        else:
            exprs_by_table[table.model].append(candidate_expr)
    candidate_dfs = [
        table.select(F.inline(F.array(*exprs)))
        for table, exprs in exprs_by_table.items()
    ]
    if not candidate_dfs:
        return create_local_dataframe(spark, [], "check_no int, failures bigint")
    count = F.col("count")
    return (
        union_all(candidate_dfs)
        .where(filled("check_no"))
        .groupBy("check_no", "value")
        .count()
        .groupBy("check_no")
        .agg(
            F.sum(F.when(F.isnull("value"), count).when(count > 1, 1)).alias("failures")
        )
    )


@cache
def _failure_candidate(number: int, check: _Check) -> Column:
    """Build a (check_no, value) struct for non-null values (unique) or null values (not_null)."""
    value = F.col(check.column_name)
    is_candidate = value.isNotNull() if check.check_kind == UNIQUE else value.isNull()
    candidate = F.struct(
        F.lit(number).alias("check_no"), value.cast("string").alias("value")
    )
    return F.when(is_candidate, candidate)
