"""The staging layer: parse raw text into typed quotes.

Every raw row with a quote_ref is either staged or rejected as unreadable, never both. Rows without
one are record separators and are dropped.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feed import FIELDS, NULL_MARKER, Field
from quotemill.functions.casts import strict_cast
from quotemill.functions.conditions import any_of, filled
from quotemill.operators.reshape import with_column_computed_once
from quotemill.storage.files import is_within_size_limit, input_files, plain_path

_SMALL_LOAD_BYTES = 8 * 2**20

# Expected type names reported to the sender when a field fails to parse.
_EXPECTED_TYPE_LABELS = {
    "int": "integer",
    "bigint": "integer",
    "boolean": "boolean",
    "timestamp_ntz": "timestamp",
}


def stage(raw: DataFrame) -> DataFrame:
    """Return valid rows with a quote_ref, with null markers set to null and all fields typed."""
    valid_df = _with_parsed_values(raw).where(~F.col("is_unreadable"))
    return valid_df.select(*_rules().staged_values, "load_timestamp")


def repartition_small_load(raw: DataFrame) -> DataFrame:
    """Rebalance a small stored load across cores, since a single row group runs as one task."""
    files = map(plain_path, input_files(raw))
    return (
        raw.hint("rebalance")
        if is_within_size_limit(raw.sparkSession, files, _SMALL_LOAD_BYTES)
        else raw
    )


def parse_and_validate(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse all rows with a quote_ref, valid or not; include ``is_unreadable`` and extra columns."""
    return _with_parsed_values(raw).select(
        *_rules().staged_values, "load_timestamp", "is_unreadable", *extra_columns
    )


def unreadable_rows(raw: DataFrame) -> DataFrame:
    """Return the full raw rows that have a quote_ref but fail to parse, with their ``problems``."""
    return (
        _with_parsed_values(raw)
        .where("is_unreadable")
        .select(*raw.columns, _rules().problems)
    )


def rejected_values(invalid_df: DataFrame) -> DataFrame:
    """Explode ``unreadable_rows`` to one row per parse error: field, raw value and expected type."""
    return invalid_df.select("quote_ref", "load_timestamp", F.inline("problems"))


class _ParsingRules(NamedTuple):
    """Column expressions: ``readings`` parse the raw text; the rest use raw and parsed values."""

    readings: list[Column]
    staged_values: list[Column]
    is_unreadable: Column
    problems: Column


@cache
def _rules() -> _ParsingRules:
    """Build the parsing rules shared by all loads. Cached, as it takes hundreds of JVM calls."""
    parse_exprs = []
    staged_values = []
    error_conditions = []
    errors = []
    for field in FIELDS:
        raw_value = F.col(field.name)
        is_present = (
            raw_value != NULL_MARKER
            if field.uses_null_marker
            else raw_value.isNotNull()
        )
        if field.type == "string":
            value = (
                F.when(is_present, raw_value) if field.uses_null_marker else raw_value
            )
        else:
            parsed_column = f"{field.name}_typed"
            parse_exprs.append(
                F.when(is_present, strict_cast(raw_value, field.type)).alias(
                    parsed_column
                )
            )
            value = F.col(parsed_column)
            parse_failed = is_present & value.isNull()
            error_conditions.append(parse_failed)
            errors.append(F.when(parse_failed, _parse_error_struct(field)))
        staged_values.append(value.alias(field.staged_name))
    error_array = F.array_compact(F.array(*errors)).alias("problems")
    return _ParsingRules(
        parse_exprs,
        staged_values,
        any_of(error_conditions).eqNullSafe(True),
        error_array,
    )


def _parse_error_struct(field: Field) -> Column:
    return F.struct(
        F.lit(field.name).alias("field_name"),
        F.col(field.name).alias("raw_value"),
        F.lit(_EXPECTED_TYPE_LABELS[field.type]).alias("expected"),
    )


def _with_parsed_values(raw: DataFrame) -> DataFrame:
    """Filter to rows with a quote_ref and add the parsed columns and the ``is_unreadable`` flag."""
    parsed_df = raw.where(filled("quote_ref")).select("*", *_rules().readings)
    return with_column_computed_once(parsed_df, "is_unreadable", _rules().is_unreadable)
