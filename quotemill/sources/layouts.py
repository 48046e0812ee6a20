"""Supported input file layouts and the logic for parsing their lines into raw records."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feed import FIELDS, RAW_FIELDS
from quotemill.functions.delimited import field_count, record_problem, split_fields
from quotemill.functions.flat_json import is_flat_object, object_members
from quotemill.functions.text import normal_header, null_if
from quotemill.operators.reshape import with_column_computed_once

NORMAL_HEADERS = [
    field.header.lower().replace(" ", "").replace("_", "") for field in FIELDS
]
SEPARATORS = {"csv": ",", "tsv": "\t"}


class Layout(ABC):
    """Validates a file once using its first line, then parses each of its lines."""

    header_lines = 1

    @abstractmethod
    def inspect_files(self, files_df: DataFrame) -> DataFrame:
        """Validate ``first_line``, adding ``file_problem`` and any columns ``read_lines`` needs."""

    @abstractmethod
    def read_lines(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``line`` into ``record_problem`` and a ``record`` struct, with empty values as null.

        After both steps, ``added_names`` lists the line's columns that are not in the feed schema.
        """


class StandardCsv(Layout):
    """CSV with exactly the feed's headers in order, ignoring case and surrounding spaces."""

    def inspect_files(self, files_df: DataFrame) -> DataFrame:
        field_patterns = (f" *{re.escape(field.header)} *" for field in FIELDS)
        header_pattern = ",".join(
            f'(?:{pattern}|"{pattern}")' for pattern in field_patterns
        )
        is_valid_header = F.col("first_line").rlike(rf"(?i)\A{header_pattern}\z")
        return files_df.withColumn(
            "file_problem", F.when(~is_valid_header, "wrong_header")
        )

    def read_lines(self, lines_df: DataFrame) -> DataFrame:
        null_array = F.lit(None).cast("array<string>")
        parsed_df = lines_df.withColumns(_split_line_columns(",", str(len(FIELDS))))
        return parsed_df.withColumns(
            {"record": _standard_record_struct(), "added_names": null_array}
        )


@dataclass(frozen=True)
class NamedColumns(Layout):
    """Delimited text with columns matched by name, so they may be added, dropped or reordered.

    The record has an additional ``extras`` field mapping unknown headers to their non-empty values.
    """

    separator: str

    def inspect_files(self, files_df: DataFrame) -> DataFrame:
        header = F.col("first_line")
        reject_reason = (
            F.when(field_count(header, self.separator) == 0, "wrong_header")
            .when(~F.array_contains("names", NORMAL_HEADERS[0]), "no_key_column")
            .when(_has_duplicates("names"), "repeated_column")
        )
        return _with_field_indexes(
            files_df.withColumn("headers", split_fields(header, self.separator))
            .withColumn("names", F.transform("headers", normal_header))
            .withColumn("file_problem", reject_reason)
        )

    def read_lines(self, lines_df: DataFrame) -> DataFrame:
        return _with_record_struct(
            lines_df.withColumns(_split_line_columns(self.separator, "size(names)"))
        )


class AnyColumns(Layout):
    """CSV with an arbitrary, non-feed schema. Each record holds its ``cells`` and their ``names``.

    The names are the headers, lowercased and trimmed.
    """

    def inspect_files(self, files_df: DataFrame) -> DataFrame:
        header = F.col("first_line")
        names = F.transform(
            split_fields(header, ","), lambda name: F.lower(F.trim(name))
        )
        reject_reason = (
            F.when(field_count(header, ",") == 0, "wrong_header")
            .when(F.array_contains("added_names", ""), "unnamed_column")
            .when(_has_duplicates("added_names"), "repeated_column")
        )
        return files_df.withColumn("added_names", names).withColumn(
            "file_problem", reject_reason
        )

    def read_lines(self, lines_df: DataFrame) -> DataFrame:
        record = F.struct(F.col("added_names").alias("names"), "cells")
        return lines_df.withColumns(
            _split_line_columns(",", "size(added_names)")
        ).withColumn("record", record)


class JsonLines(Layout):
    """One flat JSON object per line, with keys matched like the headers of ``NamedColumns``."""

    header_lines = 0

    def inspect_files(self, files_df: DataFrame) -> DataFrame:
        return files_df.withColumn("file_problem", F.lit(None).cast("string"))

    def read_lines(self, lines_df: DataFrame) -> DataFrame:
        line = F.col("line")
        members = F.when(is_flat_object(line), object_members(line))
        reject_reason = F.when(F.isnull("members"), "not_a_flat_object")
        parsed_df = (
            with_column_computed_once(lines_df, "members", members)
            .withColumn("names", F.transform("members.key", normal_header))
            .withColumn("cells", F.col("members.value"))
            .withColumn(
                "record_problem",
                reject_reason.when(_has_duplicates("names"), "repeated_column"),
            )
        )
        return _with_record_struct(_with_field_indexes(parsed_df))


STANDARD_CSV = StandardCsv()
ANY_COLUMNS = AnyColumns()
BY_FORMAT: dict[str, Layout] = {
    **{name: NamedColumns(separator) for name, separator in SEPARATORS.items()},
    "jsonl": JsonLines(),
}


@cache
def _split_line_columns(separator: str, width: str) -> dict[str, Column]:
    """Build the ``record_problem`` and ``cells`` columns from the same grammar.

    ``width`` is a SQL expression for the expected field count.
    """
    line = F.col("line")
    reject_reason = record_problem(line, separator, F.expr(width))
    return {"record_problem": reject_reason, "cells": split_fields(line, separator)}


@cache
def _standard_record_struct() -> Column:
    values = (null_if(F.get("cells", index), "") for index in range(len(RAW_FIELDS)))
    return F.struct(*(value.alias(name) for value, name in zip(values, RAW_FIELDS)))


def _has_duplicates(array_column: str) -> Column:
    return F.size(F.array_distinct(array_column)) < F.size(array_column)


def _with_field_indexes(df: DataFrame) -> DataFrame:
    """Add the indexes in ``names`` of the feed fields and of the extra columns (sorted by name)."""

    def index_of(name: Column) -> Column:
        return F.array_position("names", name).cast("int") - 1

    feed_names = F.lit(NORMAL_HEADERS)
    extra_names = F.sort_array(F.array_except("names", feed_names))
    return df.withColumns(
        {
            "added_names": extra_names,
            "field_indexes": F.transform(feed_names, index_of),
            "extra_indexes": F.transform(extra_names, index_of),
        }
    )


def _with_record_struct(df: DataFrame) -> DataFrame:
    """Add the ``record`` struct, built from ``cells`` and the index columns."""
    values = F.transform(
        "field_indexes", lambda index: null_if(F.get("cells", index), "")
    )
    non_empty_indexes = F.filter(
        "extra_indexes", lambda index: F.get("cells", index) != ""
    )
    extras = F.transform(
        non_empty_indexes, lambda i: F.struct(F.get("names", i), F.get("cells", i))
    )
    fields = (
        F.get("values", index).alias(name) for index, name in enumerate(RAW_FIELDS)
    )
    record = F.struct(*fields, F.map_from_entries(extras).alias("extras"))
    return df.withColumn("values", values).withColumn("record", record)
