"""Profile delivered files without loading them: schema drift, column types and rejections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.casts import narrowest_common_type, infer_value_type
from quotemill.functions.conditions import filled
from quotemill.functions.text import normal_header, null_if
from quotemill.sources.delivery import Delivery, first_line
from quotemill.sources.layouts import NORMAL_HEADERS, SEPARATORS


def layout_drift(archive_df: DataFrame) -> DataFrame:
    """Report 'repeated', 'added', 'missing' or 'moved' headers in each archived delimited file.

    A header has moved if its position among the headers shared by the file and the feed differs,
    so adding or dropping a column does not mark other columns as moved.
    """
    file_format = F.col("file_format")
    header = F.col("header")
    separator = F.coalesce(
        *(F.when(file_format == name, sep) for name, sep in SEPARATORS.items())
    )
    normalized_headers = F.transform(
        F.split(first_line(F.col("file_text")), separator), normal_header
    )
    actual = F.col("sent")
    expected = F.lit(NORMAL_HEADERS)

    def rank_among_shared(headers: Column, other_headers: Column) -> Column:
        shared_headers = F.filter(
            headers, lambda name: F.array_contains(other_headers, name)
        )
        return F.array_position(F.array_distinct(shared_headers), header)

    drift_type = (
        F.when(F.size(actual) - F.size(F.array_remove(actual, header)) > 1, "repeated")
        .when(~F.array_contains(expected, header), "added")
        .when(~F.array_contains(actual, header), "missing")
        .when(
            rank_among_shared(actual, expected) != rank_among_shared(expected, actual),
            "moved",
        )
    )
    return (
        archive_df.where(file_format.isin(*SEPARATORS))
        .select("file_id", F.array_remove(normalized_headers, "").alias("sent"))
        .withColumn("header", F.explode(F.array_union(actual, expected)))
        .select("file_id", header, drift_type.alias("finding"))
        .where(filled("finding"))
    )


def column_types(delivery: Delivery) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per accepted delimited file."""
    is_loaded = F.col("is_loaded")
    index = F.col("column_index")
    value = F.col("value")
    # Include the header line with null values, so a header-only file still reports its columns.
    return (
        delivery.lines.where(F.isnull("problem"))
        .select("*", F.posexplode("cells").alias("column_index", "cell"))
        .select(
            "file_id",
            (index + 1).alias("column_no"),
            F.get("headers", index).alias("header"),
            F.when(is_loaded, F.trim(null_if(F.col("cell"), ""))).alias("value"),
        )
        .groupBy("file_id", "column_no", "header")
        .agg(
            F.count(value).alias("filled"),
            narrowest_common_type(infer_value_type(value)).alias("inferred_type"),
        )
    )


def rejection_summary(rejected_df: DataFrame) -> DataFrame:
    """Summarize rejected lines, such as those in a quarantine table, for follow-up with senders.

    Returns one row per day and problem, with file and line counts and the location of an example.
    """
    example = F.min(F.struct("file_id", "line_no"))
    return (
        rejected_df.groupBy(
            F.to_date("load_timestamp").alias("load_day"), "problem", "file_id"
        )
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("line_no"))
        .groupBy("load_day", "problem")
        .agg(
            F.count("*").alias("files"),
            F.sum("lines").alias("lines"),
            example["file_id"].alias("example_file_id"),
            example["line_no"].alias("example_line_no"),
        )
    )
