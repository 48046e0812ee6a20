"""Parse delivered files into accepted records, rejected lines and per-file load statistics.

Most files are small, so a single task validates the header and splits the text into lines. Large
files are read in input splits to distribute the work across the cluster; line numbers and the
header validation result are then joined to the lines from a per-split summary.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled
from quotemill.sources.landing import Landing
from quotemill.sources.layouts import STANDARD_CSV, Layout
from quotemill.storage.files import FileSystem, escape_glob
from quotemill.storage.scratch import materialize

_FILE_COLUMNS = ("file_id", "file_path", "load_timestamp")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Delivery:
    """A batch of parsed files, holding the first line and all non-empty lines of each.

    Lines marked ``is_loaded`` have a ``record`` and rejected lines have a ``problem``. The
    remaining lines are the headers of accepted files. Once a delivery is stored,
    ``records_folder`` contains exactly its ``records``.
    """

    lines: DataFrame
    records_folder: str | None = None

    def records(self) -> DataFrame:
        """Return accepted records as untrimmed strings, with load timestamp and lineage columns."""
        loaded_df = self.lines.where("is_loaded")
        return loaded_df.select("record.*", "load_timestamp", "file_id", "line_no")

    def rejected(self) -> DataFrame:
        """Return rejected records and all lines of rejected files, with their original text."""
        rejected_df = self.lines.where(~F.col("is_loaded") & filled("problem"))
        return rejected_df.select(*_FILE_COLUMNS, "line_no", "line", "problem")

    def account(self) -> DataFrame:
        """Return one row per file with its status and its loaded, keyed and rejected row counts."""
        is_accepted = F.isnull("file_problem")
        is_feed = "quote_ref" in self.lines.schema["record"].dataType.names
        return self.lines.groupBy(*_FILE_COLUMNS, "file_problem").agg(
            is_accepted.alias("accepted"),
            F.count_if("is_loaded").alias("rows_loaded"),
            F.count("record.quote_ref" if is_feed else F.lit(None)).alias("keyed_rows"),
            F.count_if(is_accepted & filled("problem")).alias("rows_rejected"),
        )

    def added_columns(self) -> list[str]:
        """Return the non-feed column names found in accepted headers or accepted JSON objects."""
        names_df = self.lines.select(F.explode("added_names")).distinct()
        return sorted(name for (name,) in names_df.collect())

    def has_accepted_file(self) -> bool:
        return not self.lines.where(F.isnull("file_problem")).isEmpty()

    def store(self, folder: str) -> "Delivery":
        """Write the lines to a new folder as Parquet, so the source files are read only once."""
        spark = self.lines.sparkSession
        rejected_line = F.when(filled("problem"), F.col("line")).alias("line")
        validation_columns = (
            "line_no",
            rejected_line,
            "file_problem",
            "problem",
            "added_names",
            "is_loaded",
        )
        flattened_df = self.lines.select(
            "record.*", *_FILE_COLUMNS, *validation_columns
        )
        flattened_df.write.partitionBy("is_loaded").parquet(folder)
        records_folder = f"{folder}/is_loaded=true"
        FileSystem(spark, folder).make_folder(records_folder)

        fields = self.lines.schema["record"].dataType.names
        stored_df = spark.read.schema(flattened_df.schema).parquet(escape_glob(folder))
        return Delivery(
            stored_df.withColumn("record", F.struct(*fields)).drop(*fields),
            records_folder,
        )


def read_delivery(
    landing: Landing, files_df: DataFrame, layout: Layout = STANDARD_CSV
) -> Delivery:
    """Read files listed by ``Landing.files`` or ``Landing.arrivals``; requires load_timestamp."""
    selection = landing.select(files_df)
    texts_df = (
        files_df if "file_text" in files_df.columns else landing.with_text(selection)
    )
    lines_df = _explode_text_lines(texts_df.where(landing.is_read_whole), layout)
    if selection.any_split:
        large_files_df = files_df.where(~landing.is_read_whole)
        lines_df = lines_df.unionByName(
            _assemble_split_lines(
                large_files_df, landing.split_lines(selection), layout
            )
        )
    return _validate_lines(lines_df, layout)


def read_texts(files_df: DataFrame, layout: Layout = STANDARD_CSV) -> Delivery:
    """Parse files given as rows of file_id, file_path, load_timestamp and file_text."""
    return _validate_lines(_explode_text_lines(files_df, layout), layout)


def first_line(file_text: Column) -> Column:
    """Return a file's first line without the byte order mark or line ending."""
    line = F.substring_index(file_text, "\n", 1)
    return F.regexp_replace(_strip_carriage_return(line), rf"\A{_BYTE_ORDER_MARK}", "")


def _strip_carriage_return(line: Column) -> Column:
    """Strip one trailing CR. Every read path splits on LF and then applies this rule."""
    return F.when(
        line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)
    ).otherwise(line)


def _explode_text_lines(files_df: DataFrame, layout: Layout) -> DataFrame:
    text = F.col("file_text")
    text_without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return (
        layout.inspect_files(
            files_df.select(*_FILE_COLUMNS, text, first_line(text).alias("first_line"))
        )
        .select(
            "*",
            F.posexplode(F.split(text_without_bom, "\n")).alias("line_index", "line"),
        )
        .withColumn("line", _strip_carriage_return(F.col("line")))
        .withColumn("line_no", F.col("line_index").cast("bigint") + 1)
        .drop("file_text", "first_line", "line_index")
    )


def _assemble_split_lines(
    files_df: DataFrame, split_lines_df: DataFrame, layout: Layout
) -> DataFrame:
    """Add line numbers and header validation results to lines read in input splits.

    The lines are materialized first, because a second scan could split the files differently.
    """
    split_key = ["file_path", "split_start"]
    line_columns = {
        "line": _strip_carriage_return(F.col("line")),
        "position": F.monotonically_increasing_id(),
    }
    lines_df = materialize(split_lines_df.withColumns(line_columns))
    running_window = Window.partitionBy("file_path").orderBy("split_start")
    preceding_line_count = F.sum(F.count("*")).over(running_window) - F.count("*")
    splits_df = lines_df.groupBy(*split_key).agg(
        (preceding_line_count + 1 - F.min("position")).alias("to_line_no"),
        F.first(F.min_by("line", "position")).over(running_window).alias("first_line"),
    )
    splits_df = (
        files_df.select(*_FILE_COLUMNS)
        .join(splits_df, "file_path", "left")
        .fillna({"first_line": ""})
    )
    splits_df = materialize(layout.inspect_files(splits_df).drop("first_line"))

    file_columns = splits_df.drop("split_start", "to_line_no").columns
    line_no = (F.col("position") + F.col("to_line_no")).alias("line_no")
    empty_files_df = splits_df.where(F.isnull("split_start")).select(
        *file_columns, F.lit(1), F.lit("")
    )
    return (
        lines_df.join(splits_df, split_key)
        .select(*file_columns, line_no, "line")
        .union(empty_files_df)
    )


def _validate_lines(lines_df: DataFrame, layout: Layout) -> Delivery:
    line_no = F.col("line_no")
    has_text = F.col("line") != ""
    is_record = (line_no > layout.header_lines) & has_text
    reject_reason = F.coalesce(
        "file_problem", F.when(is_record, F.col("record_problem"))
    )
    defines_columns = F.isnull("problem") & (
        line_no == 1 if layout.header_lines else is_record
    )
    return Delivery(
        layout.read_lines(lines_df.where(has_text | (line_no == 1)))
        .withColumn("problem", reject_reason)
        .withColumn("added_names", F.when(defines_columns, F.col("added_names")))
        .withColumn("is_loaded", is_record & F.isnull("problem"))
        .withColumn("record", F.when(F.col("is_loaded"), F.col("record")))
    )
