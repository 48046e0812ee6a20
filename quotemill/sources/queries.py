"""Load and inspect a dataset's archived deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feed import RAW_COLUMNS, RAW_FIELDS
from quotemill.operators.reshape import (
    split_at_median_time,
    create_local_dataframe,
    union_all,
)
from quotemill.parallel import run_in_parallel
from quotemill.sources.any_csv import CELL_SCHEMA, unpivot_cells, load_typed
from quotemill.sources.archive import read_archived, subfolder, unpack
from quotemill.sources.configured import Source, load_sources, sources_from_table
from quotemill.sources.dataset import read_table
from quotemill.sources.delivery import Delivery, read_delivery
from quotemill.sources.inspection import column_types, layout_drift, rejection_summary
from quotemill.sources.landing import Landing, delivery_days
from quotemill.sources.layouts import STANDARD_CSV, ANY_COLUMNS, BY_FORMAT, Layout
from quotemill.sources.loader import Loader, describe_extras, with_load_timestamp
from quotemill.storage.scratch import materialize, new_folder
from quotemill.storage.warehouse import Warehouse


def deliver_inbound_files(spark: SparkSession, dataset: str) -> str:
    """Unpack the dataset's inbound_files into a new landing folder and return its path."""
    landing_path = new_folder(spark, "landing")
    unpack(read_table(spark, dataset, "inbound_files"), landing_path, label="folder")
    return landing_path


def deliver_to_sources(spark: SparkSession, dataset: str) -> list[Source]:
    """Unpack the dataset's inbound_files and return its load_sources with resolved folder paths."""
    landing_path = deliver_inbound_files(spark, dataset)
    return [
        source._replace(
            folder=(
                None
                if source.folder is None
                else subfolder(landing_path, source.folder)
            )
        )
        for source in sources_from_table(read_table(spark, dataset, "load_sources"))
    ]


def load_inbound_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the inbound CSV files in two batches by arrival time and return the raw table.

    The earlier batch creates the table and the later batch is appended to it.
    """
    landing = Landing(spark, deliver_inbound_files(spark, dataset))
    batches = split_at_median_time(_materialize_file_list(landing), "received_at")
    raw_df = _load_sequentially(
        spark, landing, [(files_df, STANDARD_CSV) for files_df in batches]
    )
    return raw_df.select(*RAW_COLUMNS)


def load_configured_sources(spark: SparkSession, dataset: str) -> DataFrame:
    """Load each source in load_sources into its target table and return the load report."""
    return load_sources(Warehouse.scratch(spark), deliver_to_sources(spark, dataset))


def load_any_csv(spark: SparkSession, dataset: str) -> DataFrame:
    """Load each other_files folder into a typed table in daily batches; return one row per cell."""
    archive_df = read_table(spark, dataset, "other_files")
    warehouse = Warehouse.scratch(spark)
    landing_path = new_folder(spark, "landing")
    unpack(archive_df, landing_path, label="folder")

    def load_folder(index: int, folder: str) -> DataFrame:
        landing = Landing(spark, subfolder(landing_path, folder))
        loader = Loader(warehouse, f"raw.folder_{index}")
        files_df = _materialize_file_list(landing)
        for day in delivery_days(files_df):
            daily_files_df = files_df.where(F.to_date("received_at") == day)
            load_typed(loader, read_delivery(landing, daily_files_df, ANY_COLUMNS))
        return unpivot_cells(loader.raw.read()).withColumn("folder", F.lit(folder))

    folders = sorted(archive_df.select("folder").distinct().collect())
    load_tasks = [
        partial(load_folder, index, folder) for index, (folder,) in enumerate(folders)
    ]
    empty_df = create_local_dataframe(spark, [], f"folder string, {CELL_SCHEMA}")
    return union_all([empty_df, *run_in_parallel(spark, load_tasks)])


def load_changed_layouts(spark: SparkSession, dataset: str) -> DataFrame:
    """Load CSV files with varying layouts by column name into a raw table with schema evolution."""
    landing = _deliver_variant_files(spark, dataset, ["csv"])
    batches = split_at_median_time(_materialize_file_list(landing), "received_at")
    deliveries = [(files_df, BY_FORMAT["csv"]) for files_df in batches]
    raw_df = _load_sequentially(spark, landing, deliveries, add_columns=True)
    extra_fields = describe_extras("extras").alias("extra_fields")
    return raw_df.select(
        "file_id", "line_no", *RAW_FIELDS, extra_fields, "load_timestamp"
    )


def load_other_formats(spark: SparkSession, dataset: str) -> DataFrame:
    """Load TSV and JSON Lines files into a single raw table with the feed schema."""
    formats = ["tsv", "jsonl"]
    landing = _deliver_variant_files(spark, dataset, formats)
    files_df = _materialize_file_list(landing)
    deliveries = [
        (files_df.where(files_df["file_path"].endswith(fmt)), BY_FORMAT[fmt])
        for fmt in formats
    ]
    raw_df = _load_sequentially(spark, landing, deliveries)
    return raw_df.select("file_id", "line_no", *RAW_COLUMNS)


def layout_drift_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report how each delimited variant file's header differs from the standard layout."""
    return layout_drift(read_table(spark, dataset, "variant_files"))


def infer_column_types(spark: SparkSession, dataset: str) -> DataFrame:
    """Infer the type of each column in each CSV variant file from all of its values."""
    archive_df = read_table(spark, dataset, "variant_files").where(
        "file_format = 'csv'"
    )
    return column_types(read_archived(archive_df, BY_FORMAT["csv"]))


def rejected_deliveries(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize the inbound files and lines that a load would reject, by day and reason."""
    delivery = read_archived(read_table(spark, dataset, "inbound_files"), STANDARD_CSV)
    return rejection_summary(delivery.rejected())


def _deliver_variant_files(
    spark: SparkSession, dataset: str, formats: list[str]
) -> Landing:
    landing_path = new_folder(spark, "landing")
    archive_df = read_table(spark, dataset, "variant_files")
    filtered_df = archive_df.where(F.col("file_format").isin(formats))
    unpack(filtered_df, landing_path, label="file_format")
    return Landing(spark, landing_path)


def _materialize_file_list(landing: Landing) -> DataFrame:
    return materialize(with_load_timestamp(landing.files()))


def _load_sequentially(
    spark: SparkSession,
    landing: Landing,
    deliveries: list[tuple[DataFrame, Layout]],
    add_columns: bool = False,
) -> DataFrame:
    loader = Loader(Warehouse.scratch(spark))

    def prepare_delivery(files_df: DataFrame, layout: Layout) -> Delivery:
        return loader.prepare(read_delivery(landing, files_df, layout))

    for delivery in run_in_parallel(
        spark, [partial(prepare_delivery, *delivery) for delivery in deliveries]
    ):
        loader.load(delivery, add_columns=add_columns)
    return loader.raw.read()
