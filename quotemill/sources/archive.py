"""The delivery archive: a table with one row per file, holding its full text."""

import hashlib
import re
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.sources.delivery import Delivery, read_texts
from quotemill.sources.landing import timestamped_file_name
from quotemill.sources.layouts import Layout
from quotemill.storage.files import FileSystem


def read_archived(archive_df: DataFrame, layout: Layout) -> Delivery:
    """Read archived files in place, for reports that do not load any data."""
    files_df = archive_df.withColumnsRenamed(
        {"file_name": "file_path", "received_at": "load_timestamp"}
    )
    return read_texts(files_df, layout)


def subfolder(landing_dir: str, label: str) -> str:
    """Return the ``unpack`` folder for a label, hashed to keep untrusted data out of paths."""
    return f"{landing_dir}/{hashlib.sha256(label.encode()).hexdigest()}"


def unpack(archive_df: DataFrame, landing_dir: str, label: str) -> None:
    """Restore archived files, byte for byte, to one ``subfolder`` per value of ``label``.

    Executors write each file to a temporary path and then rename it, so task retries are
    idempotent. Spark has no raw binary writer, so writes go through PyArrow, which uses its own
    credentials. If PyArrow cannot access the folder, ``OSError`` is raised before any task starts.
    """
    target = FileSystem(archive_df.sparkSession, landing_dir)
    target.make_folder(target.root)
    uri = re.sub("^s3a:", "s3:", target.root.removeprefix("file:"))
    arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    if arrow_fs.get_file_info(root).type != pyarrow.fs.FileType.Directory:
        raise OSError(
            f"PyArrow cannot see {target.root}; give it the access that Spark has"
        )

    def write_files(batches):
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["folder"].unique():
                arrow_fs.create_dir(f"{root}/{folder}")
            for folder, name, content in zip(*batch.columns):
                temp_path = f"{root}/{folder}/.{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                arrow_fs.move(temp_path, f"{root}/{folder}/{name}")
            yield batch.select(["name"])

    extension = (
        F.col("file_format") if "file_format" in archive_df.columns else F.lit("csv")
    )
    files_df = archive_df.select(
        F.sha2(label, 256).alias("folder"),
        timestamped_file_name(
            F.col("received_at"), F.col("file_id"), F.url_encode(extension)
        ).alias("name"),
        F.col("file_text").cast("binary").alias("content"),
    )
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
