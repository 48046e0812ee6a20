"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotemill.storage.files import NO_SUCCESS_MARKER, FileSystem

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active ``workspace``, or else in the checkpoint directory."""
    parent_dir = _workspace.get() or f"{get_checkpoint_dir(spark)}/quotemill"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps can prune columns and plan
    joins from accurate size statistics.
    """
    spark = df.sparkSession
    path = new_folder(spark, "rows")
    df.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    Intended for jobs that write their results to a warehouse. A DataFrame used after the block
    must not depend on anything materialized inside it.
    """
    with FileSystem(
        spark, f"{get_checkpoint_dir(spark)}/quotemill"
    ).temporary_folder() as temp_dir:
        token = _workspace.set(temp_dir)
        try:
            yield
        finally:
            _workspace.reset(token)
