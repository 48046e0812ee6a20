"""Incremental discovery of unprocessed files in a landing folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.joins import anti_join
from quotemill.sources.landing import FILE_KEY, MAX_WHOLE_FILE_BYTES, Landing


class Inbox:
    """A landing folder snapshot that excludes processed files (``taken``) and ``closed`` folders.

    ``waiting`` holds the pending files. The ``closed`` attribute also includes sealed folders with
    no pending files; the job persists it for its next poll.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taken: DataFrame | None,
        closed: Collection[str] = (),
        largest_whole: int = MAX_WHOLE_FILE_BYTES,
    ):
        self.landing = Landing(spark, folder, largest_whole, closed)
        # Check _SUCCESS markers first, so the listing includes every file written before them.
        completed_folders = self.landing.sealed_folders()
        files_df = self.landing.files()
        self.waiting = (
            files_df if taken is None else anti_join(files_df, taken, FILE_KEY)
        )
        if completed_folders:
            folder_name = self.landing.folder_name()
            pending_folders_df = (
                self.waiting.where(folder_name.isin(completed_folders))
                .select(folder_name)
                .distinct()
            )
            completed_folders -= {name for (name,) in pending_folders_df.collect()}
        self.closed = sorted({*closed, *completed_folders})
