"""A row-by-row keyed writer for ``DataStreamWriter.foreach``.

Each task opens one file per (partition, epoch) in the table folder and writes every
row as one JSON line with a version taken from its message position, so values travel
as data (quotes, apostrophes and accents need no escaping rules of a query language)
and a key's current value is its row with the highest version. A retried task
rewrites its own file. The folder is opened through Arrow's file systems, so a local
path or a shared-storage URI (``hdfs://``, ``s3://``) both work.
"""

from __future__ import annotations

import json

from pyarrow import fs as pafs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.serving import current_counts, message_version
from airtally.schemas import SERVING_SCHEMA


# Text form of ``written_at``: UTC with microseconds, read back by the same pattern.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class KeyedRowWriter:
    """``foreach`` writer of (radio, title, artist, count) rows versioned by message
    position ``version``."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._out = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        filesystem, base = pafs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(base, recursive=True)
        self._out = filesystem.open_output_stream(f"{base}/part-{epoch_id:08d}-{partition_id:05d}.jsonl")
        return True

    def process(self, row) -> None:
        record = {
            "radio": row["radio"],
            "title": row["title"],
            "artist": row["artist"],
            "count": row["count"],
            "version": row["version"],
            "written_at": row["written_at"],
        }
        self._out.write((json.dumps(record, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self._out is not None:
            self._out.close()
        if error is not None:
            raise error


def read_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows the writer stored, under the serving table's schema."""
    return spark.read.schema(SERVING_SCHEMA).option("timestampFormat", TIMESTAMP_TEXT).json(folder)


def keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table the writer maintains: the current count of every key."""
    return current_counts(read_keyed_rows(spark, folder))


def rows_for_writer(valid: DataFrame, generation: int = 1) -> DataFrame:
    """Valid messages as rows for :class:`KeyedRowWriter`."""
    return valid.select(
        "radio", "title", "artist", "count",
        message_version("offset", "partition", generation).alias("version"),
        F.date_format(F.current_timestamp(), TIMESTAMP_TEXT).alias("written_at"),
    )
