"""A table writer for batch and streaming jobs that shows a batch whole or not at all.

``df.write.format("atomic_table")`` and ``df.writeStream.format("atomic_table")`` take the
options ``path`` and, for batch jobs, ``batch``, the name of what is written. Tasks write
Parquet files of their own. Only when all of them are done does one small commit file name
them, and :func:`read_atomic_table` reads the files of each batch's newest commit. So a failed
batch leaves no rows (at most files that no commit names), and a repeated batch takes the place
of its first writing.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from airtally.settings import make_folder

FORMAT = "atomic_table"
_COMMIT = "batch string, number bigint, files array<string>"


@dataclass
class Written(WriterCommitMessage):
    """The file that one task wrote, or nothing."""

    file: str | None


class _Files:
    """Writing, committing and taking back the files of one batch."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def _write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        filesystem, base = pafs.FileSystem.from_uri(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        try:
            for batch in batches:
                if writer is None:
                    filesystem.create_dir(f"{base}/data", recursive=True)
                    writer = pq.ParquetWriter(f"{base}/data/{name}", batch.schema, filesystem=filesystem)
                writer.write_batch(batch)
        finally:
            if writer is not None:
                writer.close()
        return Written(None if writer is None else name)

    def _commit(self, messages: list[Written | None], batch: str) -> None:
        filesystem, base = pafs.FileSystem.from_uri(self.path)
        filesystem.create_dir(f"{base}/commits", recursive=True)
        files = [message.file for message in messages if message is not None and message.file]
        record = json.dumps({"batch": batch, "number": time.time_ns(), "files": files})
        name = uuid.uuid4().hex
        # Spark skips names with a leading underscore, so the commit appears with its final name.
        with filesystem.open_output_stream(f"{base}/commits/_{name}") as out:
            out.write(record.encode())
        filesystem.move(f"{base}/commits/_{name}", f"{base}/commits/{name}.json")

    def _take_back(self, messages: list[Written | None]) -> None:
        """Delete the files that this batch's finished tasks wrote."""
        filesystem, base = pafs.FileSystem.from_uri(self.path)
        for message in messages:
            if message is not None and message.file:
                filesystem.delete_file(f"{base}/data/{message.file}")


class AtomicBatchWriter(_Files, DataSourceArrowWriter):
    """Writes the rows of one batch job."""

    def __init__(self, path: str, batch: str) -> None:
        super().__init__(path)
        self.batch = batch

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        return self._write(iterator)

    def commit(self, messages: list[Written | None]) -> None:
        self._commit(messages, self.batch)

    def abort(self, messages: list[Written | None]) -> None:
        self._take_back(messages)


class AtomicStreamWriter(_Files, DataSourceStreamArrowWriter):
    """Writes micro-batches; ``name`` tells queries that write to the same table apart."""

    def __init__(self, path: str, name: str) -> None:
        super().__init__(path)
        self.name = name

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        return self._write(iterator)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self._commit(messages, f"{self.name}-{batchId}")

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        self._take_back(messages)


class AtomicTable(DataSource):
    """The data source behind ``format("atomic_table")``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> AtomicBatchWriter:
        if overwrite:
            raise ValueError("an atomic table is only appended to; write a batch again under its name to replace it")
        return AtomicBatchWriter(self.options["path"], self.options.get("batch") or uuid.uuid4().hex)

    def streamWriter(self, schema: StructType, overwrite: bool) -> AtomicStreamWriter:
        # A query with a new checkpoint counts its batches from 0 again and needs a name of its own.
        return AtomicStreamWriter(self.options["path"], self.options["query"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    spark.dataSource.register(AtomicTable)


def write_atomically(rows: DataFrame, path: str, batch: str) -> None:
    """Write ``rows`` as the batch of that name, in place of an earlier writing of it."""
    register(rows.sparkSession)
    rows.write.format(FORMAT).option("path", path).option("batch", batch).mode("append").save()


def read_atomic_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows of the table's complete batches, read as plain Parquet files."""
    commits = spark.read.schema(_COMMIT).json(make_folder(spark, f"{path.rstrip('/')}/commits"))
    newest = commits.groupBy("batch").agg(F.max(F.struct("number", "files")).alias("c"))
    files = [row["file"] for row in newest.select(F.explode("c.files").alias("file")).collect()]
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/data/{file}" for file in files])
