"""What the corpus operators share: intermediate tables and text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.settings import run_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Text bytes that one numpy step handles at once; a longer document makes a step of its own.
STEP_BYTES = 2 << 20

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every document; a null text counts as empty. Rows without
    a ``doc_id`` cannot be reported on and take no part."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Scratch:
    """Intermediate tables of one job, written to the shared folder and read again.

    A written table cuts the lineage, survives lost executors and lets the shuffle files
    behind it go as soon as it is complete.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = run_folder(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        finally:
            self.spark.conf.set(_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and that nothing will read again."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary column without nulls, as views."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return at - at[0], raw[at[0] : at[-1]]


def steps(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``STEP_BYTES`` of text, so that working arrays stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at, _ = utf8(batch.column(text))
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(at, at[first] + STEP_BYTES, side="right")) - 1
            end = min(max(end, first + 1), batch.num_rows)
            yield batch.slice(first, end - first)
            first = end


def binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over ``data``, cut at ``offsets``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())
