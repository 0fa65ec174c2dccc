"""The versioned serving table and the offset ledger: append-only Parquet, or tables behind a connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.schemas import LEDGER_SCHEMA, SERVING_SCHEMA

SERVING_COLUMNS = [f.name for f in SERVING_SCHEMA.fields]
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stored(
    spark: SparkSession, paths: tuple[str, ...], schema: StructType, fmt: str, options: dict[str, str] | None
) -> DataFrame:
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "parquet":  # a connector brings the schema of its table
        # Folder names (batches, queries) are no columns of the table.
        reader = reader.schema(schema).option("recursiveFileLookup", "true")
    frames = [reader.load(p) for p in paths] or [reader.load()]
    return _union([f.select(*schema.names) for f in frames])


def read_serving(
    spark: SparkSession, *paths: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """All appended rows of a serving table, possibly spread over several folders (each
    read on its own, so differently laid out folders can be combined). Another ``fmt``
    reads through that connector, whose ``options`` may name the table instead of a path."""
    return _stored(spark, paths, SERVING_SCHEMA, fmt, options)


def read_ledger(
    spark: SparkSession, *paths: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """All appended rows of an offset ledger; ``fmt`` and ``options`` as in :func:`read_serving`.

    A missing or unreadable ledger raises; callers decide what an empty one means.
    """
    return _stored(spark, paths, LEDGER_SCHEMA, fmt, options)
