"""Plays as a bounded table or as a stream of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.schemas import PLAY_SCHEMA
from airtally.settings import is_file


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """Read plays under the declared schema, never an inferred one.

    Columns come out in declared order with declared types; a declared column that a
    file lacks reads as null. Filters and projections applied later reach the Parquet
    scan as pushed filters and a pruned read schema.
    """
    return spark.read.schema(PLAY_SCHEMA).parquet(path)


def _stream_location(spark: SparkSession, path: str) -> tuple[str, dict]:
    """A file stream needs a folder; a single file is streamed through a name filter."""
    stripped = path.rstrip("/")
    if is_file(spark, stripped):
        folder, _, name = stripped.rpartition("/")
        return folder, {"pathGlobFilter": name}
    return stripped, {}


def stream_plays(
    spark: SparkSession, path: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read plays as a stream: every new file in the folder is new data.

    At most ``max_files_per_trigger`` files enter one micro-batch, oldest first.
    """
    folder, extra = _stream_location(spark, path)
    reader = (
        spark.readStream.schema(PLAY_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
    )
    for k, v in extra.items():
        reader = reader.option(k, v)
    return reader.parquet(folder)
