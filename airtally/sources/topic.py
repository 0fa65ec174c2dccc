"""The changelog topic, read from a message broker or from archived Parquet messages.

A topic reader delivers the envelope ``key, value, topic, partition, offset, timestamp,
timestampType``. With a Kafka connector on the classpath ``format="kafka"`` subscribes
to the topic; without one, the same columns are read from Parquet files holding
archived messages, which is how the jobs run in this repository.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.schemas import ENVELOPE_SCHEMA
from airtally.sources.plays import _stream_location

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. ``options`` reach Spark's source and sink (security, for example)."""

    bootstrap_servers: str
    name: str
    partitions: int
    options: dict[str, str] = field(default_factory=dict)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribing to ``topic``.

    ``starting_offsets`` is ``earliest`` or the JSON text built by
    ``airtally.operators.offsets.resume_positions``. It applies only when the query has
    no checkpoint yet; a checkpoint always takes precedence.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Archived topic messages as a bounded table with the envelope columns."""
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def stream_topic(
    spark: SparkSession,
    path: str | None = None,
    topic: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Topic messages as a stream with the envelope columns.

    ``fmt="kafka"`` reads from a broker with ``options`` (see :func:`kafka_options`).
    Otherwise new Parquet files of archived messages under ``path`` are new data, at most
    ``max_files_per_trigger`` of them in one micro-batch.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    folder, extra = _stream_location(spark, path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in {**extra, **(options or {})}.items():
        reader = reader.option(k, v)
    df = reader.parquet(folder).select(*ENVELOPE_COLUMNS)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df
