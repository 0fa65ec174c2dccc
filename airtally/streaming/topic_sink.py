"""Publishing a changelog: messages for a Kafka topic, or appended to a folder.

Messages in a folder have the columns that a topic reader delivers. All messages of a batch have
the same position, and each batch takes the next one: a key has at most one message in each
batch, so a higher position is always newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.payload import message_key
from airtally.settings import is_complete, make_folder
from airtally.sources.topic import ENVELOPE_COLUMNS


def keyed_messages(changes: DataFrame, key_fields: list[str], value: Column) -> DataFrame:
    """Messages for changed rows: key text and JSON value."""
    return changes.select(message_key(*key_fields).cast("binary").alias("key"), value.cast("binary").alias("value"))


def envelope(changes: DataFrame, topic: str, position: Column, key_fields: list[str], value: Column) -> DataFrame:
    """Messages for changed rows with the columns that a topic reader delivers."""
    return keyed_messages(changes, key_fields, value).select(
        "key", "value",
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        position.cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*ENVELOPE_COLUMNS)


def next_position(spark: SparkSession, folder: str) -> int:
    """One after the newest message in a topic folder, 0 if there is none."""
    data = make_folder(spark, f"{folder.rstrip('/')}/data")
    newest = spark.read.schema("offset bigint").option("recursiveFileLookup", "true").parquet(data).agg(F.max("offset"))
    newest = newest.first()[0]
    return 0 if newest is None else newest + 1


def publish(changes: DataFrame, folder: str, topic: str, key_fields: list[str], value: Column) -> None:
    """Append one batch of messages to a topic folder, one position after its newest message.

    For batch jobs, one at a time; a streaming query uses :class:`FolderTopicWriter`.
    """
    position = next_position(changes.sparkSession, folder)
    envelope(changes, topic, F.lit(position), key_fields, value).write.mode("append").parquet(
        f"{folder.rstrip('/')}/data/batch_id={position}"
    )


class FolderTopicWriter:
    """``foreachBatch`` writer appending one micro-batch of messages to a topic folder.

    Each batch goes to ``data/batch_id=N``, where N counts from ``first``. A repeated batch that was
    already written to its end is left alone, so that consumers do not see its messages twice.
    """

    def __init__(self, folder: str, topic: str, key_fields: list[str], value: Column, first: int = 0):
        self.folder = folder.rstrip("/")
        self.topic = topic
        self.key_fields = key_fields
        self.value = value
        self.first = first

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        position = self.first + batch_id
        target = f"{self.folder}/data/batch_id={position}"
        if is_complete(changes.sparkSession, target):
            return
        messages = envelope(changes, self.topic, F.lit(position), self.key_fields, self.value)
        messages.write.mode("overwrite").parquet(target)
