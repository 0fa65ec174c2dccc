"""Dealing the messages of a topic anew, so that each key has one partition of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.payload import decode, message_key
from airtally.functions.timeparts import time_bucket
from airtally.operators.offsets import stored_offsets
from airtally.schemas import COUNT_KEY
from airtally.settings import ensure_checkpoint_dir


def rekeyed_messages(messages: DataFrame, partitions: int, bucket_seconds: int = 60) -> DataFrame:
    """Valid messages with their ``key``, ``new_partition`` and ``new_offset``.

    All messages of a key come to one of ``partitions``, where offsets run from 0 by time, then
    old partition and offset. Malformed messages are left out.

    Messages are numbered within spans of ``bucket_seconds``, and each span starts after the
    messages before it, so no task sorts a whole partition.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    keyed = decode(messages).where("valid").withColumn("key", message_key(*COUNT_KEY).cast("binary")).select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key", "value",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("new_partition"),
        time_bucket("timestamp", bucket_seconds).alias("span"),
    )
    span = ["new_partition", "span"]
    in_span = Window.partitionBy(*span).orderBy("timestamp", "partition", "offset")
    placed = keyed.withColumn("place", F.row_number().over(in_span)).checkpoint()  # payloads are parsed once
    earlier = Window.partitionBy("new_partition").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*span).agg(F.max("place").alias("size"))
    before = sizes.select(*span, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    # Sorted and merged: neither the messages nor a long history of spans fits one process.
    return placed.join(before.hint("merge"), span).withColumn("new_offset", F.col("before") + F.col("place") - 1).drop(
        "span", "place", "before"
    )


def rekeyed_starts(moved: DataFrame, ledger: DataFrame) -> DataFrame:
    """First offset to read in each new partition for every consumer that the ledger knows on the
    old topic: its first unread message there, else the end."""
    stored = stored_offsets(ledger).withColumnRenamed("offset", "read_to")  # a row for each stored position
    consumers = stored.select("consumer", "topic").distinct()
    unread = F.col("read_to").isNull() | (F.col("offset") > F.col("read_to"))
    return moved.select("topic", "partition", "offset", "new_partition", "new_offset").join(consumers, "topic").join(
        stored, ["consumer", "topic", "partition"], "left"
    ).groupBy("consumer", "new_partition").agg(
        F.coalesce(F.min(F.when(unread, F.col("new_offset"))), F.max("new_offset") + 1).alias("start")
    )
