"""The running-count producer: plays in, a changelog of cumulative counts out.

Per (radio, artist, title) of one artist the count over all time is kept as streaming
aggregate state (never expiring: the changelog is a running total). Each micro-batch
publishes one message per key it touched, carrying the key's new total as
``{"radio":R,"artist":A,"title":T,"count":N}``. The result does not depend on how
input files are split into micro-batches: the last message of each key holds its
total over all input.

Without its checkpoint the producer goes on from the counts that its topic folder holds. It must
then be given only plays that it has not counted yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.payload import decode, encode_counts
from airtally.operators.counts import count_by_key, keep_artist
from airtally.schemas import COUNT_KEY, DEFAULT_TOPIC
from airtally.settings import ensure_checkpoint_dir, is_file
from airtally.sources.plays import stream_plays
from airtally.sources.topic import read_topic
from airtally.streaming.consumers import first_starts
from airtally.streaming.topic_sink import FolderTopicWriter, keyed_messages, next_position


def running_counts(plays: DataFrame, artist: str) -> DataFrame:
    """Running play counts per key of one artist; on a stream, the aggregate state."""
    return count_by_key(keep_artist(plays, artist))


def published_counts(spark: SparkSession, topic_folder: str, before: int | None = None) -> DataFrame:
    """The last message of every key in a producer's topic folder, decoded; with ``before``, of
    those at lower positions.

    Positions rise with each batch, and a key has at most one message in a batch. Keys may
    hold nulls (their JSON omits them).
    """
    msgs = read_topic(spark, f"{topic_folder}/data")
    if before is not None:
        msgs = msgs.where(F.col("offset") < before)
    decoded = decode(msgs).where("parse_ok")
    newest = F.max(F.struct("offset", "count", F.col("value").cast("string").alias("text"))).alias("m")
    return decoded.groupBy("radio", "artist", "title").agg(newest).select(
        "radio", "artist", "title", F.col("m.count").alias("count"), F.col("m.text").alias("value")
    )


def add_counts(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """``changes`` with the ``earlier`` count of each key added to its own."""
    same = F.lit(True)
    for column in COUNT_KEY:  # nulls form keys of their own
        same = same & F.col(f"c.{column}").eqNullSafe(F.col(f"e.{column}"))
    total = F.col("c.count") + F.coalesce("e.count", F.lit(0))
    return changes.alias("c").join(earlier.alias("e"), same, "left").select(
        *[f"c.{column}" for column in COUNT_KEY], total.alias("count")
    )


class ContinuedTopicWriter(FolderTopicWriter):
    """Publishes counts that go on from those in the topic when ``checkpoint`` was first used."""

    def __init__(self, spark: SparkSession, folder: str, topic: str, checkpoint: str) -> None:
        # A checkpoint in use that keeps no position began with the topic.
        position = 0 if is_file(spark, f"{checkpoint}/metadata") else next_position(spark, folder)
        start = spark.range(1).select(
            F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.lit(position).cast("bigint").alias("start")
        )
        first = first_starts(start, f"{checkpoint.rstrip('/')}/first-position").first()["start"]
        super().__init__(folder, topic, COUNT_KEY, encode_counts(), first)
        self.earlier = None
        if first:
            ensure_checkpoint_dir(spark)
            self.earlier = published_counts(spark, folder, before=first).select(*COUNT_KEY, "count").checkpoint()

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        super().__call__(changes if self.earlier is None else add_counts(changes, self.earlier), batch_id)


def start_producer(
    spark: SparkSession,
    plays_path: str,
    checkpoint: str,
    artist: str,
    topic_folder: str | None = None,
    topic: str = DEFAULT_TOPIC,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    kafka_options: dict[str, str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the producer; messages go to ``topic_folder`` or, with ``kafka_options``,
    to the Kafka topic. The checkpoint holds progress and the counts; with Kafka, counts start
    from 0 without it."""
    counts = running_counts(stream_plays(spark, plays_path, max_files_per_trigger), artist)
    if kafka_options is not None:
        out = keyed_messages(counts, COUNT_KEY, encode_counts())
    else:
        out = counts
    writer = out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if kafka_options is not None:
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        return writer.format("kafka").option("topic", topic).start()
    return writer.foreachBatch(ContinuedTopicWriter(spark, topic_folder, topic, checkpoint)).start()
