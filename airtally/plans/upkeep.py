"""Upkeep of the serving table and the topic: nightly corrections, recovery and moves.

Stored tables are never changed in place. Jobs append to them or write new ones, in folders that
the caller names or in a new folder of the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.names import fold_name, is_named
from airtally.functions.payload import encode_counts
from airtally.operators import messages, offsets, rekey, serving
from airtally.operators.counts import count_by_key
from airtally.operators.quality import dealt_plays
from airtally.schemas import COUNT_KEY, DEFAULT_CONSUMER, DEFAULT_TOPIC, LEDGER_SCHEMA, PLAY_COLUMNS, SERVING_KEY
from airtally.settings import ensure_checkpoint_dir, run_folder, table_path
from airtally.sources import read_ledger, read_plays, read_serving, read_topic
from airtally.streaming.topic_sink import publish


def _complete() -> Column:
    """Whether a play has all that counting needs."""
    return F.col("timestamp").isNotNull() & is_named("radio") & is_named("artist") & is_named("title")


def clean_counts(plays: DataFrame) -> DataFrame:
    """Plays per radio, artist and title, from complete plays alone.

    Repeated rows count once, and all spellings of an artist under the most frequent one.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    raw = count_by_key(dealt_plays(plays).where(_complete()).select(*PLAY_COLUMNS).distinct()).checkpoint()
    spelled = raw.groupBy("artist").agg(F.sum("count").alias("n")).withColumn("folded", fold_name("artist"))
    usual = spelled.groupBy("folded").agg(F.min(F.struct(-F.col("n"), F.col("artist").alias("name")))["name"].alias("name"))
    names = spelled.join(usual, "folded").select("artist", "name")
    return raw.join(names, "artist").groupBy("radio", F.col("name").alias("artist"), "title").agg(
        F.sum("count").alias("count")
    )


def correct_counts(plays: DataFrame, table: DataFrame, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Correct the serving ``table`` where it differs from a recount of all plays.

    Returns each corrected key with ``old_count`` and ``new_count``, 0 where there is none.
    Under ``folder`` go ``quarantine`` (plays that are not complete), ``corrections`` (this
    result), ``serving`` (rows to read together with the table) and ``topic`` (a message for
    each new count). A corrected row is the next version of its key: it replaces the current row,
    and what the live stream writes later replaces it.
    """
    spark = plays.sparkSession
    plays.where(~_complete()).write.parquet(f"{folder}/quarantine")
    old = serving.current_rows(table).select(*SERVING_KEY, F.col("count").alias("old_count"), "version")
    new = clean_counts(plays).withColumnRenamed("count", "new_count")
    both = new.join(old, SERVING_KEY, "full").fillna(0, ["old_count", "new_count", "version"])
    both.where("old_count != new_count").select(*COUNT_KEY, "old_count", "new_count", "version").write.parquet(
        f"{folder}/corrections"
    )
    corrections = spark.read.parquet(f"{folder}/corrections")
    corrections.select(
        *SERVING_KEY, F.col("new_count").alias("count"), (F.col("version") + 1).alias("version"),
        F.current_timestamp().alias("written_at"),
    ).write.parquet(f"{folder}/serving")
    publish(
        corrections.select(*COUNT_KEY, F.col("new_count").alias("count")), f"{folder}/topic", topic, COUNT_KEY, encode_counts()
    )
    return corrections.drop("version")


def recover_table(
    table: DataFrame, ledger: DataFrame, topic_messages: DataFrame, before: dt.datetime, consumer: str, topic: str, folder: str
) -> DataFrame:
    """A new serving table in ``folder/serving`` without anything written at or after ``before``.

    It holds the current rows of that time, as version 0, so that every message wins over them.
    The messages of ``topic`` that ``consumer`` had not stored as read by then are replayed.
    ``folder/ledger`` gets their offsets, so that the consumer continues after them.
    """
    cut = F.lit(before)
    kept = serving.current_rows(table.where(F.col("written_at") < cut))
    kept.withColumn("version", F.lit(0).cast("bigint")).write.parquet(f"{folder}/serving/kept")
    generation = offsets.topic_generation(ledger, topic)
    starts = offsets.start_offsets(ledger.where(F.col("committed_at") < cut), consumer, topic, generation=generation)
    replayed = offsets.messages_from(topic_messages.where(F.col("topic") == topic), starts)
    newest = messages.latest_per_key(messages.valid_messages(replayed))
    serving.upsert_rows(newest, generation=generation).write.parquet(f"{folder}/serving/replayed")
    batch = ledger.where(F.col("consumer") == consumer).agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    offsets.batch_offsets(replayed, consumer, batch, generation).write.parquet(f"{folder}/ledger")
    return read_serving(table.sparkSession, f"{folder}/serving")


def move_topic(
    topic_messages: DataFrame, ledger: DataFrame, topic: str, new_topic: str, partitions: int, folder: str
) -> DataFrame:
    """Write the valid messages of ``topic`` as ``new_topic``, each key in one partition.

    ``folder/topic`` holds the new messages and, beside the envelope, the partition and offset
    each had (``old_partition``, ``old_offset``). ``folder/ledger`` holds a position in the new
    topic for every consumer, from which it misses nothing; it may read some messages again.
    """
    spark = topic_messages.sparkSession
    moved = rekey.rekeyed_messages(topic_messages.where(F.col("topic") == topic), partitions)
    moved.select(
        "key", "value", F.lit(new_topic).alias("topic"), F.col("new_partition").alias("partition"),
        F.col("new_offset").alias("offset"), "timestamp", "timestampType",
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
    ).write.parquet(f"{folder}/topic")
    moved = spark.read.parquet(f"{folder}/topic").select(
        F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"), "key", "value",
    )
    starts = rekey.rekeyed_starts(moved.withColumn("topic", F.lit(topic)), ledger.where(F.col("topic") == topic))
    # A ledger holds the last offset read, -1 before the first message.
    starts.select(
        "consumer", F.lit(new_topic).alias("topic"), F.col("new_partition").alias("partition"),
        (F.col("start") - 1).alias("offset"), F.lit(0).cast("bigint").alias("batch_id"),
        F.current_timestamp().alias("committed_at"),
    ).select(*LEDGER_SCHEMA.names).write.parquet(f"{folder}/ledger")
    return moved


def nightly_count_correction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recount all stored plays and correct the serving table; see :func:`correct_counts`."""
    return correct_counts(
        read_plays(spark, table_path(data_dir, "plays")), read_serving(spark, table_path(data_dir, "serving_counts")),
        out_dir or run_folder(spark, "nightly_count_correction"),
    )


def serving_point_in_time_recovery(
    spark: SparkSession, data_dir: str, before: str = "2025-03-17 00:00:00", consumer: str = DEFAULT_CONSUMER,
    out_dir: str | None = None,
) -> DataFrame:
    """Counts of the serving table set back to a time (UTC) and replayed; see :func:`recover_table`."""
    return serving.current_counts(recover_table(
        read_serving(spark, table_path(data_dir, "serving_counts")), read_ledger(spark, table_path(data_dir, "offset_ledger")),
        read_topic(spark, table_path(data_dir, "changelog_messages")),
        dt.datetime.fromisoformat(before).replace(tzinfo=dt.timezone.utc), consumer, DEFAULT_TOPIC,
        out_dir or run_folder(spark, "serving_recovery"),
    ))


def rekey_changelog_topic(
    spark: SparkSession, data_dir: str, partitions: int = 8, new_topic: str = f"{DEFAULT_TOPIC}-by-key",
    out_dir: str | None = None,
) -> DataFrame:
    """Old and new place of every message moved to a topic partitioned by key; see :func:`move_topic`."""
    return move_topic(
        read_topic(spark, table_path(data_dir, "changelog_messages")), read_ledger(spark, table_path(data_dir, "offset_ledger")),
        DEFAULT_TOPIC, new_topic, partitions, out_dir or run_folder(spark, "rekeyed_topic"),
    )
