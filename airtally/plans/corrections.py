"""Corrections of what was stored earlier, and of the counts that change with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.payload import encode_counts
from airtally.operators.counts import count_by_key
from airtally.schemas import COUNT_KEY, DEFAULT_TOPIC
from airtally.sources.play_store import PlayStore
from airtally.streaming.topic_sink import publish


def restated_counts(stored: DataFrame, old_day: DataFrame, new_day: DataFrame) -> DataFrame:
    """Keys whose plays change when ``new_day`` takes the place of ``old_day`` in ``stored``:
    radio, artist, title, ``old_count`` and ``new_count``.

    Only keys that the day changes are counted over all days.
    """
    change = count_by_key(old_day).withColumn("by", -F.col("count")).unionByName(
        count_by_key(new_day).withColumn("by", F.col("count"))
    ).groupBy(*COUNT_KEY).agg(F.sum("by").alias("by")).where("by != 0")
    c, s = change.alias("c"), stored.select(*COUNT_KEY).alias("s")
    same = F.lit(True)
    for column in COUNT_KEY:  # nulls form keys of their own
        same = same & F.col(f"s.{column}").eqNullSafe(F.col(f"c.{column}"))
    counts = count_by_key(s.join(c, same, "left_semi")).alias("s")
    old = F.coalesce("s.count", F.lit(0)).cast("bigint")
    return c.join(counts, same, "left").select(
        *[f"c.{column}" for column in COUNT_KEY], old.alias("old_count"), (old + F.col("c.by")).alias("new_count")
    )


def replace_day(
    store: PlayStore, day: int, log: DataFrame, restated_folder: str, topic_folder: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Replace the plays of one air date by the stations' corrected ``log`` of it.

    Every count that this changes is written to a new folder ``restated_folder`` and published
    as a message with the new count, 0 where no play is left. Other days stay untouched. The
    log may be derived from the stored plays. If the job fails, the old day stays, and running
    it again publishes the same counts. A log with plays of another date raises ``ValueError``.
    """
    load = store.write(log)
    new_day = store.read_load(load)
    if not new_day.where(~F.col("humanDate").eqNullSafe(F.lit(day))).isEmpty():
        raise ValueError(f"the corrected log holds plays of other dates than {day}")
    stored = store.read()
    restated_counts(stored, stored.where(F.col("humanDate") == day), new_day).write.parquet(restated_folder)
    restated = store.spark.read.parquet(restated_folder)
    messages = restated.select(*COUNT_KEY, F.col("new_count").alias("count"))
    publish(messages, topic_folder, topic, COUNT_KEY, encode_counts())
    store.show(load, store.spark.range(1).select(F.lit(day).alias("humanDate")))
    return restated
