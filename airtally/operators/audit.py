"""Checks of what streaming queries saved against what was logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.counts import count_by_key, keep_artist
from airtally.schemas import COUNT_KEY


def saved_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts in the running-count producer's state after its last complete batch.

    The state is only read, so the producer can go on from it. It must not be running.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*[F.col(f"key.{column}").alias(column) for column in COUNT_KEY], "value.count")


def count_differences(saved: DataFrame, plays: DataFrame, artist: str) -> DataFrame:
    """Keys of ``artist`` whose saved count is not the number of their plays, either 0 where missing."""
    both = saved.select(*COUNT_KEY, F.col("count").alias("saved"), F.lit(0).alias("played")).unionByName(
        count_by_key(keep_artist(plays, artist)).select(*COUNT_KEY, F.lit(0).alias("saved"), F.col("count").alias("played"))
    )
    # Grouping, unlike a join, takes null keys as equal.
    return both.groupBy(*COUNT_KEY).agg(
        F.sum("saved").alias("saved_count"), F.sum("played").alias("plays_count")
    ).where("saved_count != plays_count")
