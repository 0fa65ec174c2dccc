"""How late plays arrive relative to an event-time watermark.

Plays are logged in arrival order. A streaming reader's watermark after some rows is
the highest event time seen so far minus the delay; a play whose event time is below
the watermark at its arrival would be dropped by any watermarked stateful step. This
report measures that per radio and day over the whole table, taking the watermark row
by row (the tightest micro-batching), to choose a delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.timeparts import MICROS_PER_SECOND, utc_date
from airtally.operators.sequence import running_max

ARRIVAL = ["__mtime", "__file", "__row"]


def with_arrival_order(plays: DataFrame) -> DataFrame:
    """Add the arrival position of each play: file modification time, file and row
    index within the file, from the Parquet reader's hidden metadata columns."""
    return plays.select(
        "*",
        F.col("_metadata.file_modification_time").alias("__mtime"),
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )


def late_plays(plays: DataFrame, delay_minutes: int = 10, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Plays with ``watermark``: the highest event time among plays that arrived
    before, minus the delay (null for the first), and ``late`` when below it."""
    ordered = with_arrival_order(plays.where(F.col("timestamp").isNotNull()))
    bucket = F.struct("__mtime", "__file", F.floor(F.col("__row") / F.lit(rows_per_bucket)).alias("b"))
    seen = running_max(
        ordered, by=[], order=ARRIVAL, value=F.unix_micros("timestamp"),
        bucket=bucket, out="__seen", include_current=False,
    )
    watermark = F.col("__seen") - F.lit(delay_minutes * 60 * MICROS_PER_SECOND)
    return seen.withColumn("__wm", watermark).withColumn(
        "late", F.coalesce(F.unix_micros("timestamp") < F.col("__wm"), F.lit(False))
    )


def late_play_report(plays: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Per radio and UTC day of the play: plays, plays arriving behind the watermark,
    their share, and the largest distance behind it in seconds."""
    marked = late_plays(plays, delay_minutes)
    behind = (F.col("__wm") - F.unix_micros("timestamp")) / MICROS_PER_SECOND
    return marked.groupBy("radio", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("late"), 1)).alias("late_plays"),
        F.max(F.when(F.col("late"), behind)).alias("max_behind_s"),
    ).withColumn("late_share", (F.col("late_plays") / F.col("plays")).cast("double"))
