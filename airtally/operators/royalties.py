"""Sharing out licence fees by airplay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.names import fold_name, is_named
from airtally.operators.quality import dealt_plays
from airtally.schemas import PLAY_COLUMNS


def fee_shares(plays: DataFrame, fee_cents: int) -> DataFrame:
    """What each artist earns of the fee that every radio pays, in proportion to its plays there.

    Spellings of an artist count together and repeated rows once; plays without radio or artist
    don't count. Shares are rounded down, and the cents left over go one each to the artists that
    lost the largest fractions, ties to the smaller name. So a radio's shares sum to its fee.
    """
    once = dealt_plays(plays).where(F.col("radio").isNotNull() & is_named("artist")).select(*PLAY_COLUMNS).distinct()
    spelled = once.groupBy("radio", "artist").agg(F.count(F.lit(1)).alias("n"))
    names = plays.where(is_named("artist")).select("artist").distinct().withColumn("norm_artist", fold_name("artist"))
    counted = spelled.join(names, "artist").groupBy("radio", "norm_artist").agg(F.sum("n").alias("plays"))
    # From here on a radio has one row for each artist, whatever the number of plays.
    radio = Window.partitionBy("radio")
    fee = F.lit(fee_cents).cast("decimal(18,0)") * F.col("plays").cast("decimal(19,0)")
    split = counted.withColumn("total", F.sum("plays").over(radio)).withColumn("due", fee).selectExpr(
        "radio", "norm_artist", "plays", "total", "due div total AS cents", "due % total AS lost"
    )
    left_over = F.lit(fee_cents) - F.sum("cents").over(radio)
    turn = F.row_number().over(radio.orderBy(F.desc("lost"), "norm_artist"))
    extra = (F.col("turn") <= F.col("left_over")).cast("bigint")
    return split.withColumns({"left_over": left_over, "turn": turn}).select(
        "radio", "norm_artist", "plays", (F.col("cents") + extra).alias("cents")
    )
