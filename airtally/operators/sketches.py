"""Approximate and one-pass summaries for dashboards over long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.timeparts import utc_date
from airtally.operators.airplay import rotation_gaps

# HLL sketch size: 2**14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Accuracy of percentile_approx: rank error at most 1/10000 of the input.
PERCENTILE_ACCURACY = 10_000


def distinct_song_sketches(plays: DataFrame) -> DataFrame:
    """Per radio and UTC day: a mergeable HLL sketch of distinct songs and exact plays.

    Sketches of several days merge with ``hll_union_agg`` for any longer range.
    """
    rows = plays.where(
        F.col("timestamp").isNotNull() & F.col("radio").isNotNull()
        & F.col("artist").isNotNull() & F.col("title").isNotNull()
    )
    song = F.xxhash64("artist", "title")
    return rows.groupBy("radio", utc_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg(song, HLL_LG_K).alias("songs_sketch"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_distinct_titles_per_radio(plays: DataFrame) -> DataFrame:
    """Approximate distinct songs and exact plays per radio and day."""
    return distinct_song_sketches(plays).select(
        "radio", "day", F.hll_sketch_estimate("songs_sketch").alias("approx_songs"), "plays"
    )


def merge_song_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Roll daily sketches up to any coarser grouping (a radio over a month, all radios
    per day) without rereading plays: the union of HLL sketches estimates the distinct
    songs of the union, and plays add up."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("songs_sketch")).alias("approx_songs"),
        F.sum("plays").cast("bigint").alias("plays"),
    )


def heavy_hitter_songs(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs holding at least ``share`` of all plays, with their play counts.

    Per-song counts are combined in each task before the shuffle; the total is a
    scalar subquery over the same per-song counts. The counts are exact, which is
    within any approximation bound.
    """
    rows = plays.where(F.col("artist").isNotNull() & F.col("title").isNotNull())
    per_song = rows.groupBy("artist", "title").agg(F.count(F.lit(1)).alias("approx_plays"))
    total = per_song.agg(F.sum("approx_plays")).scalar()
    return per_song.where(F.col("approx_plays") >= total * F.lit(share))


def approx_rotation_gap_quantiles(plays: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of repeat-play gaps per radio."""
    gaps = rotation_gaps(plays)
    q = F.percentile_approx("gap", [0.5, 0.9], PERCENTILE_ACCURACY)
    return gaps.groupBy("radio").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q")).select(
        "radio", "gaps", F.col("q")[0].alias("p50_gap_s"), F.col("q")[1].alias("p90_gap_s")
    )
