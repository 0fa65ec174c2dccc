"""Data quality of logged plays: validation, exact duplicates and artist spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.names import fold_name
from airtally.functions.timeparts import utc_date, utc_hour, utc_minute, utc_yyyymmdd
from airtally.schemas import PLAY_COLUMNS
from airtally.settings import ensure_checkpoint_dir


def play_check_reason(plays: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check of a play, null for a clean row.

    ``null_timestamp``; ``null_key`` when radio, artist or title is null or blank;
    ``date_mismatch`` when a stored date part disagrees with the UTC timestamp. A null
    date part alone is no failure.
    """
    def blank(c: str):
        return F.col(c).isNull() | (F.length(F.trim(F.col(c))) == 0)

    d = utc_date("timestamp")
    parts = {
        "humanDate": utc_yyyymmdd("timestamp"),
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": utc_hour("timestamp"),
        "minute": utc_minute("timestamp"),
    }
    mismatch = F.lit(False)
    for c, expected in parts.items():
        mismatch = mismatch | F.coalesce(F.col(c) != expected, F.lit(False))
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(blank("radio") | blank("artist") | blank("title"), F.lit("null_key"))
        .when(mismatch, F.lit("date_mismatch"))
    )
    return plays.withColumn("reason", reason)


def dealt_plays(plays: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Plays dealt so that equal rows share a task, which gets about ``rows_per_task`` at most.

    Few plays repeat, so tasks that look for repeats keep nearly every row in memory. That stays
    bounded as the number of tasks grows with the plays.
    """
    tasks = -(-plays.count() // rows_per_task)
    # Without a number Spark would join tasks by their compressed size, which says little about memory.
    return plays.repartition(max(tasks, plays.sparkSession.sparkContext.defaultParallelism), *PLAY_COLUMNS)


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per distinct play (all columns equal, nulls equal) with its copy count."""
    return dealt_plays(plays).groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def artist_spellings(plays: DataFrame) -> DataFrame:
    """Plays per raw artist spelling with its folded form ``norm_artist``.

    Plays are counted per spelling first, so the Python folding runs once per distinct
    spelling, never per play.
    """
    return fold_spellings(plays.withColumn("plays", F.lit(1)))


def fold_spellings(counts: DataFrame) -> DataFrame:
    """Total ``plays`` per raw artist spelling of ``counts`` with its folded form."""
    per = counts.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.sum("plays").alias("plays"))
    return per.withColumn("norm_artist", fold_name(F.col("artist")))


def artist_name_variants(plays: DataFrame) -> DataFrame:
    """Folded names with two or more raw spellings, the spellings and their plays."""
    spell = artist_spellings(plays)
    grouped = spell.groupBy("norm_artist").agg(
        F.array_sort(F.collect_list("artist")).alias("variants"),
        F.sum("plays").cast("bigint").alias("plays"),
    )
    return grouped.where(F.size("variants") >= 2)


def display_names(spell: DataFrame) -> DataFrame:
    """Most frequent raw spelling per folded name, ties to the smallest by code point."""
    best = F.min(F.struct((-F.col("plays")).alias("neg"), F.col("artist"))).alias("b")
    return spell.groupBy("norm_artist").agg(best, F.sum("plays").cast("bigint").alias("plays")).select(
        "norm_artist", F.col("b.artist").alias("display_artist"), "plays"
    )


def normalized_artist_counts(plays: DataFrame) -> DataFrame:
    """Plays per folded artist name with its usual spelling."""
    spell = artist_spellings(plays).where(F.col("norm_artist") != "")
    return display_names(spell)


def play_quality_report(plays: DataFrame) -> DataFrame:
    """Per radio: rows, null timestamps, titles and artists, repeated rows and rows whose
    artist is not the usual spelling of its folded name."""
    ensure_checkpoint_dir(plays.sparkSession)
    copies = F.col("copies")
    # One row per radio and artist, kept so that plays are read once.
    pairs = dedupe_plays(plays).groupBy("radio", "artist").agg(
        F.sum(copies).alias("plays"),
        F.sum(F.when(F.col("timestamp").isNull(), copies).otherwise(0)).alias("null_timestamp"),
        F.sum(F.when(F.col("title").isNull(), copies).otherwise(0)).alias("null_title"),
        F.sum(copies - 1).alias("repeated"),
    ).checkpoint()
    spell = fold_spellings(pairs)
    usual = display_names(spell).select("norm_artist", "display_artist")
    variants = spell.join(usual, on="norm_artist").where(
        F.col("artist") != F.col("display_artist")
    ).select("artist", F.lit(True).alias("variant"))
    return pairs.join(variants, on="artist", how="left").groupBy("radio").agg(
        F.sum("plays").alias("rows"),
        F.sum("null_timestamp").alias("null_timestamp"),
        F.sum("null_title").alias("null_title"),
        F.sum(F.when(F.col("artist").isNull(), F.col("plays")).otherwise(0)).alias("null_artist"),
        F.sum("repeated").alias("repeated"),
        F.sum(F.when(F.col("variant"), F.col("plays")).otherwise(0)).alias("variant_artist"),
    )
