"""Filling in what stations left out of their logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.names import fold_name, is_named
from airtally.functions.timeparts import utc_date, utc_hour, utc_minute, utc_yyyymmdd
from airtally.schemas import PLAY_COLUMNS
from airtally.settings import ensure_checkpoint_dir


def _first_credited() -> Column:
    names = F.transform(F.split("allArtists", ","), lambda name: F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    return F.get(F.filter(names, lambda name: F.length(name) > 0), F.lit(0))


def _most_frequent(column: str) -> Column:
    """Of rows that count the values of ``column`` in ``n``, the value with the highest count."""
    return F.min(F.struct(-F.col("n"), F.col(column).alias("value")))["value"]


def artists_by_title(plays: DataFrame, titles: DataFrame) -> DataFrame:
    """The artist of each of ``titles`` that belongs to one artist alone, as it is mostly spelled."""
    # Many titles are joined to counts, not to plays, which would all have to be sorted.
    spelled = plays.where(F.col("title").isNotNull() & is_named("artist")).groupBy("title", "artist").agg(
        F.count(F.lit(1)).alias("n")
    ).join(titles, "title", "left_semi")
    folded = spelled.select("artist").distinct().withColumn("folded", fold_name("artist"))
    return spelled.join(folded, "artist").groupBy("title").agg(
        _most_frequent("artist").alias("found"), (F.min("folded") == F.max("folded")).alias("alone")
    ).where("alone").drop("alone")


def repair_plays(plays: DataFrame) -> DataFrame:
    """Every play with its nulls filled where the row or other plays of the song tell the value,
    and ``filled``, the names of the columns filled.

    Date parts come from the timestamp (UTC). A missing artist is the first one credited, else
    the only artist of the title. Missing credits are the usual ones of the song. Nothing but
    nulls changes, and a second repair fills nothing.

    Only the few rows that need other plays are shuffled to them; all others stay where they are.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    date = utc_date("timestamp")
    from_row = {
        "humanDate": utc_yyyymmdd("timestamp"), "hour": utc_hour("timestamp"), "minute": utc_minute("timestamp"),
        "year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date), "artist": _first_credited(),
    }
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in PLAY_COLUMNS]))
    plays = plays.select(*PLAY_COLUMNS, missing.alias("missing")).withColumns(
        {column: F.coalesce(column, value) for column, value in from_row.items()}
    )

    no_artist = F.col("artist").isNull() & F.col("title").isNotNull()
    titles = plays.where(no_artist).select("title").distinct()
    known = artists_by_title(plays, titles)
    found = plays.where(no_artist).join(known, "title", "left").withColumn("artist", F.col("found"))
    plays = plays.where(~no_artist).unionByName(found.drop("found").checkpoint())

    song = ["title", "artist"]
    no_credits = F.col("allArtists").isNull() & F.col("title").isNotNull() & F.col("artist").isNotNull()
    songs = plays.where(no_credits).select(*song).distinct()
    usual = plays.where("allArtists is not null").groupBy(*song, "allArtists").agg(
        F.count(F.lit(1)).alias("n")
    ).join(songs, song, "left_semi").groupBy(*song).agg(_most_frequent("allArtists").alias("found"))
    found = plays.where(no_credits).join(usual, song, "left").withColumn("allArtists", F.col("found"))
    plays = plays.where(~no_credits).unionByName(found.drop("found"))

    filled = [F.when(F.array_contains("missing", c) & F.col(c).isNotNull(), F.lit(c)) for c in PLAY_COLUMNS]
    return plays.select(*PLAY_COLUMNS, F.array_compact(F.array(*filled)).alias("filled"))
