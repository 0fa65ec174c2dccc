"""Songs across spellings and versions: the master list, charts and what radios play alike."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtally.functions.names import fold_name, is_named

_BRACKETS = re.compile(r"\([^()]*\)$")


def song_key(text: str) -> str:
    """Spelling-independent form: trimmed, composed accents, plain apostrophes, lower case."""
    return unicodedata.normalize("NFC", text.strip()).replace("’", "'").lower()


def without_versions(title: str) -> str:
    """``title`` without notes such as ``(Radio Edit)`` or ``- Live`` at its end.

    Notes go one at a time as long as something remains.
    """
    title = title.strip()
    while True:
        brackets = _BRACKETS.search(title)
        end = brackets.start() if brackets else title.rfind(" - ")
        rest = title[: max(end, 0)].strip()
        if not rest:
            return title
        title = rest


@F.pandas_udf(T.StructType([T.StructField("artist_key", T.StringType()), T.StructField("title_key", T.StringType())]))
def song_keys(artists: pd.Series, titles: pd.Series) -> pd.DataFrame:
    """Keys of songs. Jobs apply this to distinct songs, never once per play."""
    return pd.DataFrame(
        {"artist_key": artists.map(song_key), "title_key": titles.map(lambda t: song_key(without_versions(t)))}
    )


def song_spellings(plays: DataFrame) -> DataFrame:
    """Every (artist, title) as stations write it, with the keys of its song."""
    named = plays.where(is_named("artist") & is_named("title"))
    return named.select("artist", "title").distinct().withColumn("k", song_keys("artist", "title")).select(
        "artist", "title", "k.artist_key", "k.title_key"
    )


def song_catalog(plays: DataFrame, spellings: DataFrame) -> DataFrame:
    """One row per song: its raw titles in code-point order, plays, and radios that aired it."""
    song = ["artist_key", "title_key"]
    # Plays are counted per spelling and radio before they meet the keys.
    counted = plays.groupBy("artist", "title", "radio").agg(F.count(F.lit(1)).alias("n"))
    per_radio = counted.join(spellings, ["artist", "title"]).groupBy(*song, "radio").agg(
        F.sum("n").alias("n"), F.collect_set("title").alias("titles")
    )
    return per_radio.groupBy(*song).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("titles")))).alias("titles"),
        F.sum("n").alias("plays"), F.count("radio").alias("radios"),
    )


def plays_with_songs(plays: DataFrame, spellings: DataFrame) -> DataFrame:
    """Plays of named songs with ``artist_key`` and ``title_key``."""
    return plays.join(spellings, ["artist", "title"]).select(*plays.columns, "artist_key", "title_key")


def weekly_chart(plays: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` most played songs of each week, with their position in the week before, best
    position so far and number of weeks listed.

    Songs are told apart by folded artist and title. Plays equal in time, radio and song count
    once. Equal plays share a position, so a chart can be longer than ``n``.
    """
    song = ["norm_artist", "norm_title"]
    named = plays.where(F.col("timestamp").isNotNull() & is_named("artist") & is_named("title"))
    logged = named.select("timestamp", "radio", "artist", "title")  # repeats go once names are folded
    for raw, folded in (("artist", "norm_artist"), ("title", "norm_title")):
        names = named.select(raw).distinct().withColumn(folded, fold_name(raw))
        logged = logged.join(names, raw)
    week = F.to_date(F.date_trunc("week", "timestamp")).alias("week")
    counted = logged.select("timestamp", "radio", *song).distinct().groupBy(week, *song).agg(
        F.count(F.lit(1)).alias("plays")
    )
    ranked = counted.withColumn("position", F.rank().over(Window.partitionBy("week").orderBy(F.desc("plays"))))
    chart = ranked.where(F.col("position") <= n)
    before = Window.partitionBy(*song).orderBy("week")
    so_far = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lag("week").over(before) == F.date_sub("week", 7)
    return chart.select(
        "week", "position", *song, "plays", F.when(follows, F.lag("position").over(before)).alias("last_position"),
        F.min("position").over(so_far).alias("peak"), F.row_number().over(before).alias("weeks_on_chart"),
    )


def simulcasts(plays: DataFrame, seconds: float = 60) -> DataFrame:
    """How often two radios start the same song within ``seconds`` of each other.

    Per pair of radios with a match: plays of each that the other matches, and their share of
    both radios' plays. Plays equal in time, radio, artist and title count once.

    Time is cut into spans of ``seconds``. A play can only match another radio in its own span
    or a neighbouring one, and there the radio's first and last play of the song decide. So a
    play meets three rows of each radio at most, however popular the song. Spans are dealt in
    blocks that also get a copy of the spans next to them: plays are shuffled once, and matches
    are counted where they are found.
    """
    reach = round(seconds * 1_000_000)
    width = max(1, reach)
    song = ["artist", "title"]
    span = F.col("span")
    blocks = F.array_distinct(F.transform(F.array(span, span - 1, span + 1), lambda s: F.floor(s / F.lit(60))))
    per_radio = plays.dropna(subset=["timestamp", "radio", *song]).select(
        *song, "radio", F.unix_micros("timestamp").alias("at")
    ).withColumn("span", F.floor(F.col("at") / F.lit(width))).withColumn("block", F.explode(blocks)).repartition(
        *song, "block"
    ).groupBy(*song, "block", "span", "radio").agg(F.collect_set("at").alias("times"))
    aired = F.collect_list(F.struct("radio", F.array_min("times").alias("first"), F.array_max("times").alias("last")))
    around = Window.partitionBy(*song, "block").orderBy("span").rangeBetween(-1, 1)
    starts = per_radio.withColumn("near", aired.over(around)).where(
        F.floor(span / F.lit(60)) == F.col("block")
    ).select("radio", "near", F.explode("times").alias("at"))
    matches = F.filter("near", lambda n: (
        (n["radio"] != F.col("radio")) & (n["first"] <= F.col("at") + reach) & (n["last"] >= F.col("at") - reach)
    ))
    # Each play also counts once for its radio alone, under no other radio.
    others = F.array_append(F.array_distinct(F.transform(matches, lambda n: n["radio"])), F.lit(None))
    directed = starts.select("radio", F.explode(others).alias("other")).groupBy("radio", "other").agg(
        F.count(F.lit(1)).alias("matched")
    ).withColumn("n", F.max(F.when(F.col("other").isNull(), F.col("matched"))).over(Window.partitionBy("radio")))
    # What matches is matched as well, so every pair has both directions.
    is_a = F.col("radio") < F.col("other")
    pairs = directed.where("other is not null").groupBy(
        F.least("radio", "other").alias("radio_a"), F.greatest("radio", "other").alias("radio_b")
    ).agg(
        F.sum(F.when(is_a, F.col("matched"))).alias("matched_a"), F.sum(F.when(~is_a, F.col("matched"))).alias("matched_b"),
        F.sum("n").alias("n"),
    )
    share = (F.col("matched_a") + F.col("matched_b")) / F.col("n")
    return pairs.select("radio_a", "radio_b", "matched_a", "matched_b", share.alias("share"))


def recommended_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """``k`` songs for each radio that it has not aired, best first.

    A song scores the logarithm of its plays on every other radio, weighted by how alike the
    two radios are: the cosine of their songs' scores. Ties go to the smaller artist, then title.
    """
    song = ["artist", "title"]
    rated = plays.dropna(subset=["timestamp", "radio", *song]).groupBy("radio", *song).agg(
        F.log1p(F.count(F.lit(1))).alias("weight")
    )
    # A song meets each pair of radios once, so the work grows with songs, not with plays.
    other = rated.select(*song, F.col("radio").alias("other"), F.col("weight").alias("other_weight"))
    length = rated.groupBy("radio").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    alike = rated.join(other, song).where("radio != other").groupBy("radio", "other").agg(
        F.sum(F.col("weight") * F.col("other_weight")).alias("dot")
    ).join(length, "radio").join(length.select(F.col("radio").alias("other"), F.col("length").alias("other_length")), "other")
    likeness = alike.select("radio", "other", (F.col("dot") / F.col("length") / F.col("other_length")).alias("likeness"))
    # Radios without a song in common with others still get the most played ones.
    radios = length.select("radio")
    every = radios.join(radios.select(F.col("radio").alias("other")), F.col("radio") != F.col("other")).join(
        likeness, ["radio", "other"], "left"
    ).select("radio", "other", F.greatest(F.coalesce("likeness", F.lit(0.0)), F.lit(1e-9)).alias("likeness"))
    scores = other.join(every, "other").groupBy("radio", *song).agg(
        F.round(F.sum(F.col("likeness") * F.col("other_weight")), 9).alias("score")
    ).join(rated, ["radio", *song], "left_anti")
    best = Window.partitionBy("radio").orderBy(F.desc("score"), *song)
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("radio", "rank", *song)


# Reference result for DuckDB over a ``plays`` view, used by the tests.
SIMULCAST_RADIOS_SQL = """
WITH p AS (SELECT DISTINCT "timestamp" AS at, radio, artist, title FROM plays
           WHERE "timestamp" IS NOT NULL AND radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL),
     m AS (SELECT DISTINCT a.at, a.artist, a.title, a.radio, b.radio AS other FROM p a JOIN p b
           ON a.artist = b.artist AND a.title = b.title AND a.radio <> b.radio
           AND abs(epoch_us(a.at) - epoch_us(b.at)) <= 60000000),
     d AS (SELECT radio, other, count(*) AS n FROM m GROUP BY ALL),
     t AS (SELECT radio, count(*) AS n FROM p GROUP BY radio)
SELECT a.radio AS radio_a, a.other AS radio_b, a.n AS matched_a, b.n AS matched_b,
       (a.n + b.n) / (ta.n + tb.n) AS share
FROM d a JOIN d b ON a.radio = b.other AND a.other = b.radio
JOIN t ta ON ta.radio = a.radio JOIN t tb ON tb.radio = a.other
WHERE a.radio < a.other
"""
