"""Airplay analytics over plays: daily and hourly counts, charts, rotation and
first-airing reports. Times are UTC; each report states which rows it leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.names import credited_names
from airtally.functions.timeparts import (
    seconds_between,
    time_bucket,
    utc_date,
    utc_hour,
    whole_seconds_between,
)
from airtally.operators.sequence import previous_values, running_max
from airtally.schemas import DEFAULT_ARTIST, PLAY_COLUMNS

SONG = ["artist", "title"]


def _timed(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("timestamp").isNotNull())


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def plays_per_radio_day(plays: DataFrame) -> DataFrame:
    """Plays, distinct songs and distinct artists per radio and UTC day."""
    return _timed(plays).groupBy("radio", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("artist", "title").alias("songs"),
        F.count_distinct("artist").alias("artists"),
    )


def hourly_plays_per_radio(plays: DataFrame, hot_artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Plays per radio in one-hour event-time windows, and those of one artist."""
    return _timed(plays).groupBy(
        "radio", F.window("timestamp", "1 hour").start.alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("artist") == F.lit(hot_artist), 1)).alias("hot_artist_plays"),
    )


def sliding_artist_plays(plays: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Plays per artist in sliding windows; each row lands in length/slide windows."""
    rows = _not_null(_timed(plays), "artist")
    return rows.groupBy(
        "artist", F.window("timestamp", length, slide).start.alias("window_start")
    ).agg(F.count(F.lit(1)).alias("plays"))


def top_titles_per_radio(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each radio, ranked 1..k without shared ranks.

    The rank filter is planned as a per-task group limit before the shuffle, so each
    task sends at most ``k`` songs per radio.
    """
    counts = _not_null(plays, "radio", *SONG).groupBy("radio", *SONG).agg(
        F.count(F.lit(1)).alias("plays")
    )
    w = Window.partitionBy("radio").orderBy(F.col("plays").desc(), "artist", "title")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "radio", "rank", *SONG, "plays"
    )


def artist_share_per_radio(plays: DataFrame) -> DataFrame:
    """Each artist's share of its radio's plays (rows with no artist count in the total)."""
    per = plays.where(F.col("radio").isNotNull()).groupBy("radio", "artist").agg(
        F.count(F.lit(1)).alias("plays")
    )
    totals = per.groupBy("radio").agg(F.sum("plays").alias("total"))
    return per.where(F.col("artist").isNotNull()).join(totals, "radio").select(
        "radio", "artist", "plays", (F.col("plays") / F.col("total")).cast("double").alias("share")
    )


def credited_artist_plays(plays: DataFrame) -> DataFrame:
    """Plays per credited name, split into plays as main artist and as featured."""
    credits = plays.where(F.col("allArtists").isNotNull()).select(
        F.explode(credited_names("allArtists")).alias("credited_artist"),
        F.trim(F.col("artist")).alias("main_artist"),
    )
    return credits.groupBy("credited_artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("credited_artist") == F.col("main_artist"), 1)).alias("main"),
    ).withColumn("featured", F.col("plays") - F.col("main"))


def distinct_titles_per_artist(plays: DataFrame) -> DataFrame:
    """Distinct titles, distinct radios and plays per artist."""
    return plays.where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count_distinct("title").alias("titles"),
        F.count_distinct("radio").alias("radios"),
        F.count(F.lit(1)).alias("plays"),
    )


def _with_previous_play(plays: DataFrame) -> DataFrame:
    """Distinct plays of each (radio, song) with the timestamp of the play before.

    Exact repeats share radio, song and day, so one shuffle by those serves both the
    de-duplication and the ordered window.
    """
    rows = _not_null(plays, "timestamp", "radio", *SONG).withColumn(
        "__day", time_bucket("timestamp", 86_400)
    )
    songs = rows.repartition("radio", *SONG, "__day").distinct().select("radio", *SONG, "timestamp", "__day")
    return previous_values(
        songs,
        by=["radio", *SONG],
        order=["timestamp"],
        carry=["timestamp"],
        bucket=F.col("__day"),
    ).drop("__day")


def rotation_gaps(plays: DataFrame) -> DataFrame:
    """Gaps between consecutive plays of a song on a radio: one row per repeat play,
    ``gap_s`` in whole seconds and ``gap`` as exact seconds."""
    with_prev = _with_previous_play(plays)
    return with_prev.where(F.col("prev_timestamp").isNotNull()).select(
        "radio", *SONG, "timestamp",
        whole_seconds_between("timestamp", "prev_timestamp").alias("gap_s"),
        seconds_between("timestamp", "prev_timestamp").alias("gap"),
    )


def rotation_gap_per_title(plays: DataFrame) -> DataFrame:
    """Per radio and song with at least two plays: plays, shortest, longest and mean gap.

    One aggregation over the plays with their predecessor, so the distinct plays are
    computed once.
    """
    gap = whole_seconds_between("timestamp", "prev_timestamp")
    per = _with_previous_play(plays).groupBy("radio", *SONG).agg(
        F.count(F.lit(1)).alias("plays"),
        F.min(gap).alias("min_gap_s"),
        F.max(gap).alias("max_gap_s"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    return per.where(F.col("plays") >= 2).select(
        "radio", *SONG, "plays", "min_gap_s",
        (seconds_between("last", "first") / (F.col("plays") - 1)).alias("avg_gap_s"),
        "max_gap_s",
    )


def back_to_back_repeats(plays: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Consecutive plays of one radio with the same artist and title.

    Plays are ordered by timestamp, then artist, title, allArtists and the date parts; ``exact_repeat``
    tells a double log entry (all columns equal) from a real repeat.
    """
    rows = _not_null(plays, "timestamp", "radio")
    with_prev = previous_values(
        rows,
        by=["radio"],
        order=["timestamp", "artist", "title", "allArtists", "humanDate", "hour", "minute", "year", "month", "day"],
        carry=PLAY_COLUMNS,
        bucket=time_bucket("timestamp", bucket_seconds),
    )
    same = (
        F.col("artist").isNotNull() & F.col("title").isNotNull()
        & (F.col("artist") == F.col("prev_artist")) & (F.col("title") == F.col("prev_title"))
    )
    exact = F.lit(True)
    for c in PLAY_COLUMNS:
        exact = exact & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return with_prev.where(same).select(
        "radio", "artist", "title",
        F.col("prev_timestamp").alias("first_ts"),
        F.col("timestamp").alias("second_ts"),
        whole_seconds_between("timestamp", "prev_timestamp").alias("gap_s"),
        exact.alias("exact_repeat"),
    )


def first_play_per_title(plays: DataFrame) -> DataFrame:
    """First airing of every song: when, on which radio, last airing and radio reach."""
    rows = _not_null(plays, "timestamp", *SONG)
    first = F.min(F.struct("timestamp", F.col("radio").isNull().alias("no_radio"), "radio"))
    return rows.groupBy(*SONG).agg(
        first.alias("f"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("radio").alias("radios"),
    ).select(
        *SONG,
        F.col("f.timestamp").alias("first_ts"),
        F.col("f.radio").alias("first_radio"),
        "last_ts",
        "radios",
    )


def daily_artist_rank(plays: DataFrame, top: int = 20) -> DataFrame:
    """Daily chart of artists by plays, dense-ranked, ranks up to ``top``."""
    per = _not_null(plays, "timestamp", "artist").groupBy(
        utc_date("timestamp").alias("day"), "artist"
    ).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("day").orderBy(F.col("plays").desc())
    return per.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= top)


def hour_of_day_profile(plays: DataFrame) -> DataFrame:
    """Plays per radio in each UTC hour of the day, one column per hour, zeros kept."""
    rows = _not_null(plays, "timestamp", "radio").select("radio", utc_hour("timestamp").alias("h"))
    wide = rows.groupBy("radio").pivot("h", list(range(24))).agg(F.count(F.lit(1)))
    return wide.select(
        "radio",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in range(24)],
    )


def plays_rollup_radio_day(plays: DataFrame) -> DataFrame:
    """Plays per radio and day, with a subtotal per radio and a grand total."""
    rows = _not_null(plays, "timestamp", "radio").select("radio", utc_date("timestamp").alias("day"))
    rolled = rows.rollup("radio", "day").agg(
        F.count(F.lit(1)).alias("plays"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "day").when(F.col("g") == 1, "radio").otherwise("total")
    return rolled.select(level.alias("level"), "radio", "day", "plays")


def new_titles_per_day(plays: DataFrame) -> DataFrame:
    """Songs aired for the first time per radio and day, on that radio and overall."""
    rows = _not_null(plays, "timestamp", "radio", *SONG)
    first_on_radio = rows.groupBy("radio", *SONG).agg(F.min("timestamp").alias("first_ts"))
    overall = F.min("first_ts").over(Window.partitionBy(*SONG))
    firsts = first_on_radio.withColumn("overall_ts", overall).withColumn("day", utc_date("first_ts"))
    per_day = firsts.groupBy("radio", "day").agg(
        F.count(F.lit(1)).alias("new_on_radio"),
        F.count(F.when(F.col("first_ts") == F.col("overall_ts"), 1)).alias("new_overall"),
    )
    active = rows.select("radio", utc_date("timestamp").alias("day")).distinct()
    return active.join(per_day, on=["radio", "day"], how="left").select(
        "radio", "day",
        F.coalesce("new_on_radio", F.lit(0)).cast("bigint").alias("new_on_radio"),
        F.coalesce("new_overall", F.lit(0)).cast("bigint").alias("new_overall"),
    )


def radio_overlap(plays: DataFrame) -> DataFrame:
    """Shared songs and Jaccard similarity for every pair of radios.

    Songs are first reduced to distinct (radio, song); shared counts come from joining
    that table with itself on the song, which emits at most one pair per two radios
    airing the song. Pairs without shared songs come from the sorted radio list.
    """
    sets = _not_null(plays, "radio", *SONG).select("radio", *SONG).distinct()
    sizes = sets.groupBy("radio").agg(F.count(F.lit(1)).alias("n"))
    a = sets.select(F.col("radio").alias("radio_a"), *SONG)
    b = sets.select(F.col("radio").alias("radio_b"), *SONG)
    shared = a.join(b, on=SONG).where(F.col("radio_a") < F.col("radio_b")).groupBy(
        "radio_a", "radio_b"
    ).agg(F.count(F.lit(1)).alias("shared"))
    radios = sizes.agg(F.array_sort(F.collect_list("radio")).alias("rs"))
    pairs = radios.select(F.posexplode("rs").alias("i", "radio_a"), "rs").select(
        "radio_a", F.explode(F.slice("rs", F.col("i") + 2, F.size("rs"))).alias("radio_b")
    )
    na = sizes.select(F.col("radio").alias("radio_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("radio").alias("radio_b"), F.col("n").alias("nb"))
    out = pairs.join(shared, on=["radio_a", "radio_b"], how="left").join(na, "radio_a").join(nb, "radio_b")
    s = F.coalesce(F.col("shared"), F.lit(0)).cast("bigint")
    return out.select(
        "radio_a", "radio_b", s.alias("shared"),
        F.when(s == 0, F.lit(0.0)).otherwise(s / (F.col("na") + F.col("nb") - s)).cast("double").alias("jaccard"),
    )


def airtime_sessions(plays: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3_600) -> DataFrame:
    """Continuous on-air sessions per radio: a new session starts when a play comes at
    least ``gap_minutes`` after the previous one. ``session_end`` is the last play plus
    the gap. Nothing is dropped as late: this is computed over the whole table."""
    gap_us = gap_minutes * 60 * 1_000_000
    rows = _not_null(plays, "timestamp", "radio").select("radio", "timestamp")
    bucket = time_bucket("timestamp", bucket_seconds)
    with_prev = previous_values(rows, ["radio"], ["timestamp"], ["timestamp"], bucket)
    starts = with_prev.withColumn(
        "is_start",
        F.col("prev_timestamp").isNull()
        | (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp") >= gap_us),
    )
    tagged = running_max(
        starts, ["radio"], ["timestamp"],
        F.when(F.col("is_start"), F.col("timestamp")), bucket, "session_start", include_current=True,
    )
    return tagged.groupBy("radio", "session_start").agg(
        F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("plays")
    ).select(
        "radio", "session_start",
        F.timestamp_micros(F.unix_micros("last") + F.lit(gap_us)).alias("session_end"),
        "plays",
    )


# Reference results for DuckDB over a ``plays`` view, used by the tests.
PLAYS_PER_RADIO_DAY_SQL = """
SELECT radio, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS plays,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND title IS NOT NULL
                           THEN [artist, title] END) AS songs,
       count(DISTINCT artist) AS artists
FROM plays WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

TOP_TITLES_PER_RADIO_SQL = """
SELECT radio, CAST(rank AS INTEGER) AS rank, artist, title, plays FROM (
  SELECT radio, artist, title, count(*) AS plays,
         row_number() OVER (PARTITION BY radio ORDER BY count(*) DESC, artist, title) AS rank
  FROM plays WHERE radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL
  GROUP BY radio, artist, title)
WHERE rank <= 10
"""

ARTIST_SHARE_PER_RADIO_SQL = """
SELECT radio, artist, plays, CAST(plays AS DOUBLE) / total AS share FROM (
  SELECT radio, artist, count(*) AS plays, sum(count(*)) OVER (PARTITION BY radio) AS total
  FROM plays WHERE radio IS NOT NULL GROUP BY radio, artist)
WHERE artist IS NOT NULL
"""

DISTINCT_TITLES_PER_ARTIST_SQL = """
SELECT artist, count(DISTINCT title) AS titles, count(DISTINCT radio) AS radios, count(*) AS plays
FROM plays WHERE artist IS NOT NULL GROUP BY artist
"""

CREDITED_ARTIST_PLAYS_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, trim(artist) AS main,
                     list_distinct(list_filter(list_transform(string_split(allArtists, ','),
                                                              lambda x: trim(x)), lambda x: x <> '')) AS names
              FROM plays WHERE allArtists IS NOT NULL),
     credits AS (SELECT rid, main, unnest(names) AS credited_artist FROM rows)
SELECT credited_artist, count(*) AS plays,
       count(*) FILTER (WHERE credited_artist = main) AS main,
       count(*) - count(*) FILTER (WHERE credited_artist = main) AS featured
FROM credits GROUP BY credited_artist
"""

DAILY_ARTIST_RANK_SQL = """
SELECT day, artist, plays, CAST(rank AS INTEGER) AS rank FROM (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, artist, count(*) AS plays,
         dense_rank() OVER (PARTITION BY CAST(timezone('UTC', "timestamp") AS DATE)
                            ORDER BY count(*) DESC) AS rank
  FROM plays WHERE "timestamp" IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 20
"""

HOUR_OF_DAY_PROFILE_SQL = "SELECT radio, " + ", ".join(
    f"count(*) FILTER (WHERE hour(timezone('UTC', \"timestamp\")) = {h}) AS h{h:02d}" for h in range(24)
) + ' FROM plays WHERE "timestamp" IS NOT NULL AND radio IS NOT NULL GROUP BY radio'

PLAYS_ROLLUP_RADIO_DAY_SQL = """
SELECT CASE grouping(radio, day) WHEN 0 THEN 'day' WHEN 1 THEN 'radio' ELSE 'total' END AS level,
       radio, day, count(*) AS plays
FROM (SELECT radio, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM plays
      WHERE "timestamp" IS NOT NULL AND radio IS NOT NULL)
GROUP BY ROLLUP (radio, day)
"""

RADIO_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT radio, artist, title FROM plays
           WHERE radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL),
     n AS (SELECT radio, count(*) AS n FROM s GROUP BY radio),
     pairs AS (SELECT a.radio AS radio_a, b.radio AS radio_b, a.n AS na, b.n AS nb
               FROM n a JOIN n b ON a.radio < b.radio),
     shared AS (SELECT a.radio AS radio_a, b.radio AS radio_b, count(*) AS shared
                FROM s a JOIN s b ON a.artist = b.artist AND a.title = b.title AND a.radio < b.radio
                GROUP BY 1, 2)
SELECT p.radio_a, p.radio_b, coalesce(shared, 0) AS shared,
       CASE WHEN coalesce(shared, 0) = 0 THEN 0.0
            ELSE CAST(shared AS DOUBLE) / (na + nb - shared) END AS jaccard
FROM pairs p LEFT JOIN shared USING (radio_a, radio_b)
"""

HOURLY_PLAYS_PER_RADIO_SQL = """
SELECT radio, time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS window_start,
       count(*) AS plays, count(*) FILTER (WHERE artist = 'Juno Marrow') AS hot_artist_plays
FROM plays WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

SLIDING_ARTIST_PLAYS_SQL = """
SELECT artist, window_start, count(*) AS plays FROM (
  SELECT artist, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', "timestamp")) - INTERVAL (15 * k) MINUTE
           AS window_start
  FROM plays, range(4) AS r(k) WHERE "timestamp" IS NOT NULL AND artist IS NOT NULL)
GROUP BY artist, window_start
"""

FIRST_PLAY_PER_TITLE_SQL = """
WITH r AS (SELECT artist, title, timezone('UTC', "timestamp") AS ts, radio FROM plays
           WHERE "timestamp" IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL),
     f AS (SELECT artist, title, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT radio) AS radios
           FROM r GROUP BY artist, title)
SELECT f.artist, f.title, f.first_ts,
       (SELECT min(radio) FROM r WHERE r.artist = f.artist AND r.title = f.title AND r.ts = f.first_ts)
           AS first_radio,
       f.last_ts, f.radios
FROM f
"""

NEW_TITLES_PER_DAY_SQL = """
WITH r AS (SELECT radio, artist, title, "timestamp" AS ts FROM plays
           WHERE "timestamp" IS NOT NULL AND radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL),
     fr AS (SELECT radio, artist, title, min(ts) AS first_ts FROM r GROUP BY ALL),
     fo AS (SELECT artist, title, min(ts) AS overall_ts FROM r GROUP BY ALL),
     days AS (SELECT DISTINCT radio, CAST(timezone('UTC', ts) AS DATE) AS day FROM r),
     c AS (SELECT fr.radio, CAST(timezone('UTC', first_ts) AS DATE) AS day, count(*) AS new_on_radio,
                  count(*) FILTER (WHERE first_ts = overall_ts) AS new_overall
           FROM fr JOIN fo USING (artist, title) GROUP BY ALL)
SELECT d.radio, d.day, coalesce(new_on_radio, 0) AS new_on_radio, coalesce(new_overall, 0) AS new_overall
FROM days d LEFT JOIN c USING (radio, day)
"""


def busiest_artist_share(plays: DataFrame) -> DataFrame:
    """Per radio and UTC day: the most played artist (ties to the smallest name) and its
    share of the radio's plays that day (plays without an artist count in the total)."""
    rows = _not_null(plays, "timestamp", "radio").select("radio", utc_date("timestamp").alias("day"), "artist")
    per = rows.groupBy("radio", "day", "artist").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("artist").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("artist"))))
    return per.groupBy("radio", "day").agg(best.alias("b"), F.sum("n").alias("plays")).select(
        "radio", "day", F.col("b.artist").alias("artist"), (-F.col("b.neg")).alias("artist_plays"), "plays",
        (-F.col("b.neg") / F.col("plays")).cast("double").alias("share"),
    )


BUSIEST_ARTIST_SHARE_TREND_SQL = """
WITH per AS (SELECT radio, CAST(timezone('UTC', "timestamp") AS DATE) AS day, artist, count(*) AS n
             FROM plays WHERE "timestamp" IS NOT NULL AND radio IS NOT NULL GROUP BY ALL),
     tot AS (SELECT radio, day, sum(n) AS plays FROM per GROUP BY ALL),
     best AS (SELECT radio, day, artist, n AS artist_plays FROM per WHERE artist IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY radio, day ORDER BY n DESC, artist) = 1)
SELECT t.radio, t.day, b.artist, b.artist_plays, CAST(t.plays AS BIGINT) AS plays,
       CAST(b.artist_plays AS DOUBLE) / t.plays AS share
FROM tot t LEFT JOIN best b USING (radio, day)
"""


def artist_radio_reach(plays: DataFrame) -> DataFrame:
    """Per artist and UTC week (starting Monday): how many radios aired it, and its plays,
    to spot songs spreading across stations."""
    rows = _not_null(plays, "timestamp", "artist")
    day = utc_date("timestamp")
    week = F.date_sub(day, F.weekday(day))
    return rows.groupBy("artist", week.alias("week_start")).agg(
        F.count_distinct("radio").alias("radios"), F.count(F.lit(1)).alias("plays")
    )


ARTIST_RADIO_REACH_TREND_SQL = """
SELECT artist, d - CAST(isodow(d) - 1 AS INTEGER) AS week_start,
       count(DISTINCT radio) AS radios, count(*) AS plays
FROM (SELECT artist, radio, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM plays
      WHERE "timestamp" IS NOT NULL AND artist IS NOT NULL)
GROUP BY 1, 2
"""
