"""Song catalogue, charts, simulcasts and recommendations against plain versions."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from airtally.operators import catalog
from airtally.plans import batch
from airtally.schemas import PLAY_SCHEMA
from tests.brute import fold, load
from tests.frames import assert_same_rows, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


def named_plays(data_dir):
    plays = load(data_dir, "plays")
    return plays[plays["artist"].fillna("").str.strip().ne("") & plays["title"].fillna("").str.strip().ne("")]


@pytest.mark.parametrize("title, left", [
    ("Rain (Radio Edit)", "Rain"), ("Rain - Live", "Rain"), ("Rain (Live) - Remix (2) ", "Rain"), ("(Live)", "(Live)"),
    ("A - B - C", "A"), (" - Live", "- Live"), ("Rain (a (b))", "Rain (a (b))"), ("Rain(x)", "Rain"), ("Rain-Live", "Rain-Live"),
    ("Rain - (Live)", "Rain -"),
])
def test_version_notes(title, left):
    assert catalog.without_versions(title) == left


@pytest.mark.parametrize("folder", FOLDERS)
def test_song_catalog(spark, data_root, folder, tmp_path):
    songs = defaultdict(lambda: (set(), [], set()))
    for play in named_plays(f"{data_root}/{folder}").itertuples():
        titles, plays, radios = songs[catalog.song_key(play.artist), catalog.song_key(catalog.without_versions(play.title))]
        titles.add(play.title)
        plays.append(1)
        radios.update([play.radio] if isinstance(play.radio, str) else [])
    got = batch.song_catalog(spark, f"{data_root}/{folder}", str(tmp_path / "out")).collect()
    assert {(r["artist_key"], r["title_key"]): (r["titles"], r["plays"], r["radios"]) for r in got} == {
        key: (sorted(titles), len(plays), len(radios)) for key, (titles, plays, radios) in songs.items()
    }
    linked = spark.read.parquet(str(tmp_path / "out/plays")).groupBy("artist_key", "title_key").count().collect()
    assert {tuple(r[:2]): r[2] for r in linked} == {key: len(plays) for key, (_, plays, _) in songs.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_chart(spark, data_root, folder):
    plays = named_plays(f"{data_root}/{folder}").dropna(subset=["timestamp"])
    once = {(p.timestamp, p.radio if isinstance(p.radio, str) else None, fold(p.artist), fold(p.title)) for p in plays.itertuples()}
    weeks = defaultdict(Counter)
    for at, _, artist, title in once:
        weeks[at.date() - dt.timedelta(at.weekday())][artist, title] += 1
    expected, history = {}, defaultdict(dict)
    for week in sorted(weeks):
        for song, n in weeks[week].items():
            position = 1 + sum(other > n for other in weeks[week].values())
            if position <= 40:
                history[song][week] = position
                own = history[song]
                expected[week, *song] = (position, n, own.get(week - dt.timedelta(7)), min(own.values()), len(own))
    got = batch.weekly_song_chart(spark, f"{data_root}/{folder}").collect()
    assert {(r["week"], r["norm_artist"], r["norm_title"]): (
        r["position"], r["plays"], r["last_position"], r["peak"], r["weeks_on_chart"]) for r in got} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_simulcasts(spark, data_root, folder):
    df = batch.simulcast_radios(spark, f"{data_root}/{folder}")
    assert_same_rows(spark_rows(df), duck_rows(f"{data_root}/{folder}", catalog.SIMULCAST_RADIOS_SQL, df.columns))


def test_simulcasts_at_the_limit(spark):
    """Made-up plays that are exactly as far apart as allowed, or one microsecond more."""
    at = dt.datetime(2025, 3, 3, 12)
    rows = [(at + dt.timedelta(seconds=s, microseconds=us), "x", "A", radio, *[None] * 7) for s, us, radio in [
        (0, 0, "one"), (60, 0, "two"), (60, 1, "three"), (30, 0, "one"), (0, 0, "four")]]
    plays = spark.createDataFrame(rows, PLAY_SCHEMA)

    def pairs(seconds):
        return {tuple(r[:4]) for r in catalog.simulcasts(plays, seconds).collect()}

    assert pairs(60) == {("one", "two", 2, 1), ("one", "three", 1, 1), ("four", "one", 1, 2), ("four", "two", 1, 1),
                         ("three", "two", 1, 1)}
    assert pairs(0) == {("four", "one", 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recommendations_match_later_plays(spark, data_root, folder):
    got = batch.radio_song_recommendations(spark, f"{data_root}/{folder}").collect()
    plays = load(f"{data_root}/{folder}", "plays").dropna(subset=["timestamp", "radio", "artist", "title"])
    cut = pd.Timestamp("2025-03-24", tz=plays["timestamp"].dt.tz)
    past, later = plays[plays["timestamp"] < cut], plays[plays["timestamp"] >= cut]
    aired, after = (set(zip(p["radio"], p["artist"], p["title"])) for p in (past, later))
    songs = [(r["radio"], r["artist"], r["title"]) for r in got]
    assert len(set(songs)) == len(songs) and not aired & set(songs)
    assert Counter(r["rank"] for r in got) == {rank: past["radio"].nunique() for rank in range(1, 11)}
    # At least nine tenths of the hits that the songs most played anywhere would have.
    popular = sorted(Counter(zip(past["artist"], past["title"])).items(), key=lambda item: (-item[1], item[0]))
    simple = [(radio, *song) for radio in past["radio"].unique()
              for song in [s for s, _ in popular if (radio, *s) not in aired][:10]]
    assert len(after & set(songs)) >= 0.9 * len(after & set(simple))
