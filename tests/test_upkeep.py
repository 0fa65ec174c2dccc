"""Royalties, repaired plays, corrections, recovery and a moved topic against plain versions."""

import datetime as dt
import json
from collections import Counter, defaultdict
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airtally.operators import offsets, serving
from airtally.operators.repair import repair_plays
from airtally.plans import batch, upkeep
from airtally.schemas import COUNT_KEY, SERVING_KEY
from airtally.sources import read_ledger, read_plays, read_serving, read_topic
from tests.brute import PLAY_COLUMNS, fold, load, valid_messages
from tests.frames import spark_rows

FOLDERS = ["sf0.01", "odd"]
CUT = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)


def plays_of(data_dir):
    """Plays as dictionaries with None for nulls."""
    plays = load(data_dir, "plays")[PLAY_COLUMNS].astype(object)
    return plays.where(plays.notna(), None).to_dict("records")


def named(text):
    return text is not None and text.strip() != ""


def usual(values):
    """The most frequent value, ties to the smallest."""
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("fee", [1_000_000, 7])
def test_royalties(spark, data_root, folder, fee):
    plays = defaultdict(Counter)
    for play in {tuple(p.items()) for p in plays_of(f"{data_root}/{folder}")}:
        play = dict(play)
        if play["radio"] is not None and named(play["artist"]):
            plays[play["radio"]][fold(play["artist"])] += 1
    expected = {}
    for radio, artists in plays.items():
        due = {a: Fraction(fee * n, artists.total()) for a, n in artists.items()}
        left = fee - sum(int(d) for d in due.values())
        for turn, artist in enumerate(sorted(due, key=lambda a: (int(due[a]) - due[a], a))):
            expected[radio, artist] = (artists[artist], int(due[artist]) + (turn < left))
    got = batch.airplay_royalty_statement(spark, f"{data_root}/{folder}", fee).collect()
    assert {(r["radio"], r["norm_artist"]): (r["plays"], r["cents"]) for r in got} == expected
    assert len(got) == len(expected)


def repaired(plays):
    """Plain version of the repair."""
    plays = [dict(p) for p in plays]
    lacking = [[c for c in PLAY_COLUMNS if p[c] is None] for p in plays]
    for p in plays:
        at = p["timestamp"]
        parts = {} if at is None else {
            "humanDate": at.year * 10000 + at.month * 100 + at.day, "hour": at.hour, "minute": at.minute,
            "year": at.year, "month": at.month, "day": at.day,
        }
        credited = [name.strip() for name in (p["allArtists"] or "").split(",") if name.strip()]
        for column, value in {**parts, "artist": credited[0] if credited else None}.items():
            p[column] = value if p[column] is None else p[column]
    artists, credits = defaultdict(list), defaultdict(list)
    for p in plays:
        if named(p["artist"]):
            artists[p["title"]].append(p["artist"])
    for p in plays:
        found = artists[p["title"]]
        if p["artist"] is None and p["title"] is not None and len(set(map(fold, found))) == 1:
            p["artist"] = usual(found)
    for p in plays:
        if p["allArtists"] is not None:
            credits[p["title"], p["artist"]].append(p["allArtists"])
    for p, missing in zip(plays, lacking):
        found = credits[p["title"], p["artist"]]
        if p["allArtists"] is None and p["title"] is not None and p["artist"] is not None and found:
            p["allArtists"] = usual(found)
        p["filled"] = tuple(c for c in missing if p[c] is not None)
    return Counter(tuple(p.values()) for p in plays)


def counted(df):
    def plain(value):
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(plain, row)) for row in df.withColumn("timestamp", F.unix_micros("timestamp")).collect())


def in_micros(plays):
    return Counter({(None if p[0] is None else pd.Timestamp(p[0]).value // 1000, *p[1:]): n for p, n in plays.items()})


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_plays(spark, data_root, folder):
    result = batch.repair_plays(spark, f"{data_root}/{folder}")
    got = counted(result)
    assert got == in_micros(repaired(plays_of(f"{data_root}/{folder}")))
    assert any("artist" in row[-1] for row in got)
    assert repair_plays(result).where("size(filled) > 0").isEmpty()


def test_repair_takes_the_artist_of_the_title(spark):
    # Made-up plays: title, artist, all credited artists.
    rows = [("x", "Bo", "Bo, Al"), ("x", "BO", None), ("x", "Bo", None), ("x", None, " , "), ("x", None, None),
            ("y", "Bo", None), ("y", "Al", None), ("y", None, None), (None, None, None), ("z", None, ",, Di ,Bo"), ("z", " ", None)]
    plays = spark.createDataFrame(rows, "title string, artist string, allArtists string")
    plays = plays.select(*[F.col(c) if c in plays.columns else F.lit(None).cast(t).alias(c) for c, t in [
        ("timestamp", "timestamp"), ("title", ""), ("artist", ""), ("radio", "string"), ("humanDate", "bigint"), ("hour", "int"),
        ("minute", "int"), ("allArtists", ""), ("year", "int"), ("month", "int"), ("day", "int")]])
    got = repair_plays(plays).select("title", "artist", "allArtists", F.array_join("filled", " ")).collect()
    assert Counter(map(tuple, got)) == Counter([
        ("x", "Bo", "Bo, Al", ""), ("x", "BO", None, ""), ("x", "Bo", " , ", "artist"), ("x", "Bo", " , ", "allArtists"),
        ("x", "Bo", " , ", "artist allArtists"), ("y", "Bo", None, ""), ("y", "Al", None, ""), ("y", None, None, ""),
        (None, None, None, ""), ("z", "Di", ",, Di ,Bo", "artist"), ("z", " ", None, ""),
    ])


@pytest.mark.parametrize("folder", FOLDERS)
def test_nightly_correction(spark, data_root, folder, tmp_path):
    data_dir, out = f"{data_root}/{folder}", str(tmp_path / "night")
    everything = plays_of(data_dir)
    complete = [p for p in everything if p["timestamp"] is not None and all(named(p[c]) for c in COUNT_KEY)]
    clean = [dict(p) for p in {tuple(p.items()) for p in complete}]
    spellings = defaultdict(list)
    for p in clean:
        spellings[fold(p["artist"])].append(p["artist"])
    names = {folded: usual(found) for folded, found in spellings.items()}
    new = Counter((p["radio"], names[fold(p["artist"])], p["title"]) for p in clean)
    table = read_serving(spark, f"{data_dir}/serving_counts.parquet")
    old = {tuple(r[c] for c in COUNT_KEY): r["count"] for r in serving.current_counts(table).collect()}
    expected = {k: (old.get(k, 0), new[k]) for k in old.keys() | new.keys() if old.get(k, 0) != new[k]}

    got = upkeep.nightly_count_correction(spark, data_dir, out)
    assert got.columns == [*COUNT_KEY, "old_count", "new_count"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == expected
    assert spark.read.parquet(f"{out}/quarantine").count() == len(everything) - len(complete)
    sent = [json.loads(bytes(r["value"])) for r in read_topic(spark, f"{out}/topic/data").collect()]
    assert {tuple(m[c] for c in COUNT_KEY): m["count"] for m in sent} == {k: n for k, (_, n) in expected.items()}
    corrected = read_serving(spark, f"{data_dir}/serving_counts.parquet", f"{out}/serving")
    again = upkeep.correct_counts(read_plays(spark, f"{data_dir}/plays.parquet"), corrected, str(tmp_path / "again"))
    assert again.isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_recovery(spark, data_root, folder, tmp_path):
    data_dir, out = f"{data_root}/{folder}", str(tmp_path / "recovered")
    ledger, table = load(data_dir, "offset_ledger"), load(data_dir, "serving_counts")
    mine = ledger[(ledger.consumer == "serving-upsert") & (ledger.topic == "airplay-counts")]
    read_to = mine[pd.to_datetime(mine.committed_at, utc=True) < CUT].groupby("partition").offset.max().to_dict()
    expected = {}
    kept = table[pd.to_datetime(table.written_at, utc=True) < CUT]
    for row in kept.sort_values(["version", "written_at", "count"]).to_dict("records"):
        expected[row["radio"], row["title"], row["artist"]] = row["count"]
    valid = valid_messages(data_dir)
    valid = valid[valid.topic == "airplay-counts"].sort_values(["offset", "partition"])
    for row in valid.to_dict("records"):
        if row["offset"] > read_to.get(row["partition"], -1):
            expected[row["radio"], row["title"], row["artist"]] = row["count"]
    got = upkeep.serving_point_in_time_recovery(spark, data_dir, out_dir=out)
    assert {tuple(r[c] for c in SERVING_KEY): r["count"] for r in got.collect()} == expected

    # The consumer goes on at the end of the topic, and a second recovery changes nothing.
    topic = read_topic(spark, f"{data_dir}/changelog_messages.parquet", "airplay-counts")
    both = read_ledger(spark, f"{data_dir}/offset_ledger.parquet", f"{out}/ledger")
    assert offsets.messages_from(topic, offsets.start_offsets(both, "serving-upsert", "airplay-counts")).isEmpty()
    again = upkeep.recover_table(
        read_serving(spark, f"{out}/serving"), both, topic, CUT, "serving-upsert", "airplay-counts", str(tmp_path / "again")
    )
    assert spark_rows(serving.current_counts(again)) == spark_rows(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_moved_topic(spark, data_root, folder, tmp_path):
    data_dir, out = f"{data_root}/{folder}", str(tmp_path / "moved")
    got = upkeep.rekey_changelog_topic(spark, data_dir, out_dir=out).toPandas()
    valid = valid_messages(data_dir)
    valid = valid[valid.topic == "airplay-counts"]
    moved = valid.merge(got, on=["partition", "offset"])
    assert len(moved) == len(valid) == len(got)
    moved["key"] = moved["key"].map(lambda key: bytes(key).decode())
    assert (moved["key"] == moved.radio + "|" + moved.artist + "|" + moved.title).all()
    assert (moved.groupby("key").new_partition.nunique() == 1).all()
    keys = moved.groupby("new_partition")["key"].nunique()
    assert folder == "odd" or keys.max() < 2 * moved["key"].nunique() / 8
    moved = moved.sort_values(["new_partition", "timestamp", "partition", "offset"])
    assert (moved.new_offset == moved.groupby("new_partition").cumcount()).all()

    ledger = load(data_dir, "offset_ledger")
    ledger = ledger[ledger.topic == "airplay-counts"]
    expected = {}
    for consumer, rows in ledger.groupby("consumer"):
        read_to = rows.groupby("partition").offset.max()
        unread = moved[moved.offset > moved.partition.map(read_to).fillna(-1)].groupby("new_partition").new_offset.min()
        for partition, size in moved.groupby("new_partition").size().items():
            expected[consumer, partition] = unread.get(partition, size)
    new_ledger = read_ledger(spark, f"{out}/ledger")
    starts = {}
    for consumer in ledger.consumer.unique():
        for row in offsets.start_offsets(new_ledger, consumer, "airplay-counts-by-key").collect():
            starts[consumer, row["partition"]] = row["start"]
    assert starts == expected
    assert read_topic(spark, f"{out}/topic", "airplay-counts-by-key").count() == len(valid)
