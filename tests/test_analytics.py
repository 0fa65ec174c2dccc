"""Graph, sketch and forecast jobs: exact brute-force checks and stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airtally.plans import batch
from tests import brute
from tests.frames import assert_same_rows, spark_rows


def _keyed(p: pd.DataFrame) -> pd.DataFrame:
    return p[p["timestamp"].notna() & p["radio"].notna() & p["artist"].notna() & p["title"].notna()]


def test_song_transition_rank(spark, odd):
    p = _keyed(brute.load(odd, "plays")).sort_values(["radio", "timestamp", "artist", "title"])
    songs = sorted(set(zip(p["artist"], p["title"])))
    idx = {s: i for i, s in enumerate(songs)}
    n = len(songs)
    w = np.zeros((n, n))
    for _, g in p.groupby("radio"):
        seq = list(zip(g["artist"], g["title"]))
        for a, b in zip(seq, seq[1:]):
            if a != b:
                w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (rank[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + rank[out == 0].sum() / n)
        done = np.abs(new - rank).max() <= 1e-12
        rank = new
        if done:
            break
    got = {(r["artist"], r["title"]): r["rank"] for r in batch.song_transition_rank(spark, odd).collect()}
    assert len(got) == n
    assert max(abs(got[s] - rank[idx[s]]) for s in songs) < 1e-7
    assert abs(sum(got.values()) - 1) < 1e-6


def test_co_credit_groups(spark, odd):
    p = brute.load(odd, "plays")
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for artist, credits in zip(p["artist"], p["allArtists"]):
        names = set()
        if credits is not None:
            names |= {c.strip() for c in credits.split(",") if c.strip()}
        if artist is not None and artist.strip():
            names.add(artist.strip())
        names = sorted(names)
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if names:
            find(names[0])
    groups: dict[str, list[str]] = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    expected = pd.DataFrame(
        [(x, min(m), len(m)) for m in groups.values() for x in m], columns=["artist", "group_id", "group_size"]
    )
    df = batch.co_credit_artist_groups(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(expected, df.columns), "groups")


def test_approx_distinct_within_bound(spark, sf001):
    p = _keyed(brute.load(sf001, "plays")).copy()
    p["day"] = p["timestamp"].dt.tz_convert("UTC").dt.date
    exact = p.groupby(["radio", "day"]).apply(lambda g: len(set(zip(g["artist"], g["title"]))), include_groups=False)
    got = {(r["radio"], r["day"]): r["approx_songs"] for r in batch.approx_distinct_titles_per_radio(spark, sf001).collect()}
    assert len(got) == len(exact)
    for key, true in exact.items():
        assert abs(got[key] - true) <= max(1, math.ceil(0.05 * true)), key


def test_heavy_hitters(spark, sf001):
    p = brute.load(sf001, "plays")
    p = p[p["artist"].notna() & p["title"].notna()]
    counts = p.groupby(["artist", "title"]).size()
    n = len(p)
    got = {(r["artist"], r["title"]): r["approx_plays"] for r in batch.approx_heavy_hitter_songs(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c / n >= 0.01} <= set(got)
    assert all(counts[s] / n >= 0.009 and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_rotation_gap_quantiles_rank_bound(spark, odd):
    gaps = batch.rotation_gap_per_title(spark, odd)
    assert gaps.count() > 0
    from airtally.operators.airplay import rotation_gaps
    from airtally.sources import read_plays

    g = rotation_gaps(read_plays(spark, f"{odd}/plays.parquet")).toPandas()
    got = {r["radio"]: r for r in batch.approx_rotation_gap_quantiles(spark, odd).collect()}
    for radio, s in g.groupby("radio")["gap"]:
        v = np.sort(s.to_numpy())
        n = len(v)
        assert got[radio]["gaps"] == n
        for q, col in ((0.5, "p50_gap_s"), (0.9, "p90_gap_s")):
            target = math.ceil(q * n)
            lo = np.searchsorted(v, got[radio][col], side="left") + 1
            hi = np.searchsorted(v, got[radio][col], side="right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (radio, col)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_previous_day(spark, data_root, folder):
    p = brute.load(f"{data_root}/{folder}", "plays")
    p = p[p["timestamp"].notna() & p["radio"].notna() & p["artist"].notna()].copy()
    p["day"] = p["timestamp"].dt.tz_convert("UTC").dt.date
    last = p["day"].max()
    daily = p.groupby(["radio", "artist", "day"]).size()
    pred = batch.next_day_plays_forecast(spark, f"{data_root}/{folder}").toPandas()
    prev = last - pd.Timedelta(days=1)
    actual = [daily.get((r, a, last), 0) for r, a in zip(pred["radio"], pred["artist"])]
    naive = [daily.get((r, a, prev), 0) for r, a in zip(pred["radio"], pred["artist"])]
    mae = np.mean(np.abs(pred["predicted"].to_numpy() - np.array(actual)))
    assert mae <= np.mean(np.abs(np.array(naive) - np.array(actual)))
    assert (pred["predicted"] >= 0).all()


def test_components_of_a_long_chain_need_few_rounds(spark):
    from airtally.operators.graph import connected_components

    # A made-up path n0000 - n0001 - ... - n1999: its diameter is 1999 links.
    names = [f"n{i:04d}" for i in range(2000)]
    links = spark.createDataFrame(list(zip(names[1:], names[:-1])), "hub string, name string")
    labels = connected_components(links, max_rounds=40)
    got = labels.groupBy("label").count().collect()
    assert [(r["label"], r["count"]) for r in got] == [("n0000", 2000)]


def test_daily_sketches_roll_up_per_radio(spark, sf001):
    from airtally.operators.sketches import distinct_song_sketches, merge_song_sketches
    from airtally.sources import read_plays

    daily = distinct_song_sketches(read_plays(spark, f"{sf001}/plays.parquet"))
    got = {r["radio"]: r for r in merge_song_sketches(daily, ["radio"]).collect()}
    p = _keyed(brute.load(sf001, "plays"))
    for radio, g in p.groupby("radio"):
        true = len(set(zip(g["artist"], g["title"])))
        assert abs(got[radio]["approx_songs"] - true) <= max(1, math.ceil(0.05 * true)), radio
        assert got[radio]["plays"] == len(g)
