"""Ordered-sequence queries against pandas versions over the odd tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from airtally.plans import batch
from tests import brute
from tests.frames import assert_same_rows, spark_rows


def test_back_to_back_repeats(spark, odd):
    p = brute.load(odd, "plays")
    p = p[p["timestamp"].notna() & p["radio"].notna()]
    p = p.sort_values(["radio", "timestamp", "artist", "title", "allArtists"], na_position="first", kind="stable")
    out = []
    for radio, g in p.groupby("radio", sort=False):
        recs = g.to_dict("records")
        for a, b in zip(recs, recs[1:]):
            if a["artist"] is not None and a["title"] is not None and a["artist"] == b["artist"] and a["title"] == b["title"]:
                exact = all((pd.isna(a[c]) and pd.isna(b[c])) or a[c] == b[c] for c in brute.PLAY_COLUMNS)
                gap = int((b["timestamp"] - a["timestamp"]).total_seconds() // 1)
                out.append({"radio": radio, "artist": a["artist"], "title": a["title"], "first_ts": a["timestamp"],
                            "second_ts": b["timestamp"], "gap_s": gap, "exact_repeat": exact})
    expected = pd.DataFrame(out)
    df = batch.back_to_back_repeats(spark, odd)
    # Rows tied in the whole ordering may pair either way round; compare pair identity.
    cols = ["radio", "artist", "title", "first_ts", "second_ts", "gap_s"]
    assert_same_rows(spark_rows(df.select(*cols)), brute.frame_rows(expected, cols), "back_to_back")


def test_radio_airtime_sessions(spark, odd):
    p = brute.load(odd, "plays")
    p = p[p["timestamp"].notna() & p["radio"].notna()].sort_values(["radio", "timestamp"])
    gap = pd.Timedelta(minutes=30)
    out = []
    for radio, g in p.groupby("radio"):
        ts = g["timestamp"].tolist()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last >= gap:
                out.append((radio, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((radio, start, last + gap, n))
    expected = pd.DataFrame(out, columns=["radio", "session_start", "session_end", "plays"])
    df = batch.radio_airtime_sessions(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(expected, df.columns), "sessions")


def test_rotation_gap_per_title(spark, odd):
    p = brute.load(odd, "plays").drop_duplicates()
    p = p[p["timestamp"].notna() & p["radio"].notna() & p["artist"].notna() & p["title"].notna()]
    out = []
    for (radio, artist, title), g in p.groupby(["radio", "artist", "title"]):
        ts = sorted(g["timestamp"].tolist())
        if len(ts) < 2:
            continue
        gaps = [int((b - a).total_seconds() // 1) for a, b in zip(ts, ts[1:])]
        avg = (ts[-1] - ts[0]).total_seconds() / (len(ts) - 1)
        out.append((radio, artist, title, len(ts), min(gaps), avg, max(gaps)))
    cols = ["radio", "artist", "title", "plays", "min_gap_s", "avg_gap_s", "max_gap_s"]
    expected = pd.DataFrame(out, columns=cols)
    df = batch.rotation_gap_per_title(spark, odd)
    assert_same_rows(spark_rows(df.select(*cols)), brute.frame_rows(expected, cols), "rotation")


def test_offset_gaps_law(spark, sf001):
    gaps = batch.offset_gaps(spark, sf001).groupBy("topic", "partition").agg(F.sum("missing").alias("m"))
    bounds = batch.topic_partition_profile(spark, sf001).select(
        "topic", "partition", (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("m")
    ).where("m > 0")
    assert_same_rows(spark_rows(gaps), spark_rows(bounds), "gaps")
