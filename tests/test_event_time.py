"""Event-time jobs: watermarked windows, stream de-duplication, lateness and the app."""

from __future__ import annotations

from pathlib import Path

import pandas as pd

from airtally.plans import batch
from tests import brute
from tests.frames import assert_same_rows, spark_rows


def test_late_play_report(spark, odd):
    p = brute.load(odd, "plays")
    p = p[p["timestamp"].notna()].copy()
    seen = p["timestamp"].cummax().shift(1)
    p["late"] = p["timestamp"] < seen - pd.Timedelta(minutes=10)
    p["day"] = p["timestamp"].dt.tz_convert("UTC").dt.date
    key = [p["radio"].fillna("\u0000"), p["day"]]
    want = pd.DataFrame({"plays": p.groupby(key).size(), "late_plays": p["late"].groupby(key).sum()}).reset_index()
    want.columns = ["radio", "day", "plays", "late_plays"]
    want["radio"] = want["radio"].replace("\u0000", None)
    got = batch.late_play_report(spark, odd).select("radio", "day", "plays", "late_plays")
    assert_same_rows(spark_rows(got), brute.frame_rows(want, got.columns), "late")
    assert want["late_plays"].sum() > 0
