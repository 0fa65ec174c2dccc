"""Per-key reductions of the changelog against pandas versions."""

from __future__ import annotations

import pandas as pd
import pytest

from airtally.plans import batch
from tests import brute
from tests.frames import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def valid(odd):
    return brute.valid_messages(odd)


def test_latest_count_per_key(spark, odd, valid):
    v = valid.sort_values(["offset", "partition"])
    expected = v.groupby(brute.KEY, as_index=False).last()
    df = batch.latest_count_per_key(spark, odd)
    cols = ["radio", "artist", "title", "count", "partition", "offset"]
    assert_same_rows(spark_rows(df.select(*cols)), brute.frame_rows(expected, cols), "latest")


def test_key_totals_and_artist_totals(spark, odd, valid):
    kt = valid.groupby(brute.KEY).agg(total=("count", "max"), messages=("count", "size")).reset_index()
    df = batch.key_totals_from_changelog(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(kt, df.columns), "key_totals")
    v = valid.sort_values(["offset", "partition"])
    latest = v.groupby(brute.KEY, as_index=False).last()
    at = latest.groupby("artist")["count"].sum().reset_index()
    df = batch.artist_total_latest(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(at, df.columns), "artist_total_latest")


def _deltas(valid: pd.DataFrame) -> pd.DataFrame:
    v = valid.sort_values(["timestamp", "partition", "offset"]).copy()
    v["prior_max"] = v.groupby(brute.KEY)["count"].transform(lambda s: s.cummax().shift(1))
    v["delta"] = [
        c if pd.isna(p) else max(c - int(p), 0) for c, p in zip(v["count"], v["prior_max"])
    ]
    return v


def test_changelog_deltas(spark, odd, valid):
    expected = _deltas(valid)
    df = batch.changelog_deltas(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(expected, df.columns), "deltas")


def test_count_regressions(spark, odd, valid):
    v = _deltas(valid)
    expected = v[v["prior_max"].notna() & (v["count"] < v["prior_max"])].copy()
    expected["prior_max"] = expected["prior_max"].astype("int64")
    df = batch.count_regressions(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(expected, df.columns), "regressions")


def test_dedupe_redelivered(spark, odd, valid):
    v = valid.sort_values(["timestamp", "partition", "offset"])
    g = v.groupby(["radio", "artist", "title", "count"], as_index=False)
    expected = g.first().merge(g.size().rename(columns={"size": "copies"}))
    df = batch.dedupe_redelivered_messages(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(expected, df.columns), "dedupe")


def test_messages_per_hour_law(spark, sf001):
    from pyspark.sql import functions as F

    df = batch.messages_per_hour(spark, sf001)
    assert df.agg(F.sum("messages")).first()[0] == 14288
