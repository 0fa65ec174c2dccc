"""Play quality jobs against pandas versions over the odd tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from airtally.operators import quality
from airtally.plans import batch
from airtally.sources import read_plays
from tests import brute
from tests.frames import assert_same_rows, spark_rows


def test_normalized_artist_counts_and_variants(spark, odd):
    p = brute.load(odd, "plays")
    a = p[p["artist"].notna()].copy()
    a["norm"] = a["artist"].map(brute.fold)
    a = a[a["norm"] != ""]
    per = a.groupby(["norm", "artist"]).size().reset_index(name="n")
    per = per.sort_values(["norm", "n", "artist"], ascending=[True, False, True])
    disp = per.groupby("norm").first().reset_index()
    tot = per.groupby("norm")["n"].sum().reset_index(name="plays")
    expected = disp.merge(tot).rename(columns={"norm": "norm_artist", "artist": "display_artist"})
    df = batch.normalized_artist_counts(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(expected, df.columns), "normalized")

    var = per.groupby("norm").agg(variants=("artist", lambda s: sorted(s)), plays=("n", "sum")).reset_index()
    var = var[var["variants"].map(len) >= 2].rename(columns={"norm": "norm_artist"})
    df = batch.artist_name_variants(spark, odd).where(F.col("norm_artist") != "")
    assert_same_rows(spark_rows(df), brute.frame_rows(var, df.columns), "variants")


def test_dedupe_plays_law(spark, odd):
    df = batch.dedupe_plays(spark, odd)
    assert df.agg(F.sum("copies")).first()[0] == brute.load(odd, "plays").shape[0]
    assert df.count() == brute.load(odd, "plays").drop_duplicates().shape[0]


def test_validate_plays(spark, odd):
    p = brute.load(odd, "plays")

    def reason(r):
        if pd.isna(r["timestamp"]):
            return "null_timestamp"
        for c in ("radio", "artist", "title"):
            if r[c] is None or r[c].strip(" ") == "":
                return "null_key"
        t = r["timestamp"].tz_convert("UTC")
        want = {"humanDate": t.year * 10000 + t.month * 100 + t.day, "year": t.year, "month": t.month,
                "day": t.day, "hour": t.hour, "minute": t.minute}
        if any(not pd.isna(r[c]) and int(r[c]) != v for c, v in want.items()):
            return "date_mismatch"
        return None

    expected = p.assign(reason=[reason(r) for r in p.to_dict("records")])
    got = batch.validate_plays(spark, odd).groupBy("reason").count()
    want = expected.groupby("reason", dropna=False).size().reset_index(name="count")
    assert_same_rows(spark_rows(got), brute.frame_rows(want, ["reason", "count"]), "validate")


def test_play_quality_report(spark, odd):
    p = brute.load(odd, "plays")
    a = p[p["artist"].notna()].copy()
    a["norm"] = a["artist"].map(brute.fold)
    per = a.groupby(["norm", "artist"]).size().reset_index(name="n")
    per = per.sort_values(["norm", "n", "artist"], ascending=[True, False, True])
    usual = dict(per.groupby("norm").first()["artist"].items())
    p["variant"] = [a_ is not None and a_ == a_ and usual[brute.fold(a_)] != a_ for a_ in p["artist"]]
    key = p["radio"].fillna("\u0000")
    dup = p.astype(str).duplicated()
    out = pd.DataFrame({
        "rows": p.groupby(key).size(),
        "null_timestamp": p["timestamp"].isna().groupby(key).sum(),
        "null_title": p["title"].isna().groupby(key).sum(),
        "null_artist": p["artist"].isna().groupby(key).sum(),
        "repeated": dup.groupby(key).sum(),
        "variant_artist": p["variant"].groupby(key).sum(),
    }).reset_index(names="radio")
    out["radio"] = out["radio"].replace("\u0000", None)
    df = batch.play_quality_report(spark, odd)
    assert_same_rows(spark_rows(df), brute.frame_rows(out, df.columns), "quality")


def test_new_titles_and_first_play(spark, odd):
    p = brute.load(odd, "plays")
    p = p[p["timestamp"].notna() & p["artist"].notna() & p["title"].notna()]
    fp = batch.first_play_per_title(spark, odd)
    g = p.groupby(["artist", "title"])
    first = g["timestamp"].min().rename("first_ts")
    assert fp.count() == len(first)
    r = p[p["radio"].notna()]
    firsts = r.groupby(["radio", "artist", "title"])["timestamp"].min().reset_index()
    firsts["day"] = firsts["timestamp"].dt.tz_convert("UTC").dt.date
    overall = firsts.groupby(["artist", "title"])["timestamp"].transform("min")
    firsts["is_overall"] = firsts["timestamp"] == overall
    got = batch.new_titles_per_day(spark, odd)
    assert got.agg(F.sum("new_on_radio")).first()[0] == len(firsts)
    assert got.agg(F.sum("new_overall")).first()[0] == int(firsts["is_overall"].sum())
    active = r.assign(day=r["timestamp"].dt.tz_convert("UTC").dt.date)[["radio", "day"]].drop_duplicates()
    assert got.count() == len(active)


def test_partitioned_copy_reads_back_the_same_rows(spark, odd):
    from airtally.sources import read_plays

    back = batch.partition_plays_by_radio_date(spark, odd)
    src = read_plays(spark, f"{odd}/plays.parquet")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_tasks_that_look_for_repeats_grow_in_number(spark, tiny):
    plays = read_plays(spark, f"{tiny}/plays.parquet")
    dealt = quality.dealt_plays(plays, rows_per_task=plays.count() // 20)
    assert dealt.rdd.getNumPartitions() >= 20
    assert dealt.count() == plays.count()


def test_tasks_that_look_for_repeats_are_not_joined(spark, tiny):
    """Plays that repeat their columns compress well, so tasks of a small size can hold many of them."""
    plays = read_plays(spark, f"{tiny}/plays.parquet")
    limit = plays.count() // 4
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        task = F.spark_partition_id().alias("task")
        largest = quality.dealt_plays(plays, rows_per_task=limit).groupBy(task).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert largest < 1.3 * limit
