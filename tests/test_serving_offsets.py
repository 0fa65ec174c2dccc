"""Serving table and offset ledger rules on small hand-made tables and stored data.

The hand-made serving rows, ledgers and topics below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airtally.operators import offsets, serving
from airtally.plans import batch
from airtally.schemas import LEDGER_SCHEMA, SERVING_SCHEMA
from tests.frames import assert_same_rows, spark_rows

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _serving(spark, rows):
    return spark.createDataFrame(
        [(r, t, a, c, v, T0 + dt.timedelta(minutes=m)) for r, t, a, c, v, m in rows], SERVING_SCHEMA
    )


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(c, t, p, o, b, T0 + dt.timedelta(minutes=m)) for c, t, p, o, b, m in rows], LEDGER_SCHEMA
    )


def test_current_rows_rules(spark):
    s = _serving(spark, [
        ("coast 88", "Salt Garden", "Ines Tarr", 61, 3, 0),
        ("coast 88", "Salt Garden", "Ines Tarr", 12, 4, 1),   # a later version wins even when lower
        ("valley one", "Glass Harbour", "The Ferns", 7, 9, 0),
        ("valley one", "Glass Harbour", "The Ferns", 7, 9, 9),         # replayed row changes nothing
        ("valley one", "Glass Harbour", "The Ferns", 8, 9, 3),         # same version: latest written_at wins
    ])
    got = {(r["title"], r["count"]) for r in serving.current_counts(s).collect()}
    assert got == {("Salt Garden", 12), ("Glass Harbour", 7)}


def test_upsert_is_replay_safe(spark):
    s = _serving(spark, [("hill radio", "L’Heure Bleue", "Duo Okapi", 4, 2, 0)])
    newest = spark.createDataFrame(
        [("hill radio", "L’Heure Bleue", "Duo Okapi", 9, 5023, 0)],
        "radio string, title string, artist string, count bigint, offset bigint, partition int",
    )
    once = s.unionByName(serving.upsert_rows(newest))
    twice = once.unionByName(serving.upsert_rows(newest))
    assert spark_rows(serving.current_counts(once)) == spark_rows(serving.current_counts(twice))
    assert serving.current_counts(twice).first()["count"] == 9


def test_summary_of_empty_table(spark):
    r = serving.table_summary(_serving(spark, [])).collect()
    assert len(r) == 1 and r[0]["is_empty"] and r[0]["row_count"] == 0 and r[0]["first_radio"] is None


def test_as_of_after_last_write_equals_current(spark, sf001):
    late = batch.serving_counts_as_of(spark, sf001, at="2030-01-01 00:00:00").drop("version")
    assert_same_rows(spark_rows(late), spark_rows(batch.current_serving_counts(spark, sf001)), "as_of")


def test_compacted_table_reads_the_same(spark, sf001):
    compact = serving.current_counts(batch.compact_serving_table(spark, sf001))
    assert_same_rows(spark_rows(compact), spark_rows(batch.current_serving_counts(spark, sf001)), "compact")


def test_upsert_serving_counts_twice(spark, sf001, tmp_path):
    out = str(tmp_path / "upserts")
    first = batch.upsert_serving_counts(spark, sf001, out_dir=out)
    rows = spark_rows(first)
    again = batch.upsert_serving_counts(spark, sf001, out_dir=out)
    assert spark_rows(again) == rows


def test_resume_positions_cases(spark):
    topic = spark.createDataFrame(
        [("spins", 1, 5), ("spins", 3, 1), ("spins", 12, 1), ("spins", 8, 1), ("jingles", 0, 0)],
        "topic string, partition int, offset bigint",
    )
    ledger = _ledger(spark, [
        ("c", "spins", 1, 640, 0, 0), ("c", "spins", 1, 600, 1, 5),   # replayed lower offset later
        ("c", "spins", 12, 22, 0, 0), ("c", "spins", 3, 31, 0, 0), ("c", "jingles", 0, 0, 0, 0),
        ("d", "spins", 1, 640, 0, 0),
    ])
    got = {r["consumer"]: r["starting_offsets"] for r in offsets.resume_positions(ledger, topic).collect()}
    assert got["c"] == '{"jingles":{"0":1},"spins":{"1":641,"3":32,"8":-2,"12":23}}'
    assert got["d"] == '{"spins":{"1":641,"3":-2,"8":-2,"12":-2}}'
    assert offsets.starting_offsets_text(ledger, topic, "nobody") == "earliest"
    starts = offsets.start_offsets(ledger, "d", "spins", replay_last=True).collect()
    assert [(r["partition"], r["start"]) for r in starts] == [(1, 640)]


def test_compacted_ledger_gives_same_positions(spark, sf001):
    full = batch.resume_positions(spark, sf001)
    compact = batch.compact_offset_ledger(spark, sf001)
    from airtally.sources import read_topic

    topic = read_topic(spark, f"{sf001}/changelog_messages.parquet")
    assert spark_rows(offsets.resume_positions(compact, topic)) == spark_rows(full)


def test_ledger_replays(spark):
    ledger = _ledger(spark, [
        ("c", "t", 0, 10, 0, 0), ("c", "t", 0, 20, 1, 1), ("c", "t", 0, 15, 0, 2),
        ("c", "t", 0, 15, 0, 2), ("c", "t", 0, 25, 2, 3),
    ])
    got = [(r["offset"], r["prior_max"]) for r in offsets.ledger_replays(ledger).collect()]
    assert got == [(15, 20)]


def test_record_consumed_offsets(spark, sf001):
    got = batch.record_consumed_offsets(spark, sf001)
    mine = got.where(F.col("consumer") == "serving-upsert").where(F.col("topic") == "airplay-counts")
    maxes = batch.max_offsets_per_partition(spark, sf001)
    assert_same_rows(spark_rows(mine.drop("consumer")), spark_rows(maxes), "recorded")


def test_conform_binds_by_name_and_widens(spark):
    import pytest

    from airtally.operators.counts import conform

    df = spark.createDataFrame([(1, "x", 7)], "humanDate int, title string, extra int")
    out = conform(df, [("title", "string"), ("humanDate", "bigint")])
    assert dict(out.dtypes) == {"humanDate": "bigint", "title": "string", "extra": "int"}
    with pytest.raises(ValueError, match="radio"):
        conform(df, [("title", "string"), ("radio", "string")])
    with pytest.raises(ValueError, match="title"):
        conform(df.withColumn("title", F.lit(1.5)), [("title", "string")])


def test_export_documents_format(spark):
    s = _serving(spark, [("north fm", 'Say "Hi"', "Mira Holt", 3, 2, 0), ("north fm", 'Say "Hi"', "Mira Holt", 1, 1, 0)])
    doc = serving.serving_documents(s).first()
    assert doc["doc_id"] == "north fm\u001fSay \"Hi\"\u001fMira Holt"
    assert doc["doc"] == '{"radio":"north fm","title":"Say \\"Hi\\"","artist":"Mira Holt","count":3,"version":2}'


def test_serving_table_growth(spark, odd):
    import pandas as pd

    from tests import brute

    s = brute.load(odd, "serving_counts")
    s["day"] = s["written_at"].dt.tz_convert("UTC").dt.date
    first = s.groupby(["radio", "title", "artist"])["day"].min().value_counts()
    appended = s["day"].value_counts()
    days = sorted(set(first.index) | set(appended.index))
    rows = keys = 0
    want = []
    for d in days:
        a, k = int(appended.get(d, 0)), int(first.get(d, 0))
        rows, keys = rows + a, keys + k
        want.append((d, a, k, rows, keys, rows / keys))
    want = pd.DataFrame(want, columns=["day", "appended", "new_keys", "rows_so_far", "keys_so_far", "amplification"])
    got = batch.serving_table_growth(spark, odd)
    from tests.brute import frame_rows

    assert_same_rows(spark_rows(got), frame_rows(want, got.columns), "growth")


def test_consumer_catch_up_estimate(spark, odd):
    from tests import brute

    ledger = brute.load(odd, "offset_ledger")
    lag = {(r["consumer"], r["topic"]): 0 for r in batch.consumer_lag(spark, odd).collect()}
    for r in batch.consumer_lag(spark, odd).collect():
        lag[(r["consumer"], r["topic"])] += r["lag"]
    rates: dict = {}
    for (c, t, p), g in ledger.groupby(["consumer", "topic", "partition"]):
        hours = (g["committed_at"].max() - g["committed_at"].min()).total_seconds() / 3600
        if hours > 0:
            rates[(c, t)] = rates.get((c, t), 0.0) + (g["offset"].max() - g["offset"].min()) / hours
    got = {(r["consumer"], r["topic"]): r for r in batch.consumer_catch_up_estimate(spark, odd).collect()}
    assert set(got) == set(lag)
    for key, r in got.items():
        assert r["behind"] == lag[key]
        want = rates.get(key)
        assert (r["per_hour"] is None) == (want is None)
        if want is not None:
            assert abs(r["per_hour"] - want) < 1e-6 * max(1.0, want)


def test_missing_declared_column_reads_as_null(spark, tmp_path):
    from airtally.sources import read_plays

    folder = str(tmp_path / "plays")
    spark.createDataFrame([("t", "a", "r")], "title string, artist string, radio string").write.parquet(folder)
    row = read_plays(spark, folder).first()
    assert row["allArtists"] is None and row["title"] == "t" and len(row) == 11


def test_unreadable_ledger_is_an_error(spark, tmp_path):
    import pytest

    from airtally.sources import read_ledger

    with pytest.raises(Exception):
        read_ledger(spark, str(tmp_path / "no-such-ledger")).count()
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception):
        read_ledger(spark, str(broken)).count()


def test_kafka_reader_options(spark):
    from airtally.sources.topic import kafka_options

    topic = spark.createDataFrame([("airplay-counts", 0, 5), ("airplay-counts", 1, 9)],
                                  "topic string, partition int, offset bigint")
    ledger = _ledger(spark, [("c", "airplay-counts", 0, 4, 0, 0)])
    start = offsets.starting_offsets_text(ledger, topic, "c")
    opts = kafka_options("broker:9092", "airplay-counts", start, max_offsets_per_trigger=1000)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "airplay-counts",
        "startingOffsets": '{"airplay-counts":{"0":5,"1":-2}}',
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
    }
    assert "group.id" not in opts and "enable.auto.commit" not in opts
