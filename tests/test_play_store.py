"""Stored plays whose days are replaced, and the counts restated with them."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtally.functions.payload import decode
from airtally.plans import batch
from airtally.plans.corrections import replace_day
from airtally.schemas import COUNT_KEY, PLAY_SCHEMA
from airtally.sources import read_plays, read_topic
from airtally.sources.play_store import PlayStore
from tests.frames import spark_rows


def play(day, radio, artist, title):
    """A made-up play."""
    return (dt.datetime(2025, 3, 1, 12), title, artist, radio, day, 12, 0, artist, 2025, 3, 1)


def counted(df):
    return Counter(tuple(row) for row in df.select(*COUNT_KEY).collect())


@pytest.fixture
def store(spark, tmp_path):
    store = PlayStore(spark, str(tmp_path / "store"))
    rows = [
        play(1, "one", "A", "x"), play(1, "one", "A", "x"), play(1, "", "A", "x"), play(1, None, "A", None),
        play(2, "one", "A", "x"), play(2, "two", "B ", "y"), play(None, "one", "A", "x"),
    ]
    store.add(spark.createDataFrame(rows, PLAY_SCHEMA))
    return store


def test_replaced_day_restates_only_changed_counts(spark, store, tmp_path):
    before = counted(store.read())
    other_days = spark_rows(store.read().where("humanDate is null or humanDate != 1"))
    log = spark.createDataFrame([play(1, "one", "A", "x"), play(1, "", "A", "x"), play(1, "new", "C", "z")], PLAY_SCHEMA)
    restated = replace_day(store, 1, log, str(tmp_path / "restated"), str(tmp_path / "topic"))
    after = counted(store.read())
    expected = {key: (before[key], after[key]) for key in before | after if before[key] != after[key]}
    assert {tuple(r[:3]): tuple(r[3:]) for r in restated.collect()} == expected
    assert expected == {("one", "A", "x"): (4, 3), (None, "A", None): (1, 0), ("new", "C", "z"): (0, 1)}
    assert spark_rows(store.read().where("humanDate is null or humanDate != 1")) == other_days
    published = decode(read_topic(spark, str(tmp_path / "topic/data"))).select(*COUNT_KEY, "count").collect()
    assert {tuple(r[:3]): r[3] for r in published} == {key: new for key, (_, new) in expected.items()}
    again = replace_day(store, 1, log, str(tmp_path / "again"), str(tmp_path / "topic"))
    assert again.collect() == [] and counted(store.read()) == after


def test_day_can_become_empty_and_failures_leave_it(spark, store, tmp_path):
    before = spark_rows(store.read())
    with pytest.raises(ValueError, match="other dates"):
        replace_day(store, 1, store.read(), str(tmp_path / "a"), str(tmp_path / "topic"))
    store.write(store.read().where("humanDate = 2"))  # a job that died before it showed its load
    assert spark_rows(store.read()) == before
    replace_day(store, 1, store.read().limit(0), str(tmp_path / "b"), str(tmp_path / "topic"))
    assert store.read().where("humanDate = 1").isEmpty()
    assert store.read().count() == 3


def test_stored_folders_keep_every_value(spark, odd, tmp_path):
    out = str(tmp_path / "by_radio")
    plays = read_plays(spark, f"{odd}/plays.parquet")
    plays.unionByName(plays.limit(5).withColumn("radio", F.lit(""))).write.parquet(str(tmp_path / "plays.parquet"))
    expected = spark_rows(spark.read.parquet(str(tmp_path / "plays.parquet")))
    assert spark_rows(batch.partition_plays_by_radio_date(spark, str(tmp_path), out)) == expected
    with pytest.raises(Exception, match="exists"):
        batch.partition_plays_by_radio_date(spark, str(tmp_path), out)
    assert spark_rows(batch.partition_plays_by_radio_date(spark, str(tmp_path), out, overwrite=True)) == expected


def test_filters_choose_folders(store):
    plan = store.read().where("radio = 'one' and humanDate = 1")._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "(radio#" in filters and "(humanDate#" in filters


def test_documents_can_be_exported_again(spark, tiny, tmp_path):
    out = str(tmp_path / "documents")
    first = spark_rows(batch.export_serving_documents(spark, tiny, out))
    assert first and spark_rows(batch.export_serving_documents(spark, tiny, out, overwrite=True)) == first
