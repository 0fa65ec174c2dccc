"""Streaming jobs: results independent of micro-batch splits, replay-safe sinks, and
agreement with the batch computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airtally.operators import offsets
from airtally.plans import batch
from airtally.schemas import PLAY_COLUMNS
from airtally.sources import read_plays
from airtally.streaming import foreach_sink, producer
from tests.frames import assert_same_rows, spark_rows


def _stage_in_parts(spark, data_dir, folder, parts=3):
    """Write the plays as ``parts`` files in arrival order, oldest first."""
    plays = read_plays(spark, f"{data_dir}/plays.parquet").select("*", F.col("_metadata.row_index").alias("i"))
    n = plays.count()
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        plays.where((F.col("i") >= lo) & (F.col("i") < hi)).select(*PLAY_COLUMNS).coalesce(1).write.mode(
            "append").parquet(folder)


def test_foreach_writer_keeps_values_as_data(spark, tmp_path):
    # Titles made up for the test: apostrophes, quotes, accents and a long title.
    titles = ["We're Home", "We’re Home", 'Say "Hi"', "Café", "x" * 400]
    rows = [("north fm", "Mira Holt", t, i + 1, i, 0) for i, t in enumerate(titles)] + [("north fm", "Mira Holt", titles[0], 9, 2, 1)]
    valid = spark.createDataFrame(
        rows, "radio string, artist string, title string, count bigint, offset bigint, partition int"
    )
    w = foreach_sink.KeyedRowWriter(str(tmp_path / "t"))
    w.open(0, 0)
    for r in foreach_sink.rows_for_writer(valid).collect():
        w.process(r)
    w.close(None)
    got = {r["title"]: r["count"] for r in foreach_sink.keyed_table(spark, str(tmp_path / "t")).collect()}
    assert got == {"We're Home": 9, "We’re Home": 2, 'Say "Hi"': 3, "Café": 4, "x" * 400: 5}


def test_each_batch_publishes_cumulative_counts(spark, odd, tmp_path):
    from airtally.functions.payload import decode

    staged = str(tmp_path / "in")
    _stage_in_parts(spark, odd, staged)
    producer.start_producer(
        spark, staged, str(tmp_path / "cp"), "Juno Marrow", topic_folder=str(tmp_path / "topic"),
        max_files_per_trigger=1,
    ).awaitTermination(600)
    # Which input file each play came from, in the order the files were consumed.
    files = sorted({r[0] for r in spark.read.parquet(staged).select(F.input_file_name()).distinct().collect()},
                   key=lambda f: spark.read.parquet(f).select(F.col("_metadata.file_modification_time")).first()[0])
    plays = read_plays(spark, staged).where(F.col("artist") == "Juno Marrow").withColumn("f", F.input_file_name())
    published = decode(spark.read.parquet(str(tmp_path / "topic" / "data")), prefix="d_")
    for batch_id, _ in enumerate(files):
        upto = plays.where(F.col("f").isin(files[: batch_id + 1]))
        totals = upto.groupBy("radio", "artist", "title").agg(F.count(F.lit(1)).alias("count"))
        touched = plays.where(F.col("f") == files[batch_id]).select("radio", "artist", "title").distinct()
        want = totals.alias("t").join(
            touched.alias("k"),
            F.col("t.radio").eqNullSafe(F.col("k.radio")) & F.col("t.artist").eqNullSafe(F.col("k.artist"))
            & F.col("t.title").eqNullSafe(F.col("k.title")), "left_semi")
        got = published.where(F.col("batch_id") == batch_id).select(
            F.col("d_radio").alias("radio"), F.col("d_artist").alias("artist"), F.col("d_title").alias("title"),
            F.col("d_count").alias("count"))
        assert_same_rows(spark_rows(got), spark_rows(want), f"batch {batch_id}")


def test_repeated_batch_is_published_once(spark, tmp_path):
    from airtally.functions.payload import encode_counts
    from airtally.schemas import COUNT_KEY
    from airtally.streaming.topic_sink import FolderTopicWriter

    writer = FolderTopicWriter(str(tmp_path / "t"), "airplay-counts", COUNT_KEY, encode_counts())
    schema = "radio string, artist string, title string, count bigint"
    # Made-up changes: two keys, an empty batch, then one key again in a batch that is repeated.
    writer(spark.createDataFrame([("r1", "a", "x", 1), ("r2", "a", "y", 1)], schema), 0)
    writer(spark.createDataFrame([], schema), 1)
    last = spark.createDataFrame([("r1", "a", "x", 2)], schema)
    writer(last, 2)
    files = set(spark.read.parquet(str(tmp_path / "t" / "data")).inputFiles())
    writer(last, 2)
    topic = spark.read.parquet(str(tmp_path / "t" / "data"))
    assert set(topic.inputFiles()) == files
    assert sorted(r["offset"] for r in topic.collect()) == [0, 0, 2]
