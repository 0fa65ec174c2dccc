"""Streams on folders named by URI, and restarts of the upsert consumer. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from airtally.operators import offsets
from airtally.schemas import ENVELOPE_SCHEMA
from airtally.sources import  stream_topic

AT = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


def _messages(spark, folder, counts, first):
    rows = [
        (None, bytearray(json.dumps({"radio": "bay", "artist": "Lio", "title": title, "count": n}).encode()),
         "spins", 0, first + i, AT, 0)
        for i, (title, n) in enumerate(counts)
    ]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_folder_is_streamed_by_path_and_by_uri(spark, tmp_path, scheme):
    folder = f"{tmp_path}/topic.parquet"
    _messages(spark, folder, [("a", 1), ("b", 2)], 0)
    query = stream_topic(spark, scheme + folder).writeStream.format("parquet").option(
        "checkpointLocation", f"{tmp_path}/cp").trigger(availableNow=True).start(f"{tmp_path}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


@pytest.fixture(params=["true", "false"])
def success_files(spark, request):
    """Run with and without the files that mark complete writes."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", request.param)
    yield
    conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
