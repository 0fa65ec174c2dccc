"""Batches that fail half way, are repeated, or come from a stream. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from airtally.streaming.atomic_sink import FORMAT, read_atomic_table, register, write_atomically

SCHEMA = "id bigint, text string"


def rows_of(spark, path):
    return sorted(tuple(r) for r in read_atomic_table(spark, path, SCHEMA).collect())


def numbers(spark, first, end):
    return spark.range(first, end, numPartitions=3).select("id", F.concat(F.lit("é'\""), "id").alias("text"))


def test_failed_batch_leaves_nothing_and_repeats_replace(spark, tmp_path):
    path = str(tmp_path / "table")
    assert rows_of(spark, path) == []
    write_atomically(numbers(spark, 0, 30), path, "one")
    first = rows_of(spark, path)
    assert len(first) == 30
    second = numbers(spark, 30, 60_000)
    failing = second.withColumn("text", F.when(F.col("id") == 59_999, F.raise_error(F.lit("half way"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="half way"):
        write_atomically(failing, path, "two")
    assert len(os.listdir(f"{path}/data")) > 3  # some rows had been written
    assert rows_of(spark, path) == first
    for _ in range(2):
        write_atomically(second, path, "two")
        assert rows_of(spark, path) == first + sorted(tuple(r) for r in second.collect())
    write_atomically(second.limit(0), path, "two")
    assert rows_of(spark, path) == first


def test_streams_write_each_batch_once(spark, tmp_path):
    register(spark)
    path = str(tmp_path / "table")
    for run in range(2):
        numbers(spark, 10 * run, 10 * run + 10).write.mode("append").parquet(str(tmp_path / "in"))
        query = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in")).writeStream.format(FORMAT).option(
            "path", path).option("query", "q").option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True)
        query.start().awaitTermination()
        assert [r[0] for r in rows_of(spark, path)] == list(range(10 * run + 10))


def test_overwriting_is_refused(spark, tmp_path):
    register(spark)
    with pytest.raises(Exception, match="only appended to"):
        numbers(spark, 0, 3).write.format(FORMAT).option("path", str(tmp_path / "table")).mode("overwrite").save()
