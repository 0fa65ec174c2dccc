"""Per-artist totals that outlive the checkpoint of their query.

Each micro-batch writes the totals it changed together with the offsets it consumed, as one
batch of an atomic table. A query without a checkpoint takes its first state from the stored
totals and goes on after the stored offsets, so no message is missed or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from airtally.operators import messages, offsets
from airtally.streaming.atomic_sink import read_atomic_table, write_atomically
from airtally.streaming.consumers import first_starts, query_id

_CHANGED = "artist string, count bigint, consumed array<struct<partition:int,offset:bigint>>"
_STORED = f"{_CHANGED}, topic string, run bigint, batch bigint"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on the executors' disks instead of in memory."""
    settings = {
        _PROVIDER: _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # else every write reads first
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class RunningTotal(StatefulProcessor):
    """An artist's total: it starts at ``initial`` or the stored total and adds every count."""

    def __init__(self, initial: int) -> None:
        self.initial = initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "count bigint")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.total.update((int(initialState["count"].iloc[0]),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        total = self.total.get()[0] if self.total.exists() else self.initial
        consumed: dict[int, int] = {}
        for part in rows:
            total += int(part["count"].sum())
            for partition, offset in part.groupby("partition")["offset"].max().items():
                consumed[partition] = max(int(offset), consumed.get(partition, -1))
        self.total.update((total,))
        positions = [{"partition": int(partition), "offset": offset} for partition, offset in consumed.items()]
        yield pd.DataFrame({"artist": [key[0]], "count": [total], "consumed": [positions]})

    def close(self) -> None:
        pass


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return read_atomic_table(spark, table, _STORED)


def stored_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest total of every artist."""
    newest = F.max(F.struct("run", "batch", "count")).alias("t")
    return _stored(spark, table).groupBy("artist").agg(newest).select("artist", "t.count")


def start_positions(spark: SparkSession, table: str) -> DataFrame:
    """First offset per topic partition that no stored total contains.

    Malformed messages after it may be read again; they change no total.
    """
    consumed = _stored(spark, table).select("topic", F.explode("consumed").alias("c"))
    return consumed.groupBy("topic", "c.partition").agg((F.max("c.offset") + 1).alias("start"))


def start_stored_totals(
    topic_stream: DataFrame, topic: str, table: str, checkpoint: str, initial: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep per-artist totals of one topic in the atomic ``table``.

    With its checkpoint the query continues from there, without it from the table.
    """
    spark = topic_stream.sparkSession
    run = (_stored(spark, table).agg(F.max("run")).first()[0] or 0) + 1
    # Kept inside the checkpoint, as they must be lost with it.
    starts = first_starts(start_positions(spark, table), f"{checkpoint.rstrip('/')}/starts")
    valid = messages.valid_messages(offsets.messages_from(topic_stream, starts))
    totals = valid.select("artist", "partition", "offset", "count").groupBy("artist").transformWithStateInPandas(
        RunningTotal(initial), outputStructType=_CHANGED, outputMode="Update", timeMode="None",
        initialState=stored_totals(spark, table).groupBy("artist"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Artists that only brought their stored total along have consumed nothing.
        rows = batch.select(
            "*", F.lit(topic).alias("topic"), F.lit(run).cast("bigint").alias("run"),
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        write_atomically(rows, table, f"{query_id(batch.sparkSession)}-{batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):  # Spark keeps such state nowhere else
        return writer.start()
