"""Stored plays in folders by radio and air date, with days that can be replaced.

Plays lie under ``load=N/radio=R/humanDate=D``. A correction of a day is a new load, and
``days`` lists which load holds each day now. Nothing stored is changed or deleted: readers
that began earlier finish on the old day, and a load shows once all of it is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtally.schemas import PLAY_COLUMNS, PLAY_SCHEMA
from airtally.settings import make_folder

#: A folder name cannot tell an empty radio from a missing one, so files hold the radio, too.
STORED_RADIO = "storedRadio"
_STORED = T.StructType([*PLAY_SCHEMA.fields, T.StructField(STORED_RADIO, T.StringType())])
_DAYS = "humanDate bigint, load string, number bigint"


def write_by_radio_date(
    plays: DataFrame, folder: str, mode: str = "errorifexists", max_rows_per_file: int = 5_000_000
) -> None:
    """Write plays as Parquet folders by radio and humanDate.

    The write is rebalanced by (radio, humanDate): adaptive execution merges small
    folders' rows into few tasks and splits a busy radio-day over several, so neither
    one hot folder nor many tiny files result.
    """
    plays.withColumn(STORED_RADIO, F.col("radio")).hint("rebalance", "radio", "humanDate").write.mode(mode).option(
        "maxRecordsPerFile", max_rows_per_file
    ).partitionBy("radio", "humanDate").parquet(folder)


def _with_radio(stored: DataFrame) -> DataFrame:
    """Take the radio from the files only where the folder does not tell it, so that a filter
    on radio still chooses folders."""
    told = stored.where("radio is not null")
    return told.unionByName(stored.where("radio is null").withColumn("radio", F.col(STORED_RADIO)))


def read_by_radio_date(spark: SparkSession, folder: str) -> DataFrame:
    """Plays written by :func:`write_by_radio_date`, every value as it was."""
    return _with_radio(spark.read.schema(_STORED).parquet(folder)).select(*PLAY_COLUMNS)


class PlayStore:
    """Plays in ``folder``, of which single days can be replaced."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def days(self) -> DataFrame:
        """The load that holds each day, one row per day."""
        loads = self.spark.read.schema(_DAYS).parquet(make_folder(self.spark, f"{self.folder}/days"))
        return loads.groupBy("humanDate").agg(F.max(F.struct("number", "load")).alias("m")).select(
            "humanDate", "m.load", "m.number"
        )

    def read(self) -> DataFrame:
        """All plays as they stand now. A filter on radio or humanDate reads only those folders."""
        schema = T.StructType([*_STORED.fields, T.StructField("load", T.StringType())])
        stored = self.spark.read.schema(schema).parquet(make_folder(self.spark, f"{self.folder}/plays"))
        days = self.days().alias("d")  # a row for each date
        same_day = F.col("p.humanDate").eqNullSafe(F.col("d.humanDate")) & (F.col("p.load") == F.col("d.load"))
        return _with_radio(stored).alias("p").join(days, same_day, "left_semi").select(*PLAY_COLUMNS)

    def write(self, plays: DataFrame) -> str:
        """Store plays as a load that readers don't see yet, and return its name."""
        load = uuid.uuid4().hex
        write_by_radio_date(plays, f"{self.folder}/plays/load={load}")
        return load

    def read_load(self, load: str) -> DataFrame:
        """The plays of one load, shown or not."""
        return read_by_radio_date(self.spark, f"{self.folder}/plays/load={load}")

    def show(self, load: str, days: DataFrame) -> None:
        """Let ``load`` hold the days of ``days`` (humanDate) from now on, even those it has no plays of."""
        newest = self.days().agg(F.coalesce(F.max("number"), F.lit(-1)).alias("newest"))
        marks = days.select("humanDate").distinct().crossJoin(F.broadcast(newest)).select(
            F.col("humanDate").cast("bigint").alias("humanDate"), F.lit(load).alias("load"),
            (F.col("newest") + 1).alias("number"),
        )
        # One file appears at once or not at all.
        marks.coalesce(1).write.mode("append").parquet(f"{self.folder}/days")

    def add(self, plays: DataFrame) -> None:
        """Store plays that replace what is there of their days."""
        load = self.write(plays)
        self.show(load, self.read_load(load))
