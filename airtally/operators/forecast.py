"""Next-day airplay forecast per radio and artist.

Daily plays per (radio, artist) are reduced to a handful of features for each
target day: plays the day before, a week before, and the means over the last three
and seven days. Several simple forecasters built from them are back-tested on the
days before the target, and the one with the lowest mean absolute error is applied to
the target day. The day-before forecast is one of the candidates, so the chosen
forecaster never back-tests worse than it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.timeparts import MICROS_PER_DAY, utc_date
from airtally.settings import ensure_checkpoint_dir

PAIR = ["radio", "artist"]

# Forecasters over the features: name -> expression text.
CANDIDATES = {
    "previous_day": "last1",
    "mean_3": "sum3 / 3",
    "mean_7": "sum7 / 7",
    "blend": "0.5 * last1 + 0.5 * sum7 / 7",
    "weekly_blend": "0.4 * last1 + 0.3 * sum7 / 7 + 0.3 * last7",
    # The median has the lowest absolute error of all forecasts. For Poisson counts it is about
    # the mean plus a third, rounded down: 0 for rarely played artists.
    "median_7": "floor(sum7 / 7 + 1 / 3)",
}


def daily_plays(plays: DataFrame) -> DataFrame:
    """Plays per radio, artist and UTC day."""
    rows = plays.where(
        F.col("timestamp").isNotNull() & F.col("radio").isNotNull() & F.col("artist").isNotNull()
    )
    return rows.groupBy(*PAIR, utc_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def features(daily: DataFrame) -> DataFrame:
    """Features of each (radio, artist, target day) from the seven days before it.

    Every daily count feeds the seven target days after it; pairs without plays in
    those seven days have no row for the target.
    """
    spread = daily.select(*PAIR, "day", "n", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("lag"))
    spread = spread.withColumn("target", F.date_add("day", F.col("lag")))
    return spread.groupBy(*PAIR, "target").agg(
        F.sum(F.when(F.col("lag") == 1, F.col("n")).otherwise(0)).alias("last1"),
        F.sum(F.when(F.col("lag") == 7, F.col("n")).otherwise(0)).alias("last7"),
        F.sum(F.when(F.col("lag") <= 3, F.col("n")).otherwise(0)).alias("sum3"),
        F.sum("n").alias("sum7"),
    )


def next_day_forecast(plays: DataFrame, backtest_days: int = 7) -> DataFrame:
    """Forecast plays per (radio, artist) on the latest day from the days before it."""
    ensure_checkpoint_dir(plays.sparkSession)
    known = plays.where(F.col("radio").isNotNull() & F.col("artist").isNotNull())
    latest = known.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    # The first back-tested day looks seven days back; the scan can skip what is older.
    oldest = (latest // MICROS_PER_DAY - backtest_days - 7) * MICROS_PER_DAY
    daily = daily_plays(known.where(F.col("timestamp") >= F.timestamp_micros(F.lit(oldest)))).checkpoint()
    last_day = daily.agg(F.max("day")).scalar()
    train = daily.where(F.col("day") < last_day)
    feats = features(train)
    # Back-test: targets before the last day, scored against their actual plays.
    past = feats.where(
        (F.col("target") < last_day) & (F.col("target") >= F.date_sub(last_day, backtest_days))
    ).join(train.withColumnRenamed("day", "target"), on=[*PAIR, "target"], how="left")
    actual = F.coalesce(F.col("n"), F.lit(0))
    errors = past.groupBy("target").agg(
        *[F.avg(F.abs(F.expr(e) - actual)).alias(name) for name, e in CANDIDATES.items()]
    ).collect()
    # Yesterday's plays stand unless another forecaster was at least as good on every day.
    steady = [name for name in CANDIDATES if all(day[name] <= day["previous_day"] for day in errors)]
    best = min(steady, key=lambda name: sum(day[name] for day in errors))
    target = feats.where(F.col("target") == last_day)
    return target.select(
        *PAIR, F.greatest(F.expr(CANDIDATES[best]).cast("double"), F.lit(0.0)).alias("predicted")
    )
