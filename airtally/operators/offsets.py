"""Consumed offsets: the ledger a consumer appends after each micro-batch, the start
positions computed from it, and checks of the ledger against the topic.

A ledger row stores the last offset consumed (inclusive) of a topic partition.
Replayed batches store older offsets again later, so a stored position is always the
highest offset, never the newest row, and reading resumes at that offset + 1.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.timeparts import time_bucket
from airtally.operators.sequence import previous_values, running_max

log = logging.getLogger(__name__)

TP = ["topic", "partition"]
CTP = ["consumer", "topic", "partition"]

# Start position of a partition that has nothing stored: the earliest offset.
EARLIEST = -2


def ledger_topic(topic: str, generation: int = 1) -> str:
    """Name under which the ledger keeps offsets of a topic that was created ``generation`` times.

    Offsets of a recreated topic start over, so those of the deleted one must not count. An
    ``@`` cannot occur in the name of a topic.
    """
    return topic if generation == 1 else f"{topic}@{generation}"


def topic_generation(ledger: DataFrame, topic: str) -> int:
    """How often ``topic`` was created, as far as the ledger knows."""
    number = F.when(F.col("topic") == topic, 1).when(
        F.col("topic").startswith(f"{topic}@"), F.element_at(F.split("topic", "@"), -1).cast("int")
    )
    return ledger.agg(F.coalesce(F.max(number), F.lit(1))).first()[0]


def stored_offsets(ledger: DataFrame) -> DataFrame:
    """Highest stored offset per (consumer, topic, partition)."""
    return ledger.groupBy(*CTP).agg(F.max("offset").alias("offset"))


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One row per (consumer, topic, partition) holding the highest stored offset, with
    the largest batch_id and then the latest committed_at among the rows holding it."""
    best = F.max(F.struct("offset", "batch_id", "committed_at")).alias("b")
    return ledger.groupBy(*CTP).agg(best).select(*CTP, "b.offset", "b.batch_id", "b.committed_at")


def start_offsets(
    ledger: DataFrame, consumer: str, topic: str, replay_last: bool = False, generation: int = 1
) -> DataFrame:
    """First offset to read per partition of ``topic`` for ``consumer``.

    Only offsets stored for this ``generation`` of the topic count.

    The highest stored offset + 1; + 0 with ``replay_last``, which re-reads the last
    stored message as the original application did.
    """
    step = 0 if replay_last else 1
    mine = ledger.where((F.col("consumer") == consumer) & (F.col("topic") == ledger_topic(topic, generation)))
    return mine.withColumn("topic", F.lit(topic)).groupBy(*TP).agg((F.max("offset") + F.lit(step)).alias("start"))


def messages_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start; partitions without a start are
    read from their first message.

    ``starts`` has one row per topic partition: its size follows the partition count of the
    topic, never the message count.
    """
    joined = messages.join(starts, on=TP, how="left")
    return joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start")


def resume_positions(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer, the start position text a topic reader takes.

    ``{"topic":{"partition":next,...},...}`` with next = highest stored offset + 1;
    partitions of the consumer's topics that the archive holds but the ledger lacks get
    -2 (earliest). Topics in code-point order, partitions in numeric order, no blanks.
    Lists are per topic partition, bounded by the topic configuration.
    """
    stored = ledger.groupBy(*CTP).agg((F.max("offset") + 1).alias("next"))
    topics = stored.select("consumer", "topic").distinct()
    known = messages.select(*TP).distinct()
    unseen = topics.join(known, on="topic").join(stored, on=CTP, how="left_anti").select(
        *CTP, F.lit(EARLIEST).cast("bigint").alias("next")
    )
    every = stored.unionByName(unseen)
    per_topic = every.groupBy("consumer", "topic").agg(
        F.array_sort(F.collect_list(F.struct("partition", "next"))).alias("ps")
    ).select(
        "consumer",
        "topic",
        F.map_from_entries(
            F.transform("ps", lambda p: F.struct(p["partition"].cast("string"), p["next"]))
        ).alias("m"),
    )
    per_consumer = per_topic.groupBy("consumer").agg(
        F.array_sort(
            F.collect_list(F.struct("topic", "m")),
            lambda a, b: F.when(a["topic"] < b["topic"], -1).when(a["topic"] > b["topic"], 1).otherwise(0),
        ).alias("ts")
    )
    return per_consumer.select(
        "consumer",
        F.to_json(F.map_from_entries(F.col("ts"))).alias("starting_offsets"),
    )


def starting_offsets_text(ledger: DataFrame, messages: DataFrame, consumer: str) -> str:
    """The start position for one consumer, or ``earliest`` when it stored nothing.

    A missing or unreadable ledger is an error for the caller, never ``earliest``.
    """
    rows = resume_positions(ledger.where(F.col("consumer") == consumer), messages).take(1)
    return rows[0]["starting_offsets"] if rows else "earliest"


def consumer_lag(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """How many archived messages each consumer has not yet consumed, per partition."""
    committed = stored_offsets(ledger).withColumnRenamed("offset", "committed")
    consumers = ledger.select("consumer", "topic").distinct()
    behind = F.col("committed").isNull() | (F.col("offset") > F.col("committed"))
    # One pass over the messages; both joined tables have a row per stored position at most.
    archived = messages.select(*TP, "offset").join(consumers, on="topic").join(committed, on=CTP, how="left").groupBy(
        *CTP
    ).agg(F.max("offset").alias("latest"), F.count_if(behind).alias("lag"))
    return committed.join(archived, on=CTP, how="full").select(
        *CTP, "committed", "latest", F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag")
    )


def offset_gaps(messages: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    offs = messages.select(*TP, "offset").distinct()
    with_prev = previous_values(
        offs, by=TP, order=["offset"], carry=["offset"],
        bucket=F.floor(F.col("offset") / F.lit(bucket_size)),
    )
    gaps = with_prev.where(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        *TP,
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def ledger_replays(ledger: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Ledger rows that move a stored position backwards: some strictly earlier row of
    the same consumer and partition holds a strictly higher offset."""
    # One row per time, so that rows of equal time do not count as earlier.
    highest = ledger.groupBy(*CTP, "committed_at").agg(F.max("offset").alias("highest"))
    prior = running_max(
        highest, by=CTP, order=["committed_at"], value=F.col("highest"),
        bucket=time_bucket("committed_at", bucket_seconds), out="prior_max", include_current=False,
    ).drop("highest")
    return ledger.distinct().join(prior, on=[*CTP, "committed_at"]).where(F.col("prior_max") > F.col("offset")).select(
        *CTP, "offset", "batch_id", "committed_at", "prior_max"
    )


def ledger_problems(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored positions that point at an unknown partition, beyond the newest archived
    message, or before the oldest one (messages lost)."""
    committed = stored_offsets(ledger).withColumnRenamed("offset", "committed")
    bounds = messages.groupBy(*TP).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    j = committed.join(bounds, on=TP, how="left")
    problem = (
        F.when(F.col("hi").isNull(), F.lit("unknown_partition"))
        .when(F.col("committed") > F.col("hi"), F.lit("beyond_end"))
        .when(F.col("committed") + 1 < F.col("lo"), F.lit("before_start"))
    )
    return j.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        *CTP, "committed", "problem"
    )


def warn_on_problems(problems: DataFrame) -> DataFrame:
    """Log a warning when the integrity check finds anything; returns the rows."""
    n = problems.count()
    if n:
        log.warning("offset ledger integrity check: %d stored position(s) fail", n)
    return problems


def batch_offsets(batch: DataFrame, consumer: str, batch_id: int, generation: int = 1) -> DataFrame:
    """Ledger rows for one consumed batch: its highest offset per topic partition, stored for
    this ``generation`` of the topic.

    Taken from the batch as read, malformed messages included, so the stored position
    covers everything consumed.
    """
    return batch.groupBy(*TP).agg(F.max("offset").alias("offset")).select(
        F.lit(consumer).alias("consumer"),
        F.concat("topic", F.lit(ledger_topic("", generation))).alias("topic"),
        "partition",
        "offset",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.current_timestamp().alias("committed_at"),
    )




# Reference results for DuckDB over ``offset_ledger`` and ``changelog_messages`` views.
CONSUMER_LAG_SQL = """
WITH committed AS (SELECT consumer, topic, "partition", max("offset") AS committed
                   FROM offset_ledger GROUP BY ALL),
     known AS (SELECT topic, "partition", max("offset") AS latest FROM changelog_messages GROUP BY ALL),
     keys AS (SELECT consumer, topic, "partition" FROM committed
              UNION
              SELECT DISTINCT l.consumer, k.topic, k."partition"
              FROM offset_ledger l JOIN known k ON l.topic = k.topic)
SELECT k.consumer, k.topic, k."partition", c.committed, n.latest,
       (SELECT count(*) FROM changelog_messages m
        WHERE m.topic = k.topic AND m."partition" = k."partition"
          AND (c.committed IS NULL OR m."offset" > c.committed)) AS lag
FROM keys k LEFT JOIN committed c USING (consumer, topic, "partition")
LEFT JOIN known n ON n.topic = k.topic AND n."partition" = k."partition"
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM changelog_messages))
WHERE "offset" > prev + 1
"""

LEDGER_INTEGRITY_CHECK_SQL = """
WITH c AS (SELECT consumer, topic, "partition", max("offset") AS committed FROM offset_ledger GROUP BY ALL),
     b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM changelog_messages GROUP BY ALL)
SELECT consumer, topic, "partition", committed,
       CASE WHEN hi IS NULL THEN 'unknown_partition' WHEN committed > hi THEN 'beyond_end'
            WHEN committed + 1 < lo THEN 'before_start' END AS problem
FROM c LEFT JOIN b USING (topic, "partition")
WHERE hi IS NULL OR committed > hi OR committed + 1 < lo
"""

MAX_OFFSETS_PER_PARTITION_SQL = """
SELECT topic, "partition", max("offset") AS "offset" FROM changelog_messages GROUP BY topic, "partition"
"""

CONSUMER_RESTART_FROM_LEDGER_SQL = """
WITH s AS (SELECT "partition", max("offset") + 1 AS start FROM offset_ledger
           WHERE consumer = 'serving-upsert' AND topic = 'airplay-counts' GROUP BY ALL)
SELECT m.topic, m."partition", m."offset" FROM changelog_messages m LEFT JOIN s USING ("partition")
WHERE m.topic = 'airplay-counts' AND (s.start IS NULL OR m."offset" >= s.start)
"""

COMPACT_OFFSET_LEDGER_SQL = """
SELECT consumer, topic, "partition", max("offset") AS "offset",
       arg_max(batch_id, ["offset", batch_id, epoch_us(committed_at)]) AS batch_id,
       arg_max(committed_at, ["offset", batch_id, epoch_us(committed_at)]) AS committed_at
FROM offset_ledger GROUP BY consumer, topic, "partition"
"""

LEDGER_REPLAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger)
SELECT * FROM (
  SELECT a.consumer, a.topic, a."partition", a."offset", a.batch_id, a.committed_at,
         (SELECT max(b."offset") FROM d b WHERE b.consumer = a.consumer AND b.topic = a.topic
            AND b."partition" = a."partition" AND b.committed_at < a.committed_at) AS prior_max
  FROM d a)
WHERE prior_max > "offset"
"""


def catch_up_estimate(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer and topic: archived messages not yet consumed, the consumption rate
    seen in the ledger (offsets advanced per hour between a partition's first and last
    stored row, summed over partitions) and the hours to catch up at that rate (null
    when the ledger shows no progress)."""
    lag = consumer_lag(ledger, messages).groupBy("consumer", "topic").agg(
        F.sum("lag").cast("bigint").alias("behind")
    )
    span = ledger.groupBy(*CTP).agg(
        (F.max("offset") - F.min("offset")).alias("advanced"),
        ((F.unix_micros(F.max("committed_at")) - F.unix_micros(F.min("committed_at"))) / 3.6e9).alias("hours"),
    )
    rate = span.groupBy("consumer", "topic").agg(
        F.sum(F.when(F.col("hours") > 0, F.col("advanced") / F.col("hours"))).alias("per_hour")
    )
    return lag.join(rate, on=["consumer", "topic"], how="left").select(
        "consumer", "topic", "behind", "per_hour",
        F.when(F.col("per_hour") > 0, F.col("behind") / F.col("per_hour")).alias("hours_to_catch_up"),
    )

RESUME_POSITIONS_SQL = """
WITH stored AS (SELECT consumer, topic, "partition", max("offset") + 1 AS nxt FROM offset_ledger GROUP BY ALL),
     ct AS (SELECT DISTINCT consumer, topic FROM stored),
     known AS (SELECT DISTINCT topic, "partition" FROM changelog_messages),
     unseen AS (SELECT ct.consumer, k.topic, k."partition", -2 AS nxt FROM ct JOIN known k USING (topic)
                WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.consumer = ct.consumer AND s.topic = k.topic
                                  AND s."partition" = k."partition")),
     every AS (SELECT * FROM stored UNION ALL SELECT * FROM unseen),
     per_topic AS (SELECT consumer, topic,
                          '{' || string_agg('"' || "partition" || '":' || nxt, ',' ORDER BY "partition") || '}' AS m
                   FROM every GROUP BY ALL)
SELECT consumer, '{' || string_agg(to_json(topic) || ':' || m, ',' ORDER BY topic) || '}' AS starting_offsets
FROM per_topic GROUP BY consumer
"""
