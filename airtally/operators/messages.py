"""Operators over changelog messages: decoding, validation and per-key reductions.

Counts in the changelog are cumulative: each message carries a key's running total at
emission. A key's messages may sit in several partitions, so the newest message is
the one with the highest (offset, partition), offset compared first, and it may hold
a lower count than an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions import payload
from airtally.operators.sequence import running_max
from airtally.functions.timeparts import time_bucket
from airtally.schemas import COUNT_KEY

ENVELOPE = ["topic", "partition", "offset", "timestamp"]
FIELDS = ["title", "artist", "radio", "count"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its envelope, decoded fields and ``parse_ok``."""
    return payload.decode(messages).select(*ENVELOPE, *FIELDS, "parse_ok")


def valid_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload decodes completely: envelope and the four fields."""
    return payload.decode(messages).where(F.col("valid")).select(*ENVELOPE, *FIELDS)


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with their raw value and the first failed check."""
    return (
        payload.decode(messages)
        .where(~F.col("valid"))
        .select("topic", "partition", "offset", "value", "reason")
    )


def flatten_payload(messages: DataFrame) -> DataFrame:
    """Valid messages without their envelope: title, artist, radio, count."""
    return valid_messages(messages).select(*FIELDS)


def latest_per_key(valid: DataFrame) -> DataFrame:
    """Newest valid message of every (radio, artist, title) with its count and position.

    A max over a struct led by (offset, partition): one partial aggregate per task
    before the shuffle, so a hot key costs nothing extra.
    """
    newest = F.max(F.struct("offset", "partition", "count", "timestamp")).alias("m")
    return valid.groupBy(*COUNT_KEY).agg(newest).select(
        *COUNT_KEY, "m.count", "m.partition", "m.offset", "m.timestamp"
    )


def key_totals(valid: DataFrame) -> DataFrame:
    """Highest count and number of messages per key: the play total, whatever the
    message order or redelivery."""
    return valid.groupBy(*COUNT_KEY).agg(
        F.max("count").alias("total"), F.count(F.lit(1)).alias("messages")
    )


def artist_totals_latest(valid: DataFrame) -> DataFrame:
    """Per artist, the sum of the newest count of each of its keys."""
    return (
        latest_per_key(valid)
        .groupBy("artist")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def artist_totals_additive(valid: DataFrame, initial: int = 1) -> DataFrame:
    """Per artist, ``initial`` plus the sum of every message's count.

    Counts are cumulative, so this overstates plays; it is the running total the
    streaming consumer keeps, computed over a bounded topic.
    """
    return valid.groupBy("artist").agg(
        (F.lit(initial) + F.sum("count")).cast("bigint").alias("count")
    )


def with_prior_max(valid: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``prior_max``: the highest count among the key's earlier messages, ordered by
    (timestamp, partition, offset); null for a key's first message."""
    return running_max(
        valid,
        by=COUNT_KEY,
        order=["timestamp", "partition", "offset"],
        value=F.col("count"),
        bucket=time_bucket("timestamp", bucket_seconds),
        out="prior_max",
        include_current=False,
    )


def changelog_deltas(valid: DataFrame) -> DataFrame:
    """Per-message increments: count minus the key's earlier highest count, floored at 0.

    Per key the deltas sum to the highest count; a redelivered copy gets 0.
    """
    d = with_prior_max(valid)
    delta = F.when(F.col("prior_max").isNull(), F.col("count")).otherwise(
        F.greatest(F.col("count") - F.col("prior_max"), F.lit(0))
    )
    return d.select(
        "topic", "partition", "offset", "radio", "artist", "title", "count",
        delta.cast("bigint").alias("delta"),
    )


def count_regressions(valid: DataFrame) -> DataFrame:
    """Messages publishing a lower count than an earlier message of the same key."""
    d = with_prior_max(valid)
    return d.where(F.col("count") < F.col("prior_max")).select(
        "topic", "partition", "offset", "radio", "artist", "title", "count", "prior_max"
    )


def dedupe_redelivered(valid: DataFrame) -> DataFrame:
    """One row per distinct payload: its first delivery by (timestamp, partition, offset)
    and the number of copies."""
    first = F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("f")
    return valid.groupBy("radio", "artist", "title", "count").agg(
        first, F.count(F.lit(1)).alias("copies")
    ).select(
        "f.topic", "f.partition", "f.offset", "f.timestamp",
        "radio", "artist", "title", "count", "copies",
    )


def messages_per_hour(messages: DataFrame) -> DataFrame:
    """Messages and malformed messages per topic partition and UTC hour."""
    decoded = payload.decode(messages)
    return decoded.groupBy(
        "topic", "partition", F.window("timestamp", "1 hour").start.alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("valid"), 1)).alias("malformed"),
    )


def partition_profile(messages: DataFrame) -> DataFrame:
    """Size, offset and time range, keyed and malformed messages, and the busiest artist
    with its share of valid messages, per topic partition."""
    tp = ["topic", "partition"]
    artist = F.when(F.col("valid"), F.col("artist")).alias("artist")
    per_artist = payload.decode(messages).groupBy(*tp, "valid", artist).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count("key").alias("keyed"),
    )
    # Most messages first, then the smallest name.
    top = F.min(F.when(F.col("valid"), F.struct((-F.col("n")).alias("neg"), F.col("artist"))))
    return per_artist.groupBy(*tp).agg(
        F.sum("n").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("keyed").alias("keyed"),
        F.sum(F.when(F.col("valid"), 0).otherwise(F.col("n"))).alias("malformed"),
        top["artist"].alias("top_artist"),
        (-top["neg"] / F.sum(F.when(F.col("valid"), F.col("n")))).cast("double").alias("top_share"),
    )


def max_offsets(messages: DataFrame) -> DataFrame:
    """Highest offset per topic partition, counting every message."""
    return messages.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))




# Reference results for DuckDB over a ``changelog_messages`` view, used by the tests.
# ``decoded`` types each payload field with DuckDB's own JSON reader; ``valid`` keeps
# the messages whose payload passes every check.
VALID_MESSAGES_CTE = """
WITH txt AS (SELECT *, try(decode(value)) AS j FROM changelog_messages),
     typed AS (SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS is_obj,
                      CASE WHEN json_valid(j) THEN json_type(j, '$.radio') END AS t_radio,
                      CASE WHEN json_valid(j) THEN json_type(j, '$.artist') END AS t_artist,
                      CASE WHEN json_valid(j) THEN json_type(j, '$.title') END AS t_title,
                      CASE WHEN json_valid(j) THEN json_type(j, '$.count') END AS t_count
               FROM txt),
     decoded AS (SELECT *, CASE WHEN is_obj
                      AND t_radio IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                      AND t_artist IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                      AND t_title IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                      AND t_count IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract_string(j, '$.count') AS BIGINT) IS NOT NULL
                      ELSE false END AS is_valid
                 FROM typed),
     valid AS (SELECT topic, "partition", "offset", "timestamp",
                      json_extract_string(j, '$.title') AS title,
                      json_extract_string(j, '$.artist') AS artist,
                      json_extract_string(j, '$.radio') AS radio,
                      CAST(json_extract_string(j, '$.count') AS BIGINT) AS "count"
               FROM decoded WHERE is_valid)
"""

DROP_MALFORMED_MESSAGES_SQL = VALID_MESSAGES_CTE + "SELECT * FROM valid"

FLATTEN_PAYLOAD_SQL = VALID_MESSAGES_CTE + 'SELECT title, artist, radio, "count" FROM valid'

LATEST_COUNT_PER_KEY_SQL = VALID_MESSAGES_CTE + """
SELECT radio, artist, title, arg_max("count", ["offset", "partition"]) AS "count",
       arg_max("partition", ["offset", "partition"]) AS "partition", max("offset") AS "offset",
       arg_max("timestamp", ["offset", "partition"]) AS "timestamp"
FROM valid GROUP BY radio, artist, title
"""

KEY_TOTALS_FROM_CHANGELOG_SQL = VALID_MESSAGES_CTE + """
SELECT radio, artist, title, max("count") AS total, count(*) AS messages FROM valid GROUP BY ALL
"""

ARTIST_TOTAL_LATEST_SQL = VALID_MESSAGES_CTE + """
SELECT artist, CAST(sum(c) AS BIGINT) AS "count" FROM (
  SELECT radio, artist, title, arg_max("count", ["offset", "partition"]) AS c FROM valid GROUP BY ALL)
GROUP BY artist
"""

ARTIST_TOTALS_CONSUMER_SQL = VALID_MESSAGES_CTE + """
SELECT artist, CAST(1 + sum("count") AS BIGINT) AS "count" FROM valid
WHERE topic = 'airplay-counts' GROUP BY artist
"""

CHANGELOG_DELTAS_SQL = VALID_MESSAGES_CTE + """
SELECT topic, "partition", "offset", radio, artist, title, "count",
       CASE WHEN prior IS NULL THEN "count" ELSE greatest("count" - prior, 0) END AS delta
FROM (SELECT *, max("count") OVER (PARTITION BY radio, artist, title
                                   ORDER BY "timestamp", "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM valid)
"""

COUNT_REGRESSIONS_SQL = VALID_MESSAGES_CTE + """
SELECT topic, "partition", "offset", radio, artist, title, "count", prior AS prior_max
FROM (SELECT *, max("count") OVER (PARTITION BY radio, artist, title
                                   ORDER BY "timestamp", "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM valid)
WHERE "count" < prior
"""

MESSAGES_PER_HOUR_SQL = VALID_MESSAGES_CTE + """
SELECT topic, "partition", time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS window_start,
       count(*) AS messages, count(*) FILTER (WHERE NOT is_valid) AS malformed
FROM decoded GROUP BY ALL
"""

REBUILD_SERVING_FROM_TOPIC_SQL = VALID_MESSAGES_CTE + """
SELECT radio, title, artist, arg_max("count", ["offset", "partition"]) AS "count"
FROM valid WHERE topic = 'airplay-counts' GROUP BY radio, title, artist
"""

SERVING_VS_TOPIC_RECONCILIATION_SQL = VALID_MESSAGES_CTE + """,
     t AS (SELECT radio, title, artist, arg_max("count", ["offset", "partition"]) AS topic_count
           FROM valid GROUP BY ALL),
     s AS (SELECT radio, title, artist,
                  arg_max("count", [version, epoch_us(written_at), "count"]) AS serving_count
           FROM serving_counts GROUP BY ALL)
SELECT radio, title, artist, serving_count, topic_count
FROM s FULL OUTER JOIN t USING (radio, title, artist)
WHERE serving_count IS DISTINCT FROM topic_count
"""

CHANGELOG_UPSERT_CONSUMER_SQL = VALID_MESSAGES_CTE + """,
     starts AS (SELECT "partition", max("offset") + 1 AS start FROM offset_ledger
                WHERE consumer = 'serving-upsert' AND topic = 'airplay-counts' GROUP BY ALL),
     consumed AS (SELECT v.* FROM valid v LEFT JOIN starts s USING ("partition")
                  WHERE v.topic = 'airplay-counts' AND (s.start IS NULL OR v."offset" >= s.start)),
     newest AS (SELECT radio, title, artist, arg_max("count", ["offset", "partition"]) AS n
                FROM consumed GROUP BY ALL),
     cur AS (SELECT radio, title, artist,
                    arg_max("count", [version, epoch_us(written_at), "count"]) AS c
             FROM serving_counts GROUP BY ALL)
SELECT radio, title, artist, coalesce(n, c) AS "count"
FROM cur FULL OUTER JOIN newest USING (radio, title, artist)
"""

_FIELD_TYPES_OK = """
       (t_radio IS NULL OR t_radio IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
   AND (t_artist IS NULL OR t_artist IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
   AND (t_title IS NULL OR t_title IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
   AND (t_count IS NULL OR t_count = 'NULL'
        OR (t_count IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.count') AS BIGINT) IS NOT NULL))
"""

QUARANTINE_MALFORMED_MESSAGES_SQL = VALID_MESSAGES_CTE + """
SELECT topic, "partition", "offset", value,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN j IS NULL OR NOT json_valid(j) THEN 'not_json'
            WHEN NOT is_obj THEN 'not_object'
            WHEN NOT (""" + _FIELD_TYPES_OK + """) THEN 'bad_type'
            ELSE 'missing_field' END AS reason
FROM decoded WHERE NOT is_valid
"""

DECODE_MESSAGES_SQL = VALID_MESSAGES_CTE + """
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN ok THEN json_extract_string(j, '$.title') END AS title,
       CASE WHEN ok THEN json_extract_string(j, '$.artist') END AS artist,
       CASE WHEN ok THEN json_extract_string(j, '$.radio') END AS radio,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.count') AS BIGINT) END AS "count",
       ok AS parse_ok
FROM (SELECT *, CASE WHEN is_obj THEN """ + _FIELD_TYPES_OK + """ ELSE false END AS ok FROM decoded)
"""

DEDUPE_REDELIVERED_MESSAGES_SQL = VALID_MESSAGES_CTE + """
SELECT arg_min(topic, [epoch_us("timestamp"), "partition", "offset"]) AS topic,
       arg_min("partition", [epoch_us("timestamp"), "partition", "offset"]) AS "partition",
       arg_min("offset", [epoch_us("timestamp"), "partition", "offset"]) AS "offset",
       min("timestamp") AS "timestamp", radio, artist, title, "count", count(*) AS copies
FROM valid GROUP BY radio, artist, title, "count"
"""

TOPIC_PARTITION_PROFILE_SQL = VALID_MESSAGES_CTE + """,
     stats AS (SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
                      max("offset") AS last_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
                      count("key") AS keyed, count(*) FILTER (WHERE NOT is_valid) AS malformed
               FROM decoded GROUP BY ALL),
     per AS (SELECT topic, "partition", artist, count(*) AS n FROM valid GROUP BY ALL),
     best AS (SELECT topic, "partition", artist AS top_artist, n AS top_n FROM per
              QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, artist) = 1),
     tot AS (SELECT topic, "partition", sum(n) AS valid_n FROM per GROUP BY ALL)
SELECT s.*, b.top_artist, CAST(b.top_n AS DOUBLE) / o.valid_n AS top_share
FROM stats s LEFT JOIN best b USING (topic, "partition") LEFT JOIN tot o USING (topic, "partition")
"""

UPSERT_SERVING_COUNTS_SQL = VALID_MESSAGES_CTE + """,
     newest AS (SELECT radio, title, artist, arg_max("count", ["offset", "partition"]) AS n
                FROM valid GROUP BY ALL),
     cur AS (SELECT radio, title, artist,
                    arg_max("count", [version, epoch_us(written_at), "count"]) AS c
             FROM serving_counts GROUP BY ALL)
SELECT radio, title, artist, coalesce(n, c) AS "count"
FROM cur FULL OUTER JOIN newest USING (radio, title, artist)
"""

MESSAGE_PREVIEW_CONSUMER_SQL = DROP_MALFORMED_MESSAGES_SQL
