"""The keyed serving table: append-only versioned rows, the newest version per key is
current.

Writers never rewrite rows; an upsert appends a row with a higher version. A key's
current row is its row with the highest version, ties by latest ``written_at``, then
highest count, so replayed rows (same key, version and count) change nothing.
Versions written from topic messages are ``generation * 2**56 + offset * 2**16 +
partition``: the newest message wins, a replay writes the same version again, and a
writer that starts over (a recreated topic, a lost checkpoint) raises ``generation``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.timeparts import utc_date
from airtally.operators.sequence import previous_values
from airtally.schemas import SERVING_KEY

SERVING_COLUMNS = ["radio", "title", "artist", "count", "version", "written_at"]


def message_version(offset: Column | str = "offset", partition: Column | str = "partition",
                    generation: int = 1) -> Column:
    """Version of a row written from the message at (offset, partition)."""
    o = F.col(offset) if isinstance(offset, str) else offset
    p = F.col(partition) if isinstance(partition, str) else partition
    return (F.lit(generation).cast("bigint") * F.lit(1 << 56) + o * F.lit(1 << 16) + p).cast("bigint")


def next_generation(serving: DataFrame) -> int:
    """The lowest generation whose versions are all above those in the table."""
    newest = serving.agg(F.max("version")).first()[0]
    return 1 if newest is None else max(1, (newest >> 56) + 1)


def current_rows(serving: DataFrame) -> DataFrame:
    """The current row of every key: count, version and written_at."""
    newest = F.max(F.struct("version", "written_at", "count")).alias("c")
    return serving.groupBy(*SERVING_KEY).agg(newest).select(
        *SERVING_KEY, "c.count", "c.version", "c.written_at"
    )


def current_counts(serving: DataFrame) -> DataFrame:
    """The current count of every key."""
    return current_rows(serving).select(*SERVING_KEY, "count")


def rows_as_of(serving: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The table as it stood at ``at``: current rows among those written no later."""
    cutoff = F.lit(at).cast("timestamp")
    return current_rows(serving.where(F.col("written_at") <= cutoff)).select(
        *SERVING_KEY, "count", "version"
    )


def table_summary(serving: DataFrame) -> DataFrame:
    """Exactly one row: emptiness, number of current keys and the first current row by
    (radio, title, artist)."""
    cur = current_rows(serving)
    first = F.min(F.struct(*SERVING_KEY, "count")).alias("f")
    return cur.agg(F.count(F.lit(1)).alias("row_count"), first).select(
        (F.col("row_count") == 0).alias("is_empty"),
        "row_count",
        F.col("f.radio").alias("first_radio"),
        F.col("f.title").alias("first_title"),
        F.col("f.artist").alias("first_artist"),
        F.col("f.count").alias("first_count"),
    )


def count_resets(serving: DataFrame) -> DataFrame:
    """Consecutive versions of a key where the stored count fell.

    Equal (key, version, count) rows count once; a version holding several counts is
    represented by its latest write.
    """
    per_version = serving.groupBy(*SERVING_KEY, "version").agg(
        F.max(F.struct("written_at", "count")).alias("w")
    ).select(*SERVING_KEY, "version", F.col("w.count").alias("count"))
    with_prev = previous_values(
        per_version,
        by=SERVING_KEY,
        order=["version"],
        carry=["version", "count"],
        bucket=F.floor(F.col("version") / F.lit(1 << 20)),
    )
    return with_prev.where(F.col("count") < F.col("prev_count")).select(
        *SERVING_KEY,
        F.col("prev_version").alias("from_version"),
        F.col("version").alias("to_version"),
        F.col("prev_count").alias("from_count"),
        F.col("count").alias("to_count"),
    )


def upsert_rows(newest: DataFrame, written_at: Column | None = None, generation: int = 1) -> DataFrame:
    """Versioned serving rows to append for the newest message per key.

    ``newest`` holds radio, title, artist, count, offset and partition, one row per key.
    """
    ts = written_at if written_at is not None else F.current_timestamp()
    return newest.select(
        *SERVING_KEY,
        F.col("count").cast("bigint").alias("count"),
        message_version("offset", "partition", generation).alias("version"),
        ts.alias("written_at"),
    )


def reconcile(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Keys whose counts differ between two keyed count tables, or that one side lacks.

    Both inputs hold radio, title, artist and ``count``, one row per key.
    """
    a = left.select(*SERVING_KEY, F.col("count").alias(left_name))
    b = right.select(*SERVING_KEY, F.col("count").alias(right_name))
    return a.join(b, on=SERVING_KEY, how="full_outer").where(
        ~F.col(left_name).eqNullSafe(F.col(right_name))
    ).select(*SERVING_KEY, left_name, right_name)


def serving_documents(serving: DataFrame) -> DataFrame:
    """One JSON document per current key, with a stable id for overwriting re-exports.

    ``doc_id`` joins radio, title and artist with U+001F.
    """
    cur = current_rows(serving)
    return cur.select(
        F.concat_ws("\u001f", *SERVING_KEY).alias("doc_id"),
        F.to_json(F.struct("radio", "title", "artist", "count", "version")).alias("doc"),
    )




# Reference results for DuckDB over a ``serving_counts`` view, used by the tests.
CURRENT_SERVING_COUNTS_SQL = """
SELECT radio, title, artist, arg_max("count", [version, epoch_us(written_at), "count"]) AS "count"
FROM serving_counts GROUP BY radio, title, artist
"""

SERVING_TABLE_SUMMARY_SQL = """
WITH cur AS (SELECT radio, title, artist,
                    arg_max("count", [version, epoch_us(written_at), "count"]) AS "count"
             FROM serving_counts GROUP BY radio, title, artist),
     f AS (SELECT * FROM cur ORDER BY radio, title, artist LIMIT 1)
SELECT (SELECT count(*) FROM cur) = 0 AS is_empty, (SELECT count(*) FROM cur) AS row_count,
       (SELECT radio FROM f) AS first_radio, (SELECT title FROM f) AS first_title,
       (SELECT artist FROM f) AS first_artist, (SELECT "count" FROM f) AS first_count
"""

SERVING_COUNT_RESETS_SQL = """
WITH v AS (SELECT radio, title, artist, version,
                  arg_max("count", epoch_us(written_at)) AS "count"
           FROM serving_counts GROUP BY radio, title, artist, version),
     p AS (SELECT *, lag(version) OVER w AS from_version, lag("count") OVER w AS from_count
           FROM v WINDOW w AS (PARTITION BY radio, title, artist ORDER BY version))
SELECT radio, title, artist, from_version, version AS to_version, from_count, "count" AS to_count
FROM p WHERE "count" < from_count
"""

SERVING_COUNTS_AS_OF_SQL = """
SELECT radio, title, artist,
       arg_max("count", [version, epoch_us(written_at), "count"]) AS "count",
       max(version) AS version
FROM serving_counts WHERE written_at <= TIMESTAMPTZ '2025-03-12 00:00:00+00'
GROUP BY radio, title, artist
"""

SERVING_VS_PLAYS_RECONCILIATION_SQL = """
WITH b AS (SELECT radio, title, artist, count(*) AS batch_count FROM plays
           WHERE artist = 'Juno Marrow' AND radio IS NOT NULL AND title IS NOT NULL GROUP BY ALL),
     s AS (SELECT radio, title, artist,
                  arg_max("count", [version, epoch_us(written_at), "count"]) AS serving_count
           FROM serving_counts WHERE artist = 'Juno Marrow' GROUP BY ALL)
SELECT radio, title, artist, serving_count, batch_count
FROM s FULL OUTER JOIN b USING (radio, title, artist)
WHERE serving_count IS DISTINCT FROM batch_count
"""


def table_growth(serving: DataFrame) -> DataFrame:
    """Per UTC day of writing: rows appended, keys first written, and the running totals
    of rows and distinct keys, with ``amplification`` = rows / keys so far; when it grows
    large, compacting the table pays off. One row per day, so the running totals are a
    window over a table whose size follows the number of days."""
    appended = serving.groupBy(utc_date("written_at").alias("day")).agg(F.count(F.lit(1)).alias("appended"))
    first = serving.groupBy(*SERVING_KEY).agg(F.min("written_at").alias("first")).groupBy(
        utc_date("first").alias("day")
    ).agg(F.count(F.lit(1)).alias("new_keys"))
    days = appended.join(first, on="day", how="full_outer").select(
        "day",
        F.coalesce("appended", F.lit(0)).cast("bigint").alias("appended"),
        F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "day", "appended", "new_keys",
        F.sum("appended").over(upto).alias("rows_so_far"),
        F.sum("new_keys").over(upto).alias("keys_so_far"),
    ).withColumn("amplification", (F.col("rows_so_far") / F.col("keys_so_far")).cast("double"))
