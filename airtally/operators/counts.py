"""Play counts per (radio, artist, title), the core of every airplay report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtally.functions.payload import encode_counts
from airtally.schemas import COUNT_KEY


def keep_artist(plays: DataFrame, artist: str) -> DataFrame:
    """Rows whose main artist equals ``artist`` exactly.

    Case, blanks and Unicode form matter, a null artist never matches and the credit
    list is not looked at. The predicate reaches the Parquet scan as a pushed filter.
    """
    return plays.where(F.col("artist") == F.lit(artist))


def count_by_key(df: DataFrame, keys: Sequence[str] = COUNT_KEY) -> DataFrame:
    """One row per distinct key with ``count`` = its rows; nulls form their own groups.

    Aggregated partially before the shuffle, so a hot key costs one row per task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_order(keys: Sequence[str] = COUNT_KEY) -> list:
    """Ascending count, then the keys ascending with nulls first."""
    return [F.col("count").asc()] + [F.col(k).asc_nulls_first() for k in keys]


def sort_by_count(counts: DataFrame, keys: Sequence[str] = COUNT_KEY) -> DataFrame:
    """Counts in ascending order of ``count``, ties by key."""
    return counts.orderBy(*count_order(keys))


def lowest_counts(counts: DataFrame, n: int, keys: Sequence[str] = COUNT_KEY) -> DataFrame:
    """The ``n`` lowest counts with ``position`` 1..n.

    ``orderBy().limit(n)`` plans as a distributed top-n; numbering then runs over at
    most ``n`` rows.
    """
    top = counts.orderBy(*count_order(keys)).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*count_order(keys))))


def airplay_report(plays: DataFrame, artist: str) -> DataFrame:
    """How often each song of ``artist`` was played on each radio, fewest plays first."""
    return sort_by_count(count_by_key(keep_artist(plays, artist)))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Print the first ``n`` rows, as the console preview of the report does."""
    df.show(n, truncate=False)
    return df


def counts_as_messages(plays: DataFrame) -> DataFrame:
    """Per-key play counts packed into the changelog's JSON wire format."""
    return count_by_key(plays).withColumn("value", encode_counts())


def conform(df: DataFrame, record: Sequence[tuple[str, str]]) -> DataFrame:
    """Bind ``df`` to a record by column name.

    Every record column must exist (exact name) or a ``ValueError`` names the missing
    one. Columns are cast to the record's type when that widens them; a narrowing cast
    is refused, so no value is truncated. Columns outside the record are kept.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, _ in record if name not in present]
    if missing:
        raise ValueError(f"column(s) missing for the record: {', '.join(missing)}")
    rank = {T.ByteType(): 1, T.ShortType(): 2, T.IntegerType(): 3, T.LongType(): 4}
    casts = {}
    for name, type_name in record:
        target = T._parse_datatype_string(type_name)
        have = present[name]
        if have == target:
            continue
        if have in rank and target in rank and rank[have] < rank[target]:
            casts[name] = F.col(name).cast(target)
        elif isinstance(have, T.TimestampNTZType) and isinstance(target, T.TimestampType):
            casts[name] = F.col(name).cast(target)
        else:
            raise ValueError(f"column {name} has type {have.simpleString()}, not {type_name}")
    return df.withColumns(casts) if casts else df


# The play record that jobs bind plays to: (name, type) pairs.
PLAY_RECORD = [
    ("timestamp", "timestamp"),
    ("humanDate", "bigint"),
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("hour", "int"),
    ("minute", "int"),
    ("artist", "string"),
    ("allArtists", "string"),
    ("title", "string"),
    ("radio", "string"),
]

# Reference result of the artist report, for tests against DuckDB.
AIRPLAY_REPORT_SQL = """
SELECT radio, artist, title, count(*) AS "count"
FROM plays WHERE artist = 'Juno Marrow'
GROUP BY radio, artist, title
"""

COUNT_PLAYS_BY_KEY_SQL = """
SELECT radio, artist, title, count(*) AS "count" FROM plays GROUP BY radio, artist, title
"""

LOWEST_COUNT_KEYS_SQL = """
SELECT radio, artist, title, "count",
       CAST(row_number() OVER (ORDER BY "count", radio NULLS FIRST, artist NULLS FIRST,
                               title NULLS FIRST) AS INTEGER) AS position
FROM (SELECT radio, artist, title, count(*) AS "count" FROM plays
      WHERE artist = 'Juno Marrow' GROUP BY radio, artist, title)
ORDER BY position LIMIT 20
"""

END_TO_END_SERVING_COUNTS_SQL = """
SELECT radio, title, artist, count(*) AS "count" FROM plays
WHERE artist = 'Juno Marrow' AND radio IS NOT NULL AND title IS NOT NULL
GROUP BY radio, title, artist
"""

DOCUMENT_INDEXER_SQL = "SELECT * FROM plays WHERE artist = 'Juno Marrow'"
