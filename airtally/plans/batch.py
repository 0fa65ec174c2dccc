"""Batch jobs over the stored tables. Each takes (spark, data_dir, parameters...)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtally.operators import (
    airplay, catalog, counts, forecast, graph, lateness, messages, offsets, quality, repair, royalties, serving,
    sketches,
)
from airtally.schemas import DEFAULT_ARTIST, DEFAULT_CONSUMER, DEFAULT_TOPIC, PLAY_COLUMNS, PLAY_SCHEMA
from airtally.settings import run_folder, table_path
from airtally.sources import read_ledger, read_plays, read_serving, read_topic
from airtally.sources.play_store import read_by_radio_date, write_by_radio_date


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_plays(spark, table_path(data_dir, "plays"))


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "changelog_messages"))


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_serving(spark, table_path(data_dir, "serving_counts"))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(data_dir, "offset_ledger"))


def _valid(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    msgs = _topic(spark, data_dir)
    if topic is not None:
        msgs = msgs.where(F.col("topic") == topic)
    return messages.valid_messages(msgs)


# Plays: scans, counts and reports.

def scan_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays under the declared schema, every stored row unchanged."""
    return _plays(spark, data_dir)


def conform_play_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays bound to the play record by name, other columns kept; fails naming a missing column."""
    raw = spark.read.parquet(table_path(data_dir, "plays"))
    return counts.conform(raw, counts.PLAY_RECORD)


def airplay_batch_report(spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Plays per radio and song of one artist, fewest first; prints the first 20 rows."""
    return counts.preview(counts.airplay_report(_plays(spark, data_dir), artist))


def count_plays_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per (radio, artist, title) over the whole table."""
    return counts.count_by_key(_plays(spark, data_dir))


def lowest_count_keys(spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST, n: int = 20) -> DataFrame:
    """The ``n`` least played keys of one artist with their position."""
    kept = counts.keep_artist(_plays(spark, data_dir), artist)
    return counts.lowest_counts(counts.count_by_key(kept), n)


def encode_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key play counts with their changelog JSON message."""
    return counts.counts_as_messages(_plays(spark, data_dir))


def plays_per_radio_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, distinct songs and distinct artists per radio and UTC day."""
    return airplay.plays_per_radio_day(_plays(spark, data_dir))


def hourly_plays_per_radio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per radio in one-hour windows, with the hot artist's share of them."""
    return airplay.hourly_plays_per_radio(_plays(spark, data_dir))


def sliding_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per artist in one-hour windows sliding every 15 minutes."""
    return airplay.sliding_artist_plays(_plays(spark, data_dir))


def top_titles_per_radio(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each radio, ranked without ties."""
    return airplay.top_titles_per_radio(_plays(spark, data_dir), k)


def artist_share_per_radio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's share of its radio's plays."""
    return airplay.artist_share_per_radio(_plays(spark, data_dir))


def credited_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per credited name, as main artist and as featured artist."""
    return airplay.credited_artist_plays(_plays(spark, data_dir))


def distinct_titles_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles, distinct radios and plays per artist."""
    return airplay.distinct_titles_per_artist(_plays(spark, data_dir))


def rotation_gap_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and shortest, mean and longest gap between repeats per radio and song."""
    return airplay.rotation_gap_per_title(_plays(spark, data_dir))


def back_to_back_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive plays of one song on a radio, marking exact double log entries."""
    return airplay.back_to_back_repeats(_plays(spark, data_dir))


def first_play_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where each song was first aired, its last airing and radio reach."""
    return airplay.first_play_per_title(_plays(spark, data_dir))


def daily_artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily chart of the twenty most played artists, dense-ranked."""
    return airplay.daily_artist_rank(_plays(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per radio in each UTC hour of the day, one column per hour."""
    return airplay.hour_of_day_profile(_plays(spark, data_dir))


def plays_rollup_radio_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per radio and day with radio subtotals and a grand total."""
    return airplay.plays_rollup_radio_day(_plays(spark, data_dir))


def new_titles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs first aired per radio and day, on that radio and overall."""
    return airplay.new_titles_per_day(_plays(spark, data_dir))


def radio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared songs and Jaccard similarity for every pair of radios."""
    return airplay.radio_overlap(_plays(spark, data_dir))


def radio_airtime_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Continuous on-air sessions per radio, split at gaps of ``gap_minutes``."""
    return airplay.airtime_sessions(_plays(spark, data_dir), gap_minutes)


def approx_distinct_titles_per_radio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct songs (HLL) and exact plays per radio and day."""
    return sketches.approx_distinct_titles_per_radio(_plays(spark, data_dir))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs holding at least one percent of all plays, with their plays."""
    return sketches.heavy_hitter_songs(_plays(spark, data_dir))


def approx_rotation_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of repeat gaps per radio."""
    return sketches.approx_rotation_gap_quantiles(_plays(spark, data_dir))


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of songs over which song follows which on a radio."""
    return graph.song_transition_rank(_plays(spark, data_dir))


def co_credit_artist_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists grouped by shared credits, with each group's smallest name and size."""
    return graph.co_credit_artist_groups(_plays(spark, data_dir))


def next_day_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast plays per radio and artist for the latest day from the days before."""
    return forecast.next_day_forecast(_plays(spark, data_dir))


# Plays: quality.

def validate_plays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split plays into a clean table and a quarantine table with the failed check.

    ``table=clean`` holds clean rows, ``table=quarantine`` the others with ``reason``. Each is
    written on its own, because writing both at once would sort all plays by table. Returns every row with ``reason`` (null when clean), read
    back from both tables.
    """
    out = out_dir or run_folder(spark, "validate_plays")
    checked = quality.play_check_reason(_plays(spark, data_dir))
    faulty = checked.where("reason is not null").withColumn("table", F.lit("quarantine"))
    faulty.write.mode("errorifexists").partitionBy("table").parquet(out)
    checked.where("reason is null").write.mode("errorifexists").parquet(f"{out}/table=clean")
    # Clean files have no reason column; it reads back as null there.
    both = T.StructType(
        [*PLAY_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("table", T.StringType())]
    )
    return spark.read.schema(both).parquet(out).drop("table")


def dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct play with the number of its copies."""
    return quality.dedupe_plays(_plays(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist spellings that fold to the same name, with their plays."""
    return quality.artist_name_variants(_plays(spark, data_dir))


def normalized_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per folded artist name with its usual spelling."""
    return quality.normalized_artist_counts(_plays(spark, data_dir))


def play_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per radio: rows, nulls, repeated rows and artist spelling variants."""
    return quality.play_quality_report(_plays(spark, data_dir))


def partition_plays_by_radio_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False,
    max_rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Store plays as Parquet folders by radio and humanDate, and read them back.

    An existing ``out_dir`` is refused unless the caller asks to ``overwrite`` it.
    """
    out = out_dir or run_folder(spark, "plays_by_radio_date")
    mode = "overwrite" if overwrite else "errorifexists"
    write_by_radio_date(_plays(spark, data_dir), out, mode, max_rows_per_file)
    return read_by_radio_date(spark, out)


# Changelog messages.

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its envelope, decoded fields and ``parse_ok``."""
    return messages.decode_messages(_topic(spark, data_dir))


def drop_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload decodes completely, with their envelope."""
    return messages.valid_messages(_topic(spark, data_dir))


def quarantine_malformed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write malformed messages with the reason to a quarantine table and return it."""
    out = out_dir or run_folder(spark, "quarantine_messages")
    messages.malformed_messages(_topic(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded fields of valid messages, without the envelope."""
    return messages.flatten_payload(_topic(spark, data_dir))


def latest_count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid count of every key, with the message it came from."""
    return messages.latest_per_key(_valid(spark, data_dir))


def key_totals_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest count and number of valid messages per key."""
    return messages.key_totals(_valid(spark, data_dir))


def artist_total_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, the sum of the newest count of each of its keys."""
    return messages.artist_totals_latest(_valid(spark, data_dir))


def changelog_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-message increments of the cumulative counts, per key."""
    return messages.changelog_deltas(_valid(spark, data_dir))


def count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages publishing a lower count than an earlier message of the key."""
    return messages.count_regressions(_valid(spark, data_dir))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of every distinct payload, with its number of copies."""
    return messages.dedupe_redelivered(_valid(spark, data_dir))


def messages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and malformed messages per topic partition and UTC hour."""
    return messages.messages_per_hour(_topic(spark, data_dir))


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, ranges, keyed and malformed messages and busiest artist per partition."""
    return messages.partition_profile(_topic(spark, data_dir))


def max_offsets_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest offset per topic partition, every message counted."""
    return messages.max_offsets(_topic(spark, data_dir))


# Serving table.

def current_serving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current count of every key of the serving table."""
    return serving.current_counts(_serving(spark, data_dir))


def compact_serving_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one current row per key to a new folder, leaving the source unchanged."""
    out = out_dir or run_folder(spark, "serving_compacted")
    current = serving.current_rows(_serving(spark, data_dir))
    current.hint("rebalance").write.mode("errorifexists").parquet(out)
    return read_serving(spark, out)


def serving_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: emptiness, current key count and first current row."""
    return serving.table_summary(_serving(spark, data_dir))


def serving_counts_as_of(spark: SparkSession, data_dir: str, at: str = "2025-03-12 00:00:00") -> DataFrame:
    """The serving table as it stood at ``at`` (UTC)."""
    instant = dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)
    return serving.rows_as_of(_serving(spark, data_dir), instant)


def serving_count_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions of a key where the stored count fell."""
    return serving.count_resets(_serving(spark, data_dir))


def export_serving_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write one JSON document per current key, keyed by ``doc_id`` so that a document
    store upserting by id replaces documents on re-export, and return the documents
    written. An existing ``out_dir`` is refused unless the caller asks to ``overwrite`` it."""
    out = out_dir or run_folder(spark, "serving_documents")
    docs = serving.serving_documents(_serving(spark, data_dir))
    docs.write.mode("overwrite" if overwrite else "errorifexists").parquet(out)
    return spark.read.parquet(out)


def serving_vs_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose serving count differs from the newest topic count."""
    cur = serving.current_counts(_serving(spark, data_dir))
    topic = messages.latest_per_key(_valid(spark, data_dir)).select("radio", "title", "artist", "count")
    return serving.reconcile(cur, topic, "serving_count", "topic_count")


def serving_vs_plays_reconciliation(spark: SparkSession, data_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Keys of one artist whose serving count differs from a recount of plays."""
    kept = counts.keep_artist(_plays(spark, data_dir), artist).where(
        F.col("radio").isNotNull() & F.col("title").isNotNull()
    )
    batch = counts.count_by_key(kept, ["radio", "title", "artist"])
    cur = serving.current_counts(_serving(spark, data_dir)).where(F.col("artist") == artist)
    return serving.reconcile(cur, batch, "serving_count", "batch_count")


def upsert_serving_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, generation: int = 1
) -> DataFrame:
    """Merge every valid message into the serving table by appending versioned rows to
    a new folder; the stored table is not rewritten. Returns the current counts of
    stored and appended rows together. Merging the same messages again appends the
    same versions and changes nothing."""
    out = out_dir or run_folder(spark, "serving_upserts")
    newest = messages.latest_per_key(_valid(spark, data_dir))
    serving.upsert_rows(newest, generation=generation).write.mode("append").parquet(out)
    both = read_serving(spark, table_path(data_dir, "serving_counts"), out)
    return serving.current_counts(both)


def rebuild_serving_from_topic(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None,
    consumer: str = "serving-rebuild",
) -> DataFrame:
    """Rebuild the serving table from the whole topic into a new folder and record the
    consumed offsets beside it; the old table is left unchanged."""
    out = out_dir or run_folder(spark, "serving_rebuild")
    msgs = _topic(spark, data_dir).where(F.col("topic") == topic)
    newest = messages.latest_per_key(messages.valid_messages(msgs))
    serving.upsert_rows(newest).write.mode("errorifexists").parquet(f"{out}/table")
    offsets.batch_offsets(msgs, consumer, 0).write.mode("errorifexists").parquet(f"{out}/ledger")
    return serving.current_counts(read_serving(spark, f"{out}/table"))


# Offset ledger.

def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer, the start position text for a topic reader, from its ledger."""
    return offsets.resume_positions(_ledger(spark, data_dir), _topic(spark, data_dir))


def compact_offset_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the compacted ledger to a new folder and return it."""
    out = out_dir or run_folder(spark, "ledger_compacted")
    offsets.compact_ledger(_ledger(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return read_ledger(spark, out)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages not yet consumed per consumer and topic partition."""
    return offsets.consumer_lag(_ledger(spark, data_dir), _topic(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return offsets.offset_gaps(_topic(spark, data_dir))


def ledger_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that move a stored position backwards."""
    return offsets.ledger_replays(_ledger(spark, data_dir))


def ledger_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions that fail a check against the topic; warns when any does."""
    return offsets.warn_on_problems(offsets.ledger_problems(_ledger(spark, data_dir), _topic(spark, data_dir)))


def record_consumed_offsets(
    spark: SparkSession, data_dir: str, consumer: str = DEFAULT_CONSUMER, out_dir: str | None = None
) -> DataFrame:
    """Treat the whole topic as one consumed batch of ``consumer``: append its highest
    offset per partition to a ledger folder, then report the highest stored offset per
    (consumer, topic, partition) over the stored and appended rows."""
    out = out_dir or run_folder(spark, "ledger_appends")
    ledger = _ledger(spark, data_dir)
    next_batch = ledger.where(F.col("consumer") == consumer).agg(
        F.coalesce(F.max("batch_id") + 1, F.lit(0))
    ).first()[0]
    offsets.batch_offsets(_topic(spark, data_dir), consumer, next_batch).write.mode("append").parquet(out)
    both = read_ledger(spark, table_path(data_dir, "offset_ledger"), out)
    return offsets.stored_offsets(both)


def consumer_restart_from_ledger(
    spark: SparkSession, data_dir: str, consumer: str = DEFAULT_CONSUMER,
    topic: str = DEFAULT_TOPIC, replay_last: bool = False,
) -> DataFrame:
    """Messages a consumer without a checkpoint reads when it resumes from its ledger."""
    starts = offsets.start_offsets(_ledger(spark, data_dir), consumer, topic, replay_last)
    msgs = _topic(spark, data_dir).where(F.col("topic") == topic)
    return offsets.messages_from(msgs, starts).select("topic", "partition", "offset")


def late_play_report(spark: SparkSession, data_dir: str, delay_minutes: int = 10) -> DataFrame:
    """Plays arriving behind a watermark of ``delay_minutes``, per radio and day."""
    return lateness.late_play_report(_plays(spark, data_dir), delay_minutes)


def serving_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily growth of the append-only serving table against its distinct keys."""
    return serving.table_growth(_serving(spark, data_dir))


def busiest_artist_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per radio and day, the busiest artist and its share of the radio's airplay."""
    return airplay.busiest_artist_share(_plays(spark, data_dir))


def consumer_catch_up_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer and topic, messages behind, consumption rate and time to catch up."""
    return offsets.catch_up_estimate(_ledger(spark, data_dir), _topic(spark, data_dir))


def artist_radio_reach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radios reached and plays per artist and UTC week."""
    return airplay.artist_radio_reach(_plays(spark, data_dir))


def airplay_royalty_statement(spark: SparkSession, data_dir: str, fee_cents: int = 1_000_000) -> DataFrame:
    """Each radio's licence fee shared out among the artists it played."""
    return royalties.fee_shares(_plays(spark, data_dir), fee_cents)


def repair_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with missing artists, credits and date parts filled in where they can be told."""
    return repair.repair_plays(_plays(spark, data_dir))


# Songs across spellings and radios.

def song_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the song master list to ``songs`` and the plays with their song's keys to ``plays``
    in a new folder, and return the list."""
    out = out_dir or run_folder(spark, "song_catalog")
    plays = _plays(spark, data_dir)
    catalog.song_spellings(plays).write.mode("errorifexists").parquet(f"{out}/spellings")
    spellings = spark.read.parquet(f"{out}/spellings")
    catalog.plays_with_songs(plays, spellings).write.mode("errorifexists").parquet(f"{out}/plays")
    catalog.song_catalog(plays, spellings).write.mode("errorifexists").parquet(f"{out}/songs")
    return spark.read.parquet(f"{out}/songs")


def weekly_song_chart(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """The most played songs of each week with their chart history."""
    return catalog.weekly_chart(_plays(spark, data_dir), n)


def simulcast_radios(spark: SparkSession, data_dir: str, seconds: float = 60) -> DataFrame:
    """Pairs of radios that start the same songs within ``seconds`` of each other."""
    return catalog.simulcasts(_plays(spark, data_dir), seconds)


def radio_song_recommendations(
    spark: SparkSession, data_dir: str, before: str = "2025-03-24 00:00:00", k: int = 10
) -> DataFrame:
    """Songs that each radio is likely to pick up, learned from the plays before a time (UTC)."""
    instant = dt.datetime.fromisoformat(before).replace(tzinfo=dt.timezone.utc)
    return catalog.recommended_songs(_plays(spark, data_dir).where(F.col("timestamp") < F.lit(instant)), k)
