"""Declared record schemas. Every read passes one of these; nothing is inferred."""

from pyspark.sql import types as T

# The play record, column order as stored.
PLAY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("radio", T.StringType()),
        T.StructField("humanDate", T.LongType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("allArtists", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
PLAY_COLUMNS = [f.name for f in PLAY_SCHEMA.fields]

# Grouping key of the running counts and the JSON payload fields.
COUNT_KEY = ["radio", "artist", "title"]
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("radio", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

# A topic message with its envelope, as a topic reader delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The keyed serving table: append-only rows, the highest version of a key is current.
SERVING_KEY = ["radio", "title", "artist"]
SERVING_SCHEMA = T.StructType(
    [
        T.StructField("radio", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Offsets a consumer has stored after each micro-batch.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("consumer", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Defaults of the airplay application.
DEFAULT_ARTIST = "Juno Marrow"
DEFAULT_TOPIC = "airplay-counts"
DEFAULT_CONSUMER = "serving-upsert"
