"""Decoding and encoding of the changelog's JSON payload.

A payload is ``{"radio":R,"artist":A,"title":T,"count":N}``. Decoding parses the text
into a Spark VARIANT and inspects the JSON type of each field, so the checks stay
inside generated JVM code:

* ``parse_ok``: the value is UTF-8 JSON text holding an object, in which each of
  radio, artist and title that is present and not JSON null is a string or a number,
  and ``count``, when present and not null, is a JSON integer that fits in 64 bits;
* ``valid``: ``parse_ok`` and all four fields present and not null.

Field names match exactly (``Radio`` is not ``radio``); numbers in the text fields
become their JSON text; other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ("radio", "artist", "title")
PAYLOAD_FIELDS = ("title", "artist", "radio", "count")

# JSON types that a text field may hold: strings and numbers.
_TEXT_TYPES = ["VOID", "STRING", "BIGINT", "DOUBLE", "FLOAT"]
# JSON types that the count may hold: an integer within 64 bits, or null.
_COUNT_TYPES = ["VOID", "BIGINT"]
_FIELDS_AS_VARIANTS = "struct<radio variant, artist variant, title variant, count variant>"


# Most partitions one incoming split is spread over before parsing.
SPREAD_FACTOR = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a bounded input that arrives in fewer splits than the cluster has cores
    (a single large file) before per-row parsing; inputs of many files pass unchanged.
    Each split fans out to at most ``SPREAD_FACTOR`` partitions, so a small input on a
    large cluster is not cut into thousands of tiny tasks."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    have = df.rdd.getNumPartitions()
    return df.repartition(min(cores, have * SPREAD_FACTOR)) if have < cores else df


def decode(df: DataFrame, value: str = "value", prefix: str = "") -> DataFrame:
    """Add the decoded payload and its checks to ``df``.

    Adds ``title, artist, radio, count, parse_ok, valid, reason`` (each name prefixed by
    ``prefix``). A first look checks that nothing follows the value. The text is then parsed
    into one variant per field, whose JSON type decides whether the field is acceptable.
    """
    df = spread(df)
    text = F.col(value).cast("string")
    # Repeated fields must not make a message unreadable: the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Parsers stop at the end of the first value. In an array, text after the value shows:
    # it must be the only element of one array and the first of two in another.
    alone = F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.concat(F.lit("["), text, F.lit("]")))
    # Invalid UTF-8 is not JSON text; try_parse_json gives null for anything unparsable.
    parsed = F.try_parse_json(F.when(F.is_valid_utf8(text), alone))
    # The parse sits in a one-element generator: a filter on any derived column is not
    # pushed below it, so the text is parsed once per message however many checks and
    # fields refer to the result.
    out = df.withColumn("__pt", text).select("*", F.explode(F.array(parsed)).alias("__pv"))
    out = out.select("*", F.explode(F.array(
        # Null unless the value is a JSON object; missing fields are null.
        F.when(F.try_variant_get(F.col("__pv"), "$[1]", "variant").isNull(), F.try_variant_get(F.col("__pv"), "$[0]", _FIELDS_AS_VARIANTS))
    )).alias("__pf"))
    kinds = [F.schema_of_variant(F.col("__pf")[f]).alias(f) for f in (*TEXT_FIELDS, "count")]
    out = out.select("*", F.explode(F.array(F.struct(*kinds))).alias("__pk"))

    def kind_ok(field: str, allowed: list[str]):
        k = F.col("__pk")[field]
        ok = k.isNull() | k.isin(allowed)
        return ok | k.startswith("DECIMAL") if field != "count" else ok

    is_object = F.col("__pf").isNotNull()
    types_ok = kind_ok("count", _COUNT_TYPES)
    complete = F.lit(True)
    for f in (*TEXT_FIELDS, "count"):
        if f != "count":
            types_ok = types_ok & kind_ok(f, _TEXT_TYPES)
        complete = complete & F.col("__pk")[f].isNotNull() & (F.col("__pk")[f] != "VOID")
    parse_ok = is_object & types_ok
    reason = (
        F.when(F.col("__pt").isNull() | (F.length(F.col("__pt")) == 0), F.lit("empty"))
        .when(F.col("__pv").isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(~types_ok, F.lit("bad_type"))
        .when(~complete, F.lit("missing_field"))
    )
    # Integers beyond 38 digits are floating point by now; the text still has their digits.
    written = F.from_json("__pt", ", ".join(f"{f} string" for f in TEXT_FIELDS))
    fields = {
        f: F.when(F.col("__pk")[f].isin("DOUBLE", "FLOAT"), written[f]).otherwise(
            F.variant_get(F.col("__pf")[f], "$", "string")
        )
        for f in TEXT_FIELDS
    }
    fields["count"] = F.try_variant_get(F.col("__pf")["count"], "$", "bigint")
    # The result leaves the last generator, without the variants: Spark takes a column of
    # variants for thousands of bytes a row, and a projection that drops one makes the messages
    # look so small that later joins broadcast them.
    result = F.struct(
        parse_ok.alias("parse_ok"), reason.alias("reason"),
        *[F.when(parse_ok, fields[name]).alias(name) for name in PAYLOAD_FIELDS],
    )
    out = out.select("*", F.explode(F.array(result)).alias("__pr"))
    out = out.withColumns({f"{prefix}{name}": F.col("__pr")[name] for name in ("parse_ok", *PAYLOAD_FIELDS, "reason")})
    return out.withColumn(f"{prefix}valid", F.col(f"{prefix}reason").isNull()).drop("__pt", "__pv", "__pf", "__pk", "__pr")


def encode_json(*fields: str, alias: str = "value") -> Column:
    """JSON text of ``fields`` in the given order: no blanks, null fields left out,
    standard escaping, non-ASCII characters written as they are."""
    return F.to_json(F.struct(*[F.col(f) for f in fields])).alias(alias)


def encode_counts(alias: str = "value") -> Column:
    """The changelog wire format ``{"radio":R,"artist":A,"title":T,"count":N}``."""
    return encode_json("radio", "artist", "title", "count", alias=alias)


def message_key(*fields: str) -> Column:
    """Message key text: the key fields joined by a vertical bar, a null field as empty
    text. Equal keys always land in the same topic partition."""
    return F.concat_ws("|", *[F.coalesce(F.col(f), F.lit("")) for f in fields])
