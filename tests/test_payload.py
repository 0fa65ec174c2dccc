"""Payload decoding and encoding against a plain-Python reading of the same rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from airtally.functions import payload
from airtally.plans import batch
from airtally.sources import read_topic

TEXT = ("radio", "artist", "title")


def classify(value: bytes | None):
    """Reason a payload is malformed, or None, plus its fields when it parses."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    for f in TEXT:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (str, int, float))):
            return "bad_type", None
    c = obj.get("count")
    if c is not None and (isinstance(c, bool) or not isinstance(c, int) or not -(2**63) <= c < 2**63):
        return "bad_type", None
    fields = {f: (None if obj.get(f) is None else str(obj[f])) for f in TEXT}
    fields["count"] = c
    if any(v is None for v in fields.values()):
        return "missing_field", fields
    return None, fields


# Payloads made up for the test: well-formed, reordered, and broken in each way.
CASES = [
    ('{"radio":"r","artist":"a","title":"t","count":18}', None),
    ('{"count":2,"title":"t","x":1,"artist":"a","radio":"r"}', None),
    ('{"radio":"r","artist":"a","title":5,"count":1}', None),
    ("not json", "not_json"),
    ('{"radio":"r","artist":', "not_json"),
    ("null", "not_object"),
    ("[1,2]", "not_object"),
    ('[{"radio":"r","artist":"a","title":"t","count":1}]', "not_object"),
    ('{"radio":"r","artist":"a","title":"t","count":"7"}', "bad_type"),
    ('{"radio":"r","artist":"a","title":"t","count":1.5}', "bad_type"),
    ('{"radio":"r","artist":"a","title":"t","count":1e3}', "bad_type"),
    ('{"radio":"r","artist":"a","title":"t","count":99999999999999999999}', "bad_type"),
    ('{"radio":"r","artist":"a","title":true,"count":1}', "bad_type"),
    ('{"radio":"r","artist":"a","title":{"x":1},"count":1}', "bad_type"),
    ("{}", "missing_field"),
    ('{"radio":"r","artist":"a","title":"t"}', "missing_field"),
    ('{"Radio":"r","artist":"a","title":"t","count":1}', "missing_field"),
    ('{"radio":null,"artist":"a","title":"t","count":1}', "missing_field"),
    ('{"radio":"r","artist":"a","title":"t","count":1} trailing', "not_json"),
    ('{"radio":"r","artist":"a","title":"t","count":1},2', "not_json"),
    ('{"radio":"r","artist":"a","title":"t","count":1}],[1', "not_json"),
    ('{"radio":"r","artist":"a","title":"t","count":1,"x":1,"x":2}', None),
    ("", "empty"),
    (None, "empty"),
]


def test_fixed_cases(spark):
    rows = [(None if v is None else bytearray(v.encode()),) for v, _ in CASES]
    df = payload.decode(spark.createDataFrame(rows, "value binary"))
    got = [(r["reason"], r["valid"]) for r in df.collect()]
    assert got == [(reason, reason is None) for _, reason in CASES]
    first = df.first()
    assert (first["radio"], first["artist"], first["title"], first["count"]) == ("r", "a", "t", 18)
    assert df.collect()[2]["title"] == "5"


def test_invalid_utf8_is_not_json(spark):
    df = payload.decode(spark.createDataFrame([(bytearray(b'{"radio":"\xff"}'),)], "value binary"))
    assert df.first()["reason"] == "not_json"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_archived_message(spark, data_root, folder):
    msgs = read_topic(spark, f"{data_root}/{folder}/changelog_messages.parquet")
    decoded = payload.decode(msgs).select("partition", "offset", "value", "reason", *TEXT, "count", "parse_ok")
    mismatches = []
    for r in decoded.toLocalIterator():
        reason, fields = classify(None if r["value"] is None else bytes(r["value"]))
        if reason != r["reason"]:
            mismatches.append((r["partition"], r["offset"], reason, r["reason"]))
        elif reason is None and fields != {f: r[f] for f in (*TEXT, "count")}:
            mismatches.append((r["partition"], r["offset"], fields))
    assert not mismatches, mismatches[:5]


def test_valid_and_malformed_partition_the_input(spark, sf001):
    total = read_topic(spark, f"{sf001}/changelog_messages.parquet").count()
    valid = batch.drop_malformed_messages(spark, sf001).count()
    bad = batch.quarantine_malformed_messages(spark, sf001).count()
    assert valid + bad == total and bad > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encoding_round_trips(spark, data_root, folder):
    enc = batch.encode_counts_json(spark, f"{data_root}/{folder}")
    back = payload.decode(enc.withColumn("value", F.col("value").cast("binary")), prefix="d_")
    bad = back.where(
        ~F.col("d_radio").eqNullSafe(F.col("radio"))
        | ~F.col("d_artist").eqNullSafe(F.col("artist"))
        | ~F.col("d_title").eqNullSafe(F.col("title"))
        | ~F.col("d_count").eqNullSafe(F.col("count"))
    )
    assert bad.count() == 0
    sample = enc.where(F.col("radio").isNotNull() & F.col("artist").isNotNull() & F.col("title").isNotNull()).first()
    expected = json.dumps(
        {"radio": sample["radio"], "artist": sample["artist"], "title": sample["title"], "count": sample["count"]},
        ensure_ascii=False, separators=(",", ":"),
    )
    assert sample["value"] == expected


def test_null_fields_are_left_out(spark):
    df = spark.createDataFrame([("r", None, "t", 3)], "radio string, artist string, title string, count bigint")
    assert df.select(payload.encode_counts()).first()[0] == '{"radio":"r","title":"t","count":3}'
