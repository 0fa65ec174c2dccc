"""Totals that go on from their table, with and without their checkpoint. All messages are made up."""

import datetime as dt
import json
import random
from collections import Counter

from airtally.schemas import ENVELOPE_SCHEMA
from airtally.sources import stream_topic
from airtally.streaming.stored_totals import start_stored_totals, stored_totals

AT = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


def test_totals_equal_those_of_a_run_without_a_stop(spark, tmp_path):
    rng, expected, offset = random.Random(2), Counter(), Counter()
    table = str(tmp_path / "totals")
    # The second run keeps the checkpoint of the first, the others start without one.
    for run, checkpoint in enumerate(["a", "a", "b", "c"]):
        rows = []
        for _ in range(0 if run == 3 else 60):
            artist, partition, count = rng.choice("ABC") + str(run % 2), rng.randrange(3), rng.randrange(50)
            value = json.dumps({"radio": "r", "artist": artist, "title": "t", "count": count})
            if rng.random() < 0.2:
                value = value[:-3]  # cut off
            else:
                expected[artist] += count
            rows.append((None, bytearray(value.encode()), "spins", partition, offset[partition], AT, 0))
            offset[partition] += 1
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(str(tmp_path / "topic"))
        start_stored_totals(
            stream_topic(spark, str(tmp_path / "topic")), "spins", table, str(tmp_path / checkpoint), initial=5
        ).awaitTermination()
        got = {r["artist"]: r["count"] for r in stored_totals(spark, table).collect()}
        assert got == {artist: 5 + total for artist, total in expected.items()}, run
